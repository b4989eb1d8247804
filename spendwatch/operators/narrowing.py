"""Prune a large stored table to the keys of a small batch before any shuffle."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    approx_count_distinct,
    col,
    collect_set,
    isnull,
    struct,
)

from spendwatch.operators.bloom import BYTES_PER_KEY, BloomTable
from spendwatch.operators.joins import broadcast_limit
from spendwatch.operators.skew import key_hash
from spendwatch.sources.scratch import stage
from spendwatch.sources.tables import estimated_rows

# Key columns with at most this many distinct values in the batch are pushed down as IN filters.
MAX_LISTED_VALUES = 256
# Pruning only pays off when the table-to-batch row count ratio exceeds this value.
_MIN_PRUNING_RATIO = 4


def prune_to_batch_keys(
    table_df: DataFrame, batch_df: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Return a superset of the ``table_df`` rows whose ``keys`` occur in ``batch_df``.

    Null keys match, and the table may be returned unpruned. Low-cardinality columns are pushed down
    as filters, which skips most of a table clustered by those columns. If other key columns remain,
    a Bloom filter of the batch's keys is applied, provided it fits within the broadcast limit.
    """
    table_count = estimated_rows(table_df)
    if table_count == 0:
        return table_df
    batch_count = batch_df.count()
    if table_count <= _MIN_PRUNING_RATIO * batch_count:
        return table_df

    pruned_df = table_df
    distinct_counts = batch_df.agg(*map(approx_count_distinct, keys)).first()
    pushdown_keys = [
        key for key, count in zip(keys, distinct_counts) if count <= MAX_LISTED_VALUES
    ]
    if pushdown_keys:
        value_sets = batch_df.agg(
            *(collect_set(struct(key)) for key in pushdown_keys)
        ).first()
        for key, structs in zip(pushdown_keys, value_sets):
            values = [value for (value,) in structs if value is not None]
            in_batch = col(key).isin(values)
            pruned_df = pruned_df.where(
                in_batch | isnull(key) if len(values) < len(structs) else in_batch
            )
    if len(pushdown_keys) < len(
        keys
    ) and batch_count * BYTES_PER_KEY <= broadcast_limit(table_df.sparkSession):
        bloom_filter = BloomTable.of(
            batch_df.select(key_hash(keys).alias("_key")), "_key", batch_count
        )
        pruned_df = bloom_filter.passing(
            pruned_df.withColumn("_key", key_hash(keys)), "_key"
        ).drop("_key")
    return table_df if pruned_df is table_df else stage(pruned_df)

"""Deduplicate transactions in a stream, regardless of how late duplicates arrive.

``dropDuplicates`` keeps an arbitrary row within a batch and shuffles all duplicates to one task.
These functions use streaming aggregations instead: they respect ``secuencia`` order, combine
duplicates before the shuffle, and cost one state lookup per key in the batch regardless of history
size. There is no watermark, because a duplicate may arrive at any time. Both require the update
output mode.
"""

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, current_timestamp, max_by, min_by, struct


def deduplicate_stream(
    stream_df: DataFrame, *columns: str, keys: Sequence[str] = ("id_transaccion",)
) -> DataFrame:
    """Emit ``keys`` and ``columns`` of each key's first row once, in the batch where it arrives."""
    return (
        _aggregate_by_key(stream_df, keys, columns, min_by)
        .where(~col("resent"))
        .drop("resent")
    )


def get_latest_versions(stream_df: DataFrame, *columns: str) -> DataFrame:
    """Emit the latest record for each ID in a batch. ``resent`` flags IDs from earlier batches."""
    return _aggregate_by_key(stream_df, ["id_transaccion"], columns, max_by)


def _aggregate_by_key(
    stream_df: DataFrame, keys: Sequence[str], columns: Sequence[str], agg_fn: Callable
) -> DataFrame:
    # In a stream this is the batch's start time, which is checkpointed and so serves as a batch ID.
    timestamped_df = stream_df.withColumn("batch", current_timestamp())
    selected_row = agg_fn(
        struct(*(name for name in columns if name not in keys)), "secuencia"
    )
    return (
        timestamped_df.groupBy(*keys)
        .agg(
            selected_row.alias("row"),
            (F.min("batch") != F.max("batch")).alias("resent"),
        )
        .select(*keys, "row.*", "resent")
    )

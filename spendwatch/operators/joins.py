"""Many-to-one joins with skew handling and size-checked broadcasts."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, coalesce, col, lit, octet_length

from spendwatch.operators.skew import Sample

MAX_BROADCAST_BYTES_SETTING = "spark.spendwatch.maxBroadcastBytes"
MAX_BROADCAST_BYTES = 32 << 20
_BYTES_PER_FIELD = 16


def join_on(
    left_df: DataFrame,
    right_df: DataFrame,
    keys: Sequence[str],
    how: str,
    null_safe: bool = False,
) -> DataFrame:
    """Equi-join on ``keys``, keeping the left key columns. If ``null_safe``, null keys match."""
    right_aliases = {key: f"_their_{key}" for key in keys}
    conditions = [
        (
            col(left_key).eqNullSafe(col(right_key))
            if null_safe
            else col(left_key) == col(right_key)
        )
        for left_key, right_key in right_aliases.items()
    ]
    return left_df.join(
        right_df.withColumnsRenamed(right_aliases), conditions, how
    ).drop(*right_aliases.values())


def lookup(
    df: DataFrame,
    lookup_df: DataFrame,
    keys: Sequence[str],
    how: str = "left",
    *,
    null_safe: bool = False,
    sample: Sample | None = None,
) -> DataFrame:
    """Join a possibly skewed ``df`` to a ``lookup_df`` of any size with one row per key.

    Hot keys use a broadcast join to avoid a shuffle. Only their lookup rows are broadcast, at most
    one per hot key. ``how`` is left, inner, semi or anti. If ``df`` is expensive to compute, pass a
    ``sample`` of a stored table with the same keys.
    """
    is_hot = (sample or Sample.of(df)).hot_keys(keys)
    if is_hot is None:
        return join_on(df, lookup_df, keys, how, null_safe)
    cold = join_on(df.where(~is_hot), lookup_df, keys, how, null_safe)
    hot = join_on(
        df.where(is_hot), broadcast(lookup_df.where(is_hot)), keys, how, null_safe
    )
    return cold.unionByName(hot)


def join_dimension(
    df: DataFrame,
    dimension: DataFrame,
    keys: Sequence[str],
    *,
    null_safe: bool = False,
    sample: Sample | None = None,
) -> DataFrame:
    """Left join to a dimension with one row per key, broadcasting it if it is small enough."""
    if fits_broadcast(dimension):
        return join_on(df, broadcast(dimension), keys, "left", null_safe)
    return lookup(df, dimension, keys, null_safe=null_safe, sample=sample)


def fits_broadcast(df: DataFrame) -> bool:
    """Check whether a flat table's estimated uncompressed size is within the broadcast limit."""
    row_bytes = lit(_BYTES_PER_FIELD * len(df.columns)).cast("bigint")
    for name, dtype in df.dtypes:
        if dtype == "string":
            row_bytes += coalesce(octet_length(name), lit(0))
    ((total_bytes,),) = df.agg(F.sum(row_bytes)).collect()
    return (total_bytes or 0) <= broadcast_limit(df.sparkSession)


def broadcast_limit(spark: SparkSession) -> int:
    return int(spark.conf.get(MAX_BROADCAST_BYTES_SETTING, str(MAX_BROADCAST_BYTES)))


def distinct_keys(df: DataFrame, key: str) -> DataFrame:
    """Return the distinct non-null values of ``key``, so that duplicates cannot skew a join."""
    return df.select(key).where(col(key).isNotNull()).distinct()

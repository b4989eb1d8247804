"""Primary and foreign key checks for data stores that do not enforce constraints.

Both checks aggregate to a row count per key first, so even a heavily skewed key is reduced to one
row when it is shuffled or joined.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import col


def find_primary_key_violations(
    df: DataFrame, key: str, group_cols: Sequence[str] = ()
) -> DataFrame:
    """Return ``key_value`` and ``row_count`` for each null or duplicate key."""
    counts = df.groupBy(*group_cols, key).count()
    return _format_violations(
        counts.where(col(key).isNull() | (col("count") > 1)), key, group_cols
    )


def find_foreign_key_violations(
    df: DataFrame, dimension: DataFrame, key: str, group_cols: Sequence[str] = ()
) -> DataFrame:
    """Return ``key_value`` and ``row_count`` for each non-null key missing from the dimension."""
    counts = df.where(col(key).isNotNull()).groupBy(*group_cols, key).count()
    dimension_keys = dimension.select(*group_cols, key).distinct()
    return _format_violations(
        counts.join(dimension_keys, [*group_cols, key], "anti"), key, group_cols
    )


def _format_violations(
    counts: DataFrame, key: str, group_cols: Sequence[str]
) -> DataFrame:
    return counts.select(
        *group_cols,
        col(key).cast("string").alias("key_value"),
        col("count").alias("row_count")
    )

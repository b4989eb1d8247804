"""Detect hot keys, which have too many rows for a single task.

Adaptive query execution cannot split a window partition or a join whose other side is an aggregate,
so the operators split these themselves based on a sample. The sample only affects partitioning:
any sample, even one from a different table, produces the same result.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, expr

from spendwatch.sources.scratch import stage
from spendwatch.sources.tables import estimated_rows

# The slice size defaults to a quarter of the average rows per task; this setting overrides it.
# A key is hot if it has more than one task's share of the rows.
SLICE_ROWS_SETTING = "spark.spendwatch.sliceRows"
SLICES_PER_TASK = 4
MIN_SLICE_ROWS = 4_000
# These two constants cap the sample at about a million rows, regardless of table size.
MAX_SLICES = 65_536
SAMPLES_PER_SLICE = 16
HOT_KEY_SAMPLE_THRESHOLD = SLICES_PER_TASK * SAMPLES_PER_SLICE


@dataclass(frozen=True)
class Sample:
    """A table sample of about ``SAMPLES_PER_SLICE`` rows per slice; ``rows`` is None for small tables."""

    rows: DataFrame | None

    @classmethod
    def of(cls, df: DataFrame, row_count: int | None = None) -> Sample:
        """Sample a table. Sampling scans the input, so pass stored data, not an expensive query."""
        row_count = estimated_rows(df) if row_count is None else row_count
        rows_per_slice = _get_rows_per_slice(df.sparkSession, row_count)
        if row_count <= SLICES_PER_TASK * rows_per_slice:
            return cls(None)
        fraction = SAMPLES_PER_SLICE / rows_per_slice
        return cls(df.sample(withReplacement=fraction > 1, fraction=fraction, seed=0))

    def transform(self, transform_fn: Callable[[DataFrame], DataFrame]) -> Sample:
        """Apply a row-wise transformation to get a sample of the transformed table."""
        return self if self.rows is None else Sample(transform_fn(self.rows))

    def where(self, condition: Column) -> Sample:
        return self.transform(lambda df: df.where(condition))

    def staged(self) -> Sample:
        """Materialize the sample so it can be reused without rescanning the table."""
        return self.transform(lambda df: stage(df.hint("rebalance")))

    def hot_keys(self, keys: Sequence[str]) -> Column | None:
        """Return a predicate matching rows with hot keys, or None if no key is hot."""
        if self.rows is None:
            return None
        key_counts_df = self.rows.groupBy(key_hash(keys).alias("key")).count()
        hot_key_rows = key_counts_df.where(
            col("count") > HOT_KEY_SAMPLE_THRESHOLD
        ).collect()
        return (
            is_key_hash_in(keys, (row.key for row in hot_key_rows))
            if hot_key_rows
            else None
        )


def key_hash(keys: Sequence[str]) -> Column:
    """Hash the key columns to a non-null bigint. A collision can only mark extra keys as hot."""
    return expr(_hash_sql(keys))


def is_key_hash_in(keys: Sequence[str], hashes: Iterable[int]) -> Column:
    """Check whether ``key_hash`` is in ``hashes``. Uses SQL text so a long list takes one JVM call."""
    return expr(
        f"{_hash_sql(keys)} IN ({', '.join(f'{value}L' for value in sorted(hashes))})"
    )


def _hash_sql(keys: Sequence[str]) -> str:
    return f"xxhash64({', '.join(f'`{key}`' for key in keys) or 0})"


def _get_rows_per_slice(spark: SparkSession, row_count: int) -> float:
    num_tasks = max(
        spark.sparkContext.defaultParallelism,
        int(spark.conf.get("spark.sql.shuffle.partitions")),
        int(
            spark.conf.get(
                "spark.sql.adaptive.coalescePartitions.initialPartitionNum", "1"
            )
        ),
    )
    default_size = max(row_count / (num_tasks * SLICES_PER_TASK), MIN_SLICE_ROWS)
    return max(
        float(spark.conf.get(SLICE_ROWS_SETTING, str(default_size))),
        row_count / MAX_SLICES,
    )

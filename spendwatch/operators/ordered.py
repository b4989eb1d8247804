"""Skew-tolerant window functions.

``Window.partitionBy(customer)`` sorts all of a customer's rows in one task. Here, each hot group is
split at quantiles of its sort order into slices that run as separate window partitions. Each slice
is also aggregated to one summary row, which carries state across slice boundaries. Other groups
are not split, and with no hot keys the plan is a plain window.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    broadcast,
    col,
    from_json,
    get,
    lit,
    row_number,
    sort_array,
    struct,
    to_json,
    transform,
    when,
)
from pyspark.sql.types import ArrayType

from spendwatch.operators.joins import join_on
from spendwatch.operators.scans import Scan
from spendwatch.operators.skew import (
    SAMPLES_PER_SLICE,
    HOT_KEY_SAMPLE_THRESHOLD,
    Sample,
    is_key_hash_in,
    key_hash,
)

SLICE = "_slice"
_JSON_OPTIONS = {"timestampNTZFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSS"}


class OrderedGroups:
    """Rows grouped by nullable ``keys`` and sorted by ``order``, ascending with nulls last.

    Rows that tie on every sort column stay in one slice, so end ``order`` with a unique column.
    With no keys, the whole table is one group.
    """

    def __init__(
        self, sample: Sample, keys: Sequence[str], order: Sequence[Column | str]
    ):
        self.keys = list(keys)
        self.order = [
            col(column) if isinstance(column, str) else column for column in order
        ]
        self.is_split = False
        self.is_hot = lit(False)
        self._slice = lit(0)
        if sample.rows is not None:
            self._choose_cuts(sample.rows)

    def annotate(self, df: DataFrame, *steps: Mapping[str, Scan]) -> DataFrame:
        """Add a column for each scan. A step may reference columns added by earlier steps."""
        df = self.sliced(df)
        for scans in steps:
            df = self._scan(df, scans)
        return df.drop(SLICE)

    def sliced(self, df: DataFrame) -> DataFrame:
        """Add the ``SLICE`` column, which is non-decreasing in each group's sort order."""
        return df.withColumn(SLICE, self._slice)

    def partition(self) -> list[str]:
        """Return the partition columns that identify a slice."""
        return [*self.keys, SLICE] if self.is_split or not self.keys else self.keys

    def sort_order(self) -> list[Column]:
        return [column.asc_nulls_last() for column in self.order]

    def window(self) -> WindowSpec:
        """Return the per-slice window spec for the output of ``sliced``."""
        return Window.partitionBy(*self.partition()).orderBy(*self.sort_order())

    def position(self) -> Column:
        """Return a struct sort key that matches the row order within a group."""
        return nulls_last(key_hash(self.keys), *self.order)

    def _choose_cuts(self, sample_df: DataFrame) -> None:
        """Pick evenly spaced sample rows from each hot group as the lower bounds of its slices."""
        positions_df = sample_df.select(
            key_hash(self.keys).alias("key"), self.position().alias("at")
        )
        key_window = Window.partitionBy("key")
        boundary_rows = (
            positions_df.withColumn("rank", row_number().over(key_window.orderBy("at")))
            .withColumn("size", F.count("*").over(key_window))
            .where(
                (col("size") > HOT_KEY_SAMPLE_THRESHOLD)
                & (col("rank") % SAMPLES_PER_SLICE == 0)
            )
            .select("key", to_json("at", _JSON_OPTIONS).alias("cut"))
            .collect()
        )
        if not boundary_rows:
            return
        # One literal keeps the boundaries (at most about MAX_SLICES) identical across tasks and retries.
        boundaries_json = lit(f"[{','.join(row.cut for row in boundary_rows)}]")
        boundaries = from_json(
            boundaries_json,
            ArrayType(positions_df.schema["at"].dataType),
            _JSON_OPTIONS,
        )
        self.is_split = True
        self.is_hot = is_key_hash_in(self.keys, {row.key for row in boundary_rows})
        slice_index = _count_at_most(
            sort_array(boundaries), len(boundary_rows), self.position()
        )
        self._slice = when(self.is_hot, slice_index).otherwise(0)

    def _scan(self, df: DataFrame, scans: Mapping[str, Scan]) -> DataFrame:
        window = self.window()
        partial_df = df.withColumns(
            {name: scan.within(window) for name, scan in scans.items()}
        )
        if not self.is_split:
            return partial_df.withColumns(
                {name: scan.merge(col(name), lit(None)) for name, scan in scans.items()}
            )
        summaries_df = (
            df.where(self.is_hot)
            .groupBy(*self.partition())
            .agg(
                *(
                    scan.summary(self.position()).alias(name)
                    for name, scan in scans.items()
                )
            )
        )
        summary_window = Window.partitionBy(*self.keys).orderBy(SLICE)
        cross_slice_df = summaries_df.select(
            *self.partition(),
            struct(
                *(
                    scan.across(col(name), summary_window).alias(name)
                    for name, scan in scans.items()
                )
            ).alias("_carried"),
        )
        # One row per slice, so the number of boundaries limits the broadcast size.
        joined_df = join_on(
            partial_df,
            broadcast(cross_slice_df),
            self.partition(),
            "left",
            null_safe=True,
        )
        return joined_df.withColumns(
            {
                name: scan.merge(col(name), col("_carried")[name])
                for name, scan in scans.items()
            }
        ).drop("_carried")


def nulls_last(*columns: Column | str) -> Column:
    """Build a struct sort key that orders nulls last; a plain struct orders them first."""
    fields = []
    for index, column in enumerate(columns):
        value = col(column) if isinstance(column, str) else column
        fields += [value.isNull().alias(f"n{index}"), value.alias(f"v{index}")]
    return struct(*fields)


def _count_at_most(sorted_array: Column, size: int, value: Column) -> Column:
    """Count the elements of a sorted array that are at most ``value``, using binary search."""
    strides = array(*(lit(1 << bit) for bit in reversed(range(size.bit_length()))))

    def binary_search(target: Column) -> Column:
        def advance(count: Column, stride: Column) -> Column:
            candidate = count + stride
            return when(
                get(sorted_array, candidate - 1) <= target, candidate
            ).otherwise(count)

        return aggregate(strides, lit(0), advance)

    # Bind the value as a lambda argument so it is evaluated once rather than at every step.
    return transform(array(value), binary_search)[0]

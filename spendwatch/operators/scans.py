"""Window functions that can be computed per slice and then merged; see ``OrderedGroups``."""

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    greatest,
    lag,
    last,
    lead,
    lit,
    max_by,
    min_by,
    struct,
    when,
)

_PRECEDING_FRAME = (Window.unboundedPreceding, -1)
_FULL_FRAME = (Window.unboundedPreceding, Window.unboundedFollowing)


@dataclass(frozen=True)
class Scan:
    """A window function decomposed into within-slice and cross-slice parts."""

    # Computes the partial result within the current row's slice.
    within: Callable[[WindowSpec], Column]
    # Given the rows' sort key, aggregates a slice into the summary that other slices need.
    summary: Callable[[Column], Column]
    # Computes the cross-slice result from the group's slice summaries.
    across: Callable[[Column, WindowSpec], Column]
    # Combines the ``within`` and ``across`` results; the latter is null for unsplit groups.
    merge: Callable[[Column, Column], Column]


def previous(value: Column | str) -> Scan:
    """Build a ``lag`` scan: the previous row's value, even if it is null."""
    return _offset_scan(value, lag, max_by)


def following(value: Column | str) -> Scan:
    """Build a ``lead`` scan: the next row's value, even if it is null."""
    return _offset_scan(value, lead, min_by)


def last_before(value: Column) -> Scan:
    """Build a scan for the last non-null value in the preceding rows."""

    def last_non_null(column: Column, window: WindowSpec) -> Column:
        return last(column, ignorenulls=True).over(
            window.rowsBetween(*_PRECEDING_FRAME)
        )

    return Scan(
        within=lambda window: last_non_null(value, window),
        summary=lambda position: max_by(value, when(value.isNotNull(), position)),
        across=last_non_null,
        merge=coalesce,
    )


def row_number() -> Scan:
    """Build a scan for the 1-based row number within the group, as a bigint."""
    return Scan(
        within=lambda window: F.row_number().over(window).cast("bigint"),
        summary=lambda position: count("*"),
        across=lambda row_count, window: F.sum(row_count).over(
            window.rowsBetween(*_PRECEDING_FRAME)
        ),
        merge=_null_safe_add,
    )


def sum_before(value: Column | str) -> Scan:
    """Build a scan for the sum over the preceding rows, defaulting to zero."""
    return _aggregate_scan(value, F.sum, _PRECEDING_FRAME, _null_safe_add)


def max_before(value: Column | str) -> Scan:
    """Build a scan for the maximum over the preceding rows."""
    return _aggregate_scan(value, F.max, _PRECEDING_FRAME, greatest)


def group_sum(value: Column | str) -> Scan:
    """Build a scan for the sum over the whole group, defaulting to zero."""
    return _aggregate_scan(
        value, F.sum, _FULL_FRAME, lambda own, total: coalesce(total, own, lit(0))
    )


def group_max(value: Column | str) -> Scan:
    """Build a scan for the maximum over the whole group."""
    return _aggregate_scan(value, F.max, _FULL_FRAME, greatest)


def _offset_scan(
    value: Column | str, offset_fn: Callable, boundary_fn: Callable
) -> Scan:
    # Wrap in a struct to distinguish a null value from a missing adjacent row in the slice.
    value_struct = struct(
        (col(value) if isinstance(value, str) else value).alias("value")
    )
    return Scan(
        within=lambda window: offset_fn(value_struct).over(window),
        summary=lambda position: boundary_fn(value_struct, position),
        across=lambda boundary_value, window: offset_fn(boundary_value).over(window),
        merge=lambda own, other: coalesce(own, other)["value"],
    )


def _aggregate_scan(
    value: Column | str, agg_fn: Callable, frame: tuple[int, int], merge_fn: Callable
) -> Scan:
    return Scan(
        within=lambda window: agg_fn(value).over(window.rowsBetween(*frame)),
        summary=lambda position: agg_fn(value),
        across=lambda partial, window: agg_fn(partial).over(window.rowsBetween(*frame)),
        merge=merge_fn,
    )


def _null_safe_add(own: Column, other: Column) -> Column:
    return coalesce(own, lit(0)) + coalesce(other, lit(0))

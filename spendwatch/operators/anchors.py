"""Assign anchor rows with a stateful scan.

Each assignment depends on earlier assignments, so window functions cannot express this step.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql.functions import lit, row_number, struct
from pyspark.sql.types import StructType

_TERMS = ("opens", "at", "until", "level", "bar")


def with_anchor(
    rows: DataFrame,
    partition_cols: Sequence[str],
    order: Sequence[Column],
    *,
    at: Column,
    until: Column,
    level: Column | None = None,
    bar: Column | None = None,
    describe: Column | None = None,
) -> DataFrame:
    """Scan each partition in order and assign every row to an anchor row.

    The first row is an anchor. Subsequent rows belong to it while ``row.at <= anchor.until`` and
    ``row.level >= anchor.bar``; the first row to fail either check becomes the next anchor. All
    four values must be non-null bigints. Adds ``is_anchor``, and an ``anchor`` column holding the
    ``describe`` value of the row's anchor.

    Rows are streamed in Arrow batches with the current anchor as the only state. Each partition
    runs in a single task, so the caller must bound its size.
    """
    window = Window.partitionBy(*partition_cols).orderBy(*order)
    values = (row_number().over(window) == 1, at, until, level, bar)
    scan_cols = (
        (lit(0) if value is None else value).cast("bigint").alias(name)
        for name, value in zip(_TERMS, values)
    )
    prepared = (
        rows.repartition(*partition_cols)
        .withColumns(
            {
                "anchor": at if describe is None else describe,
                "_terms": struct(*scan_cols),
            }
        )
        .sortWithinPartitions(*partition_cols, *order)
    )

    # Nested so that it is pickled by value and executors don't need this package installed.
    def assign_anchors(batches):
        import numpy as np
        import pyarrow as pa

        last_anchor = anchor_expiry = anchor_threshold = None
        for batch in batches:
            scan_inputs = zip(
                *(column.to_numpy().tolist() for column in batch["_terms"].flatten())
            )
            # Row indices start at 1; index 0 is the anchor carried over from the previous batch.
            anchor_index, anchor_indices = 0, []
            for row_index, (
                is_first,
                row_time,
                row_expiry,
                row_level,
                row_threshold,
            ) in enumerate(scan_inputs, 1):
                if is_first or row_time > anchor_expiry or row_level < anchor_threshold:
                    anchor_index = row_index
                    anchor_expiry = row_expiry
                    anchor_threshold = row_threshold
                anchor_indices.append(anchor_index)
            payloads = batch["anchor"]
            anchors = pa.concat_arrays(
                [payloads[:1] if last_anchor is None else last_anchor, payloads]
            ).take(anchor_indices)
            last_anchor = anchors[-1:]
            is_anchor = pa.array(
                np.arange(1, len(anchor_indices) + 1) == anchor_indices
            )
            passthrough = batch.drop_columns(["anchor", "_terms"])
            yield passthrough.append_column("anchor", anchors).append_column(
                "is_anchor", is_anchor
            )

    schema = StructType(prepared.drop("_terms").schema.fields).add(
        "is_anchor", "boolean"
    )
    return prepared.mapInArrow(assign_anchors, schema.toNullable())

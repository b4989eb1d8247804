"""Arrow UDFs that process batches of roughly equal byte size, regardless of text length."""

from collections.abc import Callable, Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import array, arrow_udf, inline
from pyspark.sql.types import StructType

from spendwatch.llm import ragged
from spendwatch.llm.expressions import text_or_empty

BatchFunction = Callable[[pa.Array], pa.Array]

# Small enough for a batch's intermediate arrays to fit in the CPU cache.
MAX_BATCH_BYTES = 256 << 10
# Batch size Spark sends to Python. The default is 64 MiB, and a task holds several copies.
ARROW_BATCH_BYTES = 8 << 20
ARROW_BATCH_BYTES_SETTING = "spark.sql.execution.arrow.maxBytesPerBatch"


def configure_arrow_batch_size(spark: SparkSession) -> None:
    """Set the session's Arrow batch size unless it is already configured."""
    if spark.conf.get(ARROW_BATCH_BYTES_SETTING, None) is None:
        spark.conf.set(ARROW_BATCH_BYTES_SETTING, str(ARROW_BATCH_BYTES))


def split_by_bytes(column: pa.Array, batch_bytes: int) -> Iterator[pa.Array]:
    """Yield slices of about ``batch_bytes``, as evenly sized as value boundaries allow."""
    _, offsets = ragged.to_flat_bytes(column)
    n_slices = max(1, round(offsets[-1] / batch_bytes))
    starts = np.flatnonzero(
        ragged.run_start_mask(offsets[:-1] * n_slices // (offsets[-1] + 1))
    )
    for start, end in pairwise([*starts.tolist(), len(column)]):
        yield column[start:end]


def batch_udf(
    spark: SparkSession,
    make_batch_fn: Callable[[], BatchFunction],
    return_type: StructType | str,
    batch_bytes: int = MAX_BATCH_BYTES,
) -> Callable[[Column], Column]:
    """Build a UDF for a non-null string or binary column. ``make_batch_fn`` runs once per task."""

    def process_batches(columns: Iterator[pa.Array]) -> Iterator[pa.Array]:
        # Use the system allocator so NumPy and Arrow can reuse each other's freed memory.
        pa.default_memory_pool().release_unused()
        pa.set_memory_pool(pa.system_memory_pool())
        batch_fn = make_batch_fn()
        for column in columns:
            yield from map(batch_fn, split_by_bytes(column, batch_bytes))
            pa.default_memory_pool().release_unused()

    configure_arrow_batch_size(spark)
    return arrow_udf(process_batches, return_type)


def annotate(
    docs: DataFrame,
    text_col: str,
    make_batch_fn: Callable[[], BatchFunction],
    output_ddl: str,
    batch_bytes: int = MAX_BATCH_BYTES,
) -> DataFrame:
    """Add or replace the columns in ``output_ddl``, which a batch function returns as a struct.

    Only the text column is sent to Python. The struct is expanded with the ``inline`` generator so
    a downstream filter on one of its fields does not make Spark evaluate the UDF twice.
    """
    schema = StructType.fromDDL(output_ddl)
    result = batch_udf(docs.sparkSession, make_batch_fn, schema, batch_bytes)(
        text_or_empty(text_col)
    )
    return docs.drop(*schema.names).select("*", inline(array(result)))


def struct_array(**fields) -> pa.StructArray:
    return pa.StructArray.from_arrays(list(fields.values()), list(fields))

"""Replay a stored table through a streaming job to rebuild the job's tables from the archive."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, percentile_approx, when

from spendwatch.session import overridden
from spendwatch.sources.scratch import create_scratch_folder
from spendwatch.sources.tables import estimated_rows

MIN_BATCHES = 3
BATCH_ROWS = 1 << 30

_OPEN_FILES_SETTING = "spark.sql.maxConcurrentOutputFileWriters"


class Replay:
    """Replay a table one batch at a time, range-partitioned by the non-null numeric ``order``.

    Rows are unchanged. Each batch is written in parallel and moved into ``folder`` in one rename.
    Files within a batch are unordered, so a stream must read all available files as one batch.
    """

    def __init__(
        self, df: DataFrame, order: Column | str, batch_rows: int = BATCH_ROWS
    ):
        order = col(order) if isinstance(order, str) else order
        replay_root = create_scratch_folder(df.sparkSession, "replay")
        self._waiting = replay_root / "waiting"
        self._landed = replay_root / "landed"
        self._landed.make_folder()
        self.folder = str(self._landed)

        num_batches = max(MIN_BATCHES, estimated_rows(df) // batch_rows + 1)
        quantiles = [(index + 1) / num_batches for index in range(num_batches)]
        ((bounds,),) = df.agg(
            percentile_approx(order, quantiles, 32 * num_batches)
        ).collect()
        if bounds is None:
            df.write.parquet(str(self._waiting / "batch=0"))
        else:
            writer = df.withColumn("batch", _compute_batch_index(order, bounds)).write
            # Concurrent output writers, one per batch, let tasks skip sorting rows by batch.
            with overridden(
                df.sparkSession, {_OPEN_FILES_SETTING: str(MIN_BATCHES + 1)}
            ):
                writer.partitionBy("batch").parquet(str(self._waiting))
        partitions = (
            name for name in self._waiting.children() if name.startswith("batch=")
        )
        self._batches = sorted(int(name.removeprefix("batch=")) for name in partitions)

    def land_next(self) -> bool:
        """Move the next batch into the landing folder. Return False if no batches remain."""
        if not self._batches:
            return False
        batch = self._batches.pop(0)
        if not (self._waiting / f"batch={batch}").rename_if_free(
            self._landed / f"batch-{batch}"
        ):
            raise OSError(f"Could not move batch {batch} into {self.folder}")
        return True


def _compute_batch_index(order: Column, bounds: list) -> Column:
    """Return the batch index: the number of ascending ``bounds`` less than ``order``."""
    batch_index = when(order > bounds[-1], len(bounds))
    for index in reversed(range(1, len(bounds))):
        batch_index = batch_index.when(order > bounds[index - 1], index)
    return batch_index.otherwise(0)

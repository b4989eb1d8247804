"""Materialize intermediate results in the cluster's shared checkpoint folder.

A staged table truncates lineage, survives executor loss, and gives the planner size statistics.
It is deleted when the application ends, or earlier when the enclosing ``scratch_scope`` exits.
If no checkpoint folder is configured, the session's warehouse folder is used instead.
"""

from collections.abc import Iterator
from contextlib import contextmanager
from contextvars import ContextVar

from pyspark.sql import DataFrame, SparkSession

from spendwatch.session import is_single_process
from spendwatch.sources.paths import OwnedFolder, SharedPath

CHECKPOINT_SETTING = "spark.checkpoint.dir"
WAREHOUSE_SETTING = "spark.sql.warehouse.dir"

_scoped_folders: ContextVar[list[OwnedFolder] | None] = ContextVar(
    "made_in_scope", default=None
)


def create_scratch_folder(spark: SparkSession, label: str) -> SharedPath:
    """Create an empty temporary folder accessible to all executors."""
    folder = OwnedFolder(_get_shared_root(spark), f"scratch-{label}")
    folder.remove_at_exit()
    tracked_folders = _scoped_folders.get()
    if tracked_folders is not None:
        tracked_folders.append(folder)
    return folder


def stage(df: DataFrame, spark: SparkSession | None = None) -> DataFrame:
    """Materialize ``df`` to Parquet and read it back, using the ``spark`` session if given."""
    spark = spark or df.sparkSession
    path = str(create_scratch_folder(spark, "stage"))
    df.write.mode("append").parquet(path)
    return spark.read.schema(df.schema).parquet(path)


@contextmanager
def scratch_scope() -> Iterator[None]:
    """Delete data staged in the block on exit. Use for jobs that persist results elsewhere."""
    tracked_folders: list[OwnedFolder] = []
    token = _scoped_folders.set(tracked_folders)
    try:
        yield
    finally:
        _scoped_folders.reset(token)
        for folder in tracked_folders:
            folder.remove()


def _get_shared_root(spark: SparkSession) -> SharedPath:
    checkpoint_dir = (
        spark.conf.get(CHECKPOINT_SETTING, None)
        or spark.sparkContext.getCheckpointDir()
    )
    root = SharedPath(spark, checkpoint_dir or spark.conf.get(WAREHOUSE_SETTING))
    if (
        not checkpoint_dir
        and str(root).startswith("file:")
        and not is_single_process(spark)
    ):
        raise RuntimeError(
            f"Set {CHECKPOINT_SETTING} to a folder that all executors share."
        )
    return root

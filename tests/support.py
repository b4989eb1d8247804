"""Helpers for building small test inputs and comparing results."""

from collections import Counter
from contextlib import contextmanager
from datetime import date, datetime, timedelta
from decimal import Decimal
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq

from spendwatch.operators.joins import MAX_BROADCAST_BYTES_SETTING
from spendwatch.operators.skew import SLICE_ROWS_SETTING
from spendwatch.schema import FEED_SCHEMA
from spendwatch.streaming.runner import read_stream

# Force the large-input code paths: split hot keys and disable dimension table broadcasts.
LARGE_INPUT_SETTINGS = {SLICE_ROWS_SETTING: "10", MAX_BROADCAST_BYTES_SETTING: "0"}

START = datetime(2026, 6, 1)
TIME = pa.timestamp("us")
MONEY = pa.decimal128(18, 2)
FEED_ARROW_SCHEMA = pa.schema(
    {
        "secuencia": pa.int64(),
        "fecha_archivo": pa.date32(),
        "id_transaccion": pa.string(),
        "id_cliente": pa.string(),
        "fecha_hora": TIME,
        "monto_usd": MONEY,
        "tipo_comercio": pa.string(),
        "estado_transaccion": pa.string(),
    }
)
REVIEWS_ARROW_SCHEMA = pa.schema(
    {
        "id_revision": pa.int64(),
        "id_transaccion": pa.string(),
        "fecha_revision": TIME,
        "es_fraude": pa.bool_(),
    }
)


def timestamp_at_minute(minute):
    return None if minute is None else START + timedelta(minutes=minute)


def make_charge(
    transaction_id,
    minute=0,
    amount=10,
    *,
    customer="C",
    kind="nacional",
    status="aprobada",
    day=1,
):
    """Build a feed row without ``secuencia``, timestamped ``minute`` minutes after ``START``."""
    decimal_amount = None if amount is None else Decimal(str(amount))
    return (
        date(2026, 6, day),
        transaction_id,
        customer,
        timestamp_at_minute(minute),
        decimal_amount,
        kind,
        status,
    )


def table(rows, schema):
    return pa.Table.from_pylist([dict(zip(schema.names, row)) for row in rows], schema)


def make_feed_table(charges, start_sequence=1):
    return table(
        [(sequence, *row) for sequence, row in enumerate(charges, start_sequence)],
        FEED_ARROW_SCHEMA,
    )


def make_feed_df(spark, *charges):
    """Build a feed DataFrame with the charges numbered in the given order."""
    return spark.createDataFrame(make_feed_table(charges), FEED_SCHEMA)


class FeedHarness:
    """A landing directory for charge batches and the store a streaming job updates from it."""

    def __init__(self, spark, landing_dir, store):
        landing_dir.mkdir()
        self.folder = landing_dir
        self.store = store
        self.landed = 0
        self.stream = read_stream(spark, str(landing_dir))

    def land(self, *charges):
        pq.write_table(make_feed_table(charges, self.landed), self.folder / "_landing")
        (self.folder / "_landing").rename(self.folder / f"{self.landed}.parquet")
        self.landed += len(charges)

    def run(self, start_query, *charges):
        if charges:
            self.land(*charges)
        start_query(self.stream, self.store).awaitTermination()
        return self.store.snapshot()


def collect_row_counts(result, *columns):
    """Collect the rows of a DataFrame or Arrow table into a Counter, rounding doubles."""
    arrow_table = result if isinstance(result, pa.Table) else result.toArrow()
    column_values = (
        arrow_table[name].to_pylist() for name in columns or arrow_table.column_names
    )
    return Counter(
        tuple(round(value, 9) if isinstance(value, float) else value for value in row)
        for row in zip(*column_values)
    )


def collect_as_dict(result, key_column, value_column):
    """Collect two columns into a dictionary, asserting that the keys are unique."""
    pairs = list(collect_row_counts(result, key_column, value_column).elements())
    assert len(dict(pairs)) == len(pairs)
    return dict(pairs)


def collect_sorted_values(df, column):
    """Return a column's values, sorted with nulls last."""
    values = df.select(column).toArrow()[column].to_pylist()
    return sorted(values, key=nulls_last)


def nulls_last(*values):
    return tuple((value is None, value) for value in values)


def run_sql(sql, data_dir):
    """Run a DuckDB query against the Parquet tables in ``data_dir``."""
    with duckdb.connect() as connection:
        for path in Path(data_dir).glob("*.parquet"):
            connection.read_parquet(str(path)).create_view(path.stem)
        return connection.sql(sql).to_arrow_table()


def assert_matches_sql(df, sql, data_dir):
    actual = df.toArrow()
    expected = run_sql(sql, data_dir)
    assert actual.column_names == expected.column_names
    assert actual.schema.types == expected.schema.types
    assert collect_row_counts(actual) == collect_row_counts(expected)
    return actual


def read_deduplicated_rows(data_dir):
    """Return the first feed row for each transaction ID as a dictionary, without using Spark."""
    rows_by_id = {}
    for row in (
        pq.read_table(f"{data_dir}/transacciones.parquet")
        .sort_by("secuencia")
        .to_pylist()
    ):
        rows_by_id.setdefault(row["id_transaccion"], row)
    return list(rows_by_id.values())


def group_rows(rows, key):
    groups = {}
    for row in rows:
        groups.setdefault(row[key], []).append(row)
    return groups


def list_data_files(store):
    """Return the paths of all Parquet files under the store's root."""
    return set(Path(str(store.root).removeprefix("file:")).rglob("*.parquet"))


def interrupt(*args, **kwargs):
    """Simulate a job failure when patched in for one of its steps."""
    raise OSError("interrupted")


@contextmanager
def rows_moved(spark):
    """Yield a Counter of the block's ``read``, ``shuffled`` and ``wrote`` rows, filled on exit."""
    metrics = Counter()
    with _capture_stages(spark) as stages:
        yield metrics
    for stage in stages:
        metrics.update(
            read=stage.inputRecords(),
            shuffled=stage.shuffleWriteRecords(),
            wrote=stage.outputRecords(),
        )


def measure_peak_task_memory(spark, action):
    """Run the action and return the highest peak execution memory of any task, in bytes."""
    with _capture_stages(spark) as stages:
        action()
    status_store = spark.sparkContext._jsc.sc().statusStore()
    peak_bytes = 0
    for stage in stages:
        tasks = status_store.taskList(
            stage.stageId(), stage.attemptId(), stage.numTasks()
        )
        for index in range(tasks.size()):
            peak_bytes = max(
                peak_bytes, tasks.apply(index).taskMetrics().get().peakExecutionMemory()
            )
    return peak_bytes


@contextmanager
def _capture_stages(spark):
    jvm_context = spark.sparkContext._jsc.sc()
    stages = []
    first_job_id = jvm_context.dagScheduler().numTotalJobs()
    yield stages
    jvm_context.listenerBus().waitUntilEmpty()
    tracker = spark.sparkContext.statusTracker()
    jobs = map(
        tracker.getJobInfo,
        range(first_job_id, jvm_context.dagScheduler().numTotalJobs()),
    )
    for stage_id in {stage_id for job in jobs for stage_id in job.stageIds}:
        if tracker.getStageInfo(stage_id):
            stages.append(jvm_context.statusStore().lastStageAttempt(stage_id))

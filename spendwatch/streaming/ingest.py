"""Ingest and report on each incoming delivery exactly once, as an independent snapshot.

The store holds the three star schema tables, the spike report and the quarantine, all partitioned
by delivery day, and an audit table with one row per delivery. A late-arriving file triggers a full
reload of its day only, so the result never depends on trigger timing.
Files outside any day folder are recorded as a failed delivery with a null day.
"""

from collections.abc import Sequence
from datetime import date
from functools import reduce
from itertools import batched

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, count_if, isnull, lit, when
from pyspark.sql.streaming import StreamingQuery

from spendwatch.functions.money import Number
from spendwatch.functions.rules import SPIKE_MULTIPLE, UNUSUAL_LIMIT
from spendwatch.operators.joins import join_on
from spendwatch.operators.spikes import TransactionSchema, find_spikes
from spendwatch.operators.star import Star
from spendwatch.plans.deliveries import (
    FILE_DATE_COLUMN,
    DeliveryOutcome,
    write_deliveries,
)
from spendwatch.plans.files import archived_files
from spendwatch.schema import CUSTOMERS, FACTS, MERCHANTS, QUARANTINE, SPIKE_REPORT
from spendwatch.sources.csv_files import CsvFolder, ParsedFiles
from spendwatch.sources.csv_listing import day_of
from spendwatch.sources.scratch import scratch_scope
from spendwatch.sources.store import Days, Draft, Snapshot, Store, collect_distinct_days
from spendwatch.sources.tables import create_small_table
from spendwatch.streaming.runner import commit_batches

DAYS_PER_COMMIT = 7
DELIVERIES = "deliveries"
DELIVERIES_SCHEMA = (
    "fecha_archivo date, published boolean, records bigint, facts bigint, customers bigint, "
    "merchant_types bigint, unusual bigint, spikes bigint, problems string"
)


def start_ingest(
    source: CsvFolder,
    store: Store,
    every: str | None = None,
    limit: Number = UNUSUAL_LIMIT,
    multiple: Number = SPIKE_MULTIPLE,
    days_per_commit: int = DAYS_PER_COMMIT,
) -> StreamingQuery:
    """Start ingesting day folders. A failed delivery is recorded and does not block the others.

    A backlog is committed ``days_per_commit`` deliveries at a time, and a restart resumes from the
    last commit. The file stream source ignores empty files, hidden files and files in hidden
    folders, so those are checked at each startup.
    """

    def process_batch(batch_df: DataFrame, draft: Draft) -> None:
        finished_days = draft.notes.get("finished_days", [])
        pending_days = (
            day
            for day in collect_distinct_days(batch_df, col(FILE_DATE_COLUMN))
            if str(day) not in finished_days
        )
        for chunk_index, days in enumerate(
            batched(sorted(pending_days, key=str), days_per_commit)
        ):
            if chunk_index:
                draft.commit(finished_days=finished_days)
            _load_days(source, days, draft, limit, multiple)
            finished_days = [*finished_days, *map(str, days)]
        draft.notes.pop("finished_days", None)

    with store.draft() as draft:
        hidden_files = source.unwatched_names()
        if changed_files := set(hidden_files).symmetric_difference(
            draft.notes.get("hidden_files", [])
        ):
            _load_days(source, set(map(day_of, changed_files)), draft, limit, multiple)
            draft.commit(hidden_files=hidden_files)
    return commit_batches(
        source.arrivals(), store, process_batch, every, stateful=False
    )


def read_delivery_star(snapshot: Snapshot, day: date) -> Star:
    """Read the star schema tables for one delivery. They are empty if the delivery failed."""
    return Star.read(lambda name: snapshot.read(name, [day]).drop(FILE_DATE_COLUMN))


def daily_file_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest the delivered files and return each delivery's publish status and row counts."""
    store = Store.temporary(spark)
    start_ingest(archived_files(spark, data_dir, by_day=True), store).awaitTermination()
    return (
        store.snapshot().read(DELIVERIES, or_empty=DELIVERIES_SCHEMA).drop("problems")
    )


def _load_days(
    source: CsvFolder, days: Days, draft: Draft, limit: Number, multiple: Number
) -> None:
    with scratch_scope():
        parsed = source.contents(days).parse(per_day=True)
        outcomes = write_deliveries(draft, parsed, limit)
        facts_df = draft.read(FACTS, days)
        spikes_df = find_spikes(
            facts_df,
            multiple,
            ledger=TransactionSchema(per=[FILE_DATE_COLUMN]),
            sort=False,
        )
        report_tables = {SPIKE_REPORT: spikes_df, QUARANTINE: parsed.quarantine()}
        draft.together(draft.replace_days, report_tables, col(FILE_DATE_COLUMN), days)
        is_replaced = coalesce(
            col(FILE_DATE_COLUMN).isin([day for day in days if day]), lit(False)
        )
        if None in days:
            is_replaced |= isnull(FILE_DATE_COLUMN)
        retained_df = draft.read(DELIVERIES, or_empty=DELIVERIES_SCHEMA).where(
            ~is_replaced
        )
        draft.replace(
            DELIVERIES,
            retained_df.unionByName(_build_delivery_audit(draft, parsed, outcomes)),
        )


def _build_delivery_audit(
    draft: Draft, parsed: ParsedFiles, outcomes: Sequence[DeliveryOutcome]
) -> DataFrame:
    """Build an audit row with input and output counts for each delivery in the batch."""
    input_stats_df = create_small_table(
        draft.store.spark,
        (
            (
                outcome.day,
                outcome.passed,
                parsed.record_count(outcome.day),
                ", ".join(outcome.problems) or None,
            )
            for outcome in outcomes
        ),
        "fecha_archivo date, published boolean, records bigint, problems string",
    )
    days = {outcome.day for outcome in outcomes}
    count_aliases = {
        FACTS: "facts",
        CUSTOMERS: "customers",
        MERCHANTS: "merchant_types",
    }
    count_aliases[SPIKE_REPORT] = "spikes"
    tagged_df = reduce(
        lambda acc, df: acc.unionByName(df, allowMissingColumns=True),
        (
            draft.read(table, days).withColumn("table", lit(table))
            for table in count_aliases
        ),
    )
    output_stats_df = tagged_df.groupBy(FILE_DATE_COLUMN).agg(
        count_if("es_monto_inusual").alias("unusual"),
        *(
            count_if(col("table") == table).alias(name)
            for table, name in count_aliases.items()
        ),
    )
    count_columns = output_stats_df.drop(FILE_DATE_COLUMN).columns
    return join_on(
        input_stats_df, output_stats_df, [FILE_DATE_COLUMN], "left"
    ).withColumns(
        {name: when(col("published"), coalesce(name, lit(0))) for name in count_columns}
    )

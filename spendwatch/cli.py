"""Clean card transactions, load them into a star schema and detect fraud.

The exit status is 0 only if the command fully succeeded, so a scheduler can chain and retry runs.
"""

import logging
from argparse import ArgumentParser, Namespace
from collections.abc import Callable, Sequence
from decimal import Decimal

from pyspark.sql import DataFrame

from spendwatch.catalog import JOBS
from spendwatch.errors import LoadError
from spendwatch.functions.rules import SPIKE_MULTIPLE, UNUSUAL_LIMIT
from spendwatch.operators.cleaning import keep_last
from spendwatch.plans import (
    daily,
    deliveries,
    dimensions,
    history,
    incremental,
    intake,
    warehouse,
)
from spendwatch.schema import MERCHANTS, REVIEWS_SCHEMA
from spendwatch.session import get_session
from spendwatch.sources import tables
from spendwatch.sources.csv_files import CsvFolder
from spendwatch.sources.database import SETTINGS_PREFIX, Database
from spendwatch.sources.scratch import stage
from spendwatch.sources.store import Store
from spendwatch.streaming import (
    alerts,
    ingest,
    lateness,
    reviews,
    sessions,
    star,
    totals,
)
from spendwatch.streaming.runner import BATCH_BYTES, read_stream

log = logging.getLogger("spendwatch")

FEED_STREAMS = {
    "star": star.start_star_load,
    "spike-alerts": alerts.start_spike_alerts,
    "hourly-totals": totals.start_hourly_totals,
    "rejection-bursts": totals.start_rejection_bursts,
    "exposure": totals.start_customer_exposure,
    "sessions": sessions.start_sessions,
    "late-rows": lateness.start_late_rows,
}

FACT_MERGES = {
    "append": history.append_unseen,
    "upsert": history.upsert_latest,
    "backfill": history.backfill_late,
}

_ARGUMENTS = {
    "input": {"help": "a CSV file, or a folder of them"},
    "store": {"help": "the folder of the published tables"},
    "feed": {"help": "the folder where Parquet files of feed rows land"},
    "reviews": {"help": "the folder where Parquet files of verdicts land"},
    "data": {"help": "a folder with the standard Parquet tables"},
    "table": {"help": "the name of a table in the store"},
    "statement": {"help": "a query that names the store's tables"},
    "how": {"choices": FACT_MERGES},
    "stream": {"choices": FEED_STREAMS},
    "job": {
        "choices": JOBS,
        "metavar": "job",
        "help": "one of the names that 'list' prints",
    },
    "--batch-days": {
        "type": int,
        "default": ingest.DAYS_PER_COMMIT,
        "help": "days per commit",
    },
    "--batch-bytes": {
        "type": int,
        "default": BATCH_BYTES,
        "help": "bytes of files per batch",
    },
    "--limit": {
        "type": Decimal,
        "default": UNUSUAL_LIMIT,
        "help": "flag larger amounts abroad",
    },
    "--multiple": {
        "type": Decimal,
        "default": SPIKE_MULTIPLE,
        "help": "the jump that is a spike",
    },
    "--run-id": {
        "help": "names the run; give it again to retry only the unfinished steps"
    },
    "--every": {
        "help": "keep running at this interval, such as '1 minute', instead of once"
    },
    "--output": {
        "help": "a new folder to write the result to, instead of showing its top"
    },
    "--version": {"type": int, "help": "an earlier version of the store"},
    "--keep": {
        "type": int,
        "default": 1,
        "help": "how many versions must stay readable",
    },
}


def load(args: Namespace) -> None:
    """Overwrite the star schema with the contents of the CSV files."""
    daily.load_star(_get_csv_source(args), _get_store(args), args.limit)


def run(args: Namespace) -> None:
    """Load the star schema and, if the load succeeds, report spending spikes."""
    report = daily.run_daily(
        _get_csv_source(args), _get_store(args), args.run_id, args.limit, args.multiple
    )
    _write_or_show(report, args)


def run_database(args: Namespace) -> None:
    """Load the star schema into a database and store a sorted report of its spending spikes."""
    database = Database.from_settings(get_session())
    if database is None:
        raise LoadError(f"Set {SETTINGS_PREFIX}url to the address of the database")
    source = _get_csv_source(args)
    store = _get_store(args)
    report = warehouse.run_through_database(
        source, database, store, args.limit, args.multiple
    )
    _write_or_show(report, args)


def take_in(args: Namespace) -> None:
    """Ingest all valid files into one table and report the status of every file."""
    file_report = intake.take_in(_get_csv_source(args), _get_store(args))
    _write_or_show(file_report.orderBy("archivo"), args)
    if n_rejected := file_report.where("refusal IS NOT NULL").count():
        raise LoadError(
            f"{n_rejected} files were refused; the table {intake.FILES} says why"
        )


def refresh(args: Namespace) -> None:
    """Overwrite the star schema with each daily delivery in order, skipping invalid ones."""
    results = deliveries.refresh_star(
        _get_csv_source(args), _get_store(args), args.limit
    )
    failed_days = [str(result.day) for result in results if not result.passed]
    if failed_days:
        raise LoadError(f"These deliveries failed: {', '.join(failed_days)}")


def ingest_files(args: Namespace) -> None:
    """Load and report each newly landed delivery as a separate snapshot."""
    options = args.every, args.limit, args.multiple, args.batch_days
    ingest.start_ingest(
        _get_csv_source(args), _get_store(args), *options
    ).awaitTermination()


def import_star(args: Namespace) -> None:
    """Import a data directory's existing star schema for incremental updates with 'merge'."""
    spark, store = get_session(), _get_store(args)
    dimensions.import_customers(tables.read_stored_customers(spark, args.data), store)
    dimensions.import_merchants(tables.read_stored_merchants(spark, args.data), store)
    history.import_facts(tables.read_stored_facts(spark, args.data), store)


def merge(args: Namespace) -> None:
    """Merge a data directory's feed into an imported star schema: dimensions first, then facts."""
    feed = tables.read_feed(get_session(), args.data)
    store = _get_store(args)
    if args.how == "upsert":
        # An upsert inserts the latest row per id, so the dimensions must cover that row.
        feed = stage(keep_last(feed))
    dimensions.merge_customers(feed, store)
    dimensions.extend_merchants(feed, store)
    FACT_MERGES[args.how](feed, store, store.read(MERCHANTS))


def report_new(args: Namespace) -> None:
    """Report spikes in unprocessed feed files, using the baselines persisted in the store."""
    spark, store = get_session(), _get_store(args)
    if incremental.BASELINES not in store.snapshot().tables:
        incremental.initialize_baselines(
            tables.read_stored_facts(spark, args.data), store
        )
    feed = tables.read_feed(spark, args.data)
    _write_or_show(
        incremental.report_new_files(feed, store, multiple=args.multiple), args
    )


def stream(args: Namespace) -> None:
    """Run a streaming job to update its tables from the feed."""
    feed = read_stream(get_session(), args.feed, batch_bytes=args.batch_bytes)
    FEED_STREAMS[args.stream](feed, _get_store(args), args.every).awaitTermination()


def stream_reviews(args: Namespace) -> None:
    """Join the feed's unusual transactions with analyst verdicts."""
    feed = read_stream(get_session(), args.feed, batch_bytes=args.batch_bytes)
    verdicts = read_stream(
        get_session(), args.reviews, REVIEWS_SCHEMA, args.batch_bytes
    )
    reviews.start_alert_reviews(
        feed, verdicts, _get_store(args), args.every
    ).awaitTermination()


def query(args: Namespace) -> None:
    """Run a registered job on a data directory."""
    _write_or_show(JOBS[args.job](get_session(), args.data), args)


def sql(args: Namespace) -> None:
    """Run Spark SQL on the published tables of a store."""
    _get_store(args).snapshot(args.version).create_views()
    _write_or_show(get_session().sql(args.statement), args)


def list_jobs(args: Namespace) -> None:
    """Print the name and summary of each registered job."""
    for name, job in JOBS.items():
        print(f"{name}: {job.__doc__.splitlines()[0]}")


def compact(args: Namespace) -> None:
    """Compact the small files created by appends to a table."""
    _get_store(args).compact(args.table)


def list_unused(args: Namespace) -> None:
    """Print the directories referenced only by old versions of a store."""
    for folder in _get_store(args).unused_folders(args.keep):
        print(folder)


def build_parser() -> ArgumentParser:
    parser = ArgumentParser(prog="spendwatch", description=__doc__)
    subparsers = parser.add_subparsers(required=True, metavar="command")

    def add_command(
        name: str, action: Callable[[Namespace], None], arguments: str
    ) -> None:
        subparser = subparsers.add_parser(
            name, help=action.__doc__, description=action.__doc__
        )
        subparser.set_defaults(action=action)
        for argument in arguments.split():
            subparser.add_argument(argument, **_ARGUMENTS[argument])

    add_command("run", run, "input store --run-id --limit --multiple --output")
    add_command("run-database", run_database, "input store --limit --multiple --output")
    add_command("load", load, "input store --limit")
    add_command("intake", take_in, "input store --output")
    add_command("refresh", refresh, "input store --limit")
    add_command(
        "ingest", ingest_files, "input store --every --batch-days --limit --multiple"
    )
    add_command("import", import_star, "data store")
    add_command("merge", merge, "how data store")
    add_command("report-new", report_new, "data store --multiple --output")
    add_command("stream", stream, "stream feed store --every --batch-bytes")
    add_command(
        "stream-reviews", stream_reviews, "feed reviews store --every --batch-bytes"
    )
    add_command("query", query, "job data --output")
    add_command("sql", sql, "store statement --version --output")
    add_command("list", list_jobs, "")
    add_command("compact", compact, "store table")
    add_command("unused", list_unused, "store --keep")
    return parser


def main(argv: Sequence[str] | None = None) -> int:
    args = build_parser().parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(levelname)s %(name)s: %(message)s")
    log.setLevel(logging.INFO)
    try:
        args.action(args)
    except LoadError as exc:
        log.error("%s", exc, exc_info=exc.__cause__)
        return 1
    return 0


def _get_csv_source(args: Namespace) -> CsvFolder:
    return CsvFolder(get_session(), args.input)


def _get_store(args: Namespace) -> Store:
    return Store(get_session(), args.store)


def _write_or_show(df: DataFrame, args: Namespace) -> None:
    if args.output:
        df.write.parquet(args.output)
    else:
        df.show(truncate=40)

"""Load each daily delivery as an independent batch that succeeds or fails atomically.

All available deliveries are cleaned, modelled, written and audited in one pass, partitioned by day.
"""

import logging
from dataclasses import dataclass
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from spendwatch.errors import LoadError, as_load_error
from spendwatch.functions.money import Number
from spendwatch.functions.rules import UNUSUAL_LIMIT
from spendwatch.operators.cleaning import apply_amount_rules
from spendwatch.operators.star import Star
from spendwatch.plans.files import archived_files
from spendwatch.schema import FACTS, FACTS_SCHEMA, QUARANTINE, SPIKE_REPORT, STAR_TABLES
from spendwatch.sources.csv_files import CsvFolder, ParsedFiles
from spendwatch.sources.csv_format import SKIPPED, SOUND
from spendwatch.sources.csv_listing import day_of
from spendwatch.sources.scratch import scratch_scope
from spendwatch.sources.store import Draft, Store

log = logging.getLogger(__name__)

FILE_DATE_COLUMN = "fecha_archivo"


@dataclass(frozen=True)
class DeliveryOutcome:
    """The result of loading one delivery. Files outside a dated folder fail with ``day=None``."""

    day: date | None
    problems: tuple[str, ...]

    @property
    def passed(self) -> bool:
        return not self.problems


def write_deliveries(
    draft: Draft, parsed: ParsedFiles, unusual_limit: Number = UNUSUAL_LIMIT
) -> list[DeliveryOutcome]:
    """Write a star schema per delivery to day-partitioned tables; return outcomes in date order.

    A delivery fails if it has a rejected file, a malformed line or a key constraint violation,
    leaving no rows for that day in the draft. The draft must have no uncommitted writes on entry.
    """
    errors_by_day = _collect_parse_errors(parsed)
    original_tables = dict(draft.tables)
    while True:
        valid_days = [day for day, errors in errors_by_day.items() if not errors]
        cleaned_df = apply_amount_rules(
            parsed.first_records.where(col(FILE_DATE_COLUMN).isin(valid_days)),
            unusual_limit,
        )
        tables = Star.build(cleaned_df, per=[FILE_DATE_COLUMN]).tables()
        written_tables = draft.together(
            draft.replace_days, tables, col(FILE_DATE_COLUMN), set(errors_by_day)
        )
        violations = (
            Star.read(written_tables.get).broken_keys(per=[FILE_DATE_COLUMN]).collect()
        )
        if not violations:
            break
        # Roll back and retry without the failed days so they leave no orphaned files.
        for day, constraint, row_count in violations:
            errors_by_day[day].append(f"{constraint} ({row_count} rows)")
        draft.discard()
        draft.tables = dict(original_tables)

    days = sorted(errors_by_day, key=lambda day: day or date.min)
    outcomes = [DeliveryOutcome(day, tuple(sorted(errors_by_day[day]))) for day in days]
    for outcome in outcomes:
        if not outcome.passed:
            log.warning(
                "The delivery of %s failed: %s",
                outcome.day,
                ", ".join(outcome.problems),
            )
    return outcomes


def refresh_star(
    csv_folder: CsvFolder, store: Store, unusual_limit: Number = UNUSUAL_LIMIT
) -> list[DeliveryOutcome]:
    """Overwrite the star schema with each valid delivery in date order, and return all outcomes.

    A failed delivery changes nothing. Deliveries older than the published one are skipped.
    Raises ``LoadError`` if the folder contains no deliveries.
    """
    with as_load_error(
        f"Could not load {csv_folder.path}"
    ), scratch_scope(), store.draft() as draft:
        published_day = date.fromisoformat(
            draft.notes.get("delivery", date.min.isoformat())
        )
        contents = csv_folder.contents(
            {None, *(day for day in csv_folder.days() if day >= published_day)}
        )
        if (
            not contents.files
            and min(csv_folder.days(), default=published_day) >= published_day
        ):
            raise LoadError(f"{csv_folder.path}: there is no input")
        draft.drop(*STAR_TABLES, QUARANTINE, SPIKE_REPORT)
        outcomes = write_deliveries(draft, contents.parse(per_day=True), unusual_limit)
        partitioned_tables = {name: draft.tables[name] for name in STAR_TABLES}
        for outcome in outcomes:
            if outcome.passed:
                for name, table in partitioned_tables.items():
                    draft.tables[name] = table.on_days([outcome.day]).without_column(
                        FILE_DATE_COLUMN
                    )
                draft.commit(delivery=outcome.day.isoformat())
    return outcomes


def publish_star(spark: SparkSession, data_dir: str) -> DataFrame:
    """Refresh the star schema from each delivery in turn and return the last published fact table."""
    csv_folder = archived_files(spark, data_dir, by_day=True)
    store = Store.temporary(spark)
    if csv_folder.days():
        refresh_star(csv_folder, store)
    return store.snapshot().read(FACTS, or_empty=FACTS_SCHEMA)


def _collect_parse_errors(parsed: ParsedFiles) -> dict[date | None, list[str]]:
    """Collect file-level and line-level errors by delivery day."""
    errors_by_day: dict[date | None, list[str]] = {}
    for file in parsed.source.files:
        day = day_of(file.name)
        file_error = (
            file.refusal() if day else "is in no folder that is named for a day"
        )
        errors_by_day.setdefault(day, []).extend(
            [f"{file.name} {file_error}"] if file_error else []
        )
    for day, errors in errors_by_day.items():
        error_counts = (
            item
            for item in parsed.verdicts[day].items()
            if item[0] not in (SOUND, SKIPPED)
        )
        errors += [
            f"{reason} ({line_count} lines)" for reason, line_count in error_counts
        ]
    return errors_by_day

"""Maintain the fact table incrementally instead of rebuilding it.

The table is partitioned by transaction date, so a change writes only the affected partitions.
Each job is a single atomic commit and is idempotent: rerunning it with the same feed changes
nothing. ``added_in`` and ``changed_in`` hold the store versions that inserted a row and that last
updated it.

Stored rows are prefiltered by the feed's ids before the shuffle, so a small merge shuffles about as
many rows as its batch contains. Files are sorted by id, so looking up a few ids reads few pages.
"""

from decimal import Decimal

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_set,
    count,
    count_if,
    inline,
    isnotnull,
    isnull,
    lit,
    struct,
    when,
)

from spendwatch.functions.money import Number, total
from spendwatch.functions.rules import (
    UNUSUAL_LIMIT,
    imputed_amount,
    is_approved,
    is_international,
    is_unusual,
)
from spendwatch.functions.times import event_day, is_in_dates
from spendwatch.operators.cleaning import apply_amount_rules, keep_first, keep_last
from spendwatch.operators.joins import distinct_keys, join_dimension
from spendwatch.operators.narrowing import prune_to_batch_keys
from spendwatch.operators.ordered import OrderedGroups
from spendwatch.operators.scans import following, previous, row_number
from spendwatch.operators.skew import Sample
from spendwatch.schema import FACTS, RECORD_FIELDS
from spendwatch.sources.scratch import scratch_scope, stage
from spendwatch.sources.store import Draft, Snapshot, Store, collect_distinct_days
from spendwatch.sources.tables import (
    read_feed,
    read_stored_facts,
    read_stored_merchants,
)

STATUS_HISTORY = "status_history"

_TRACKED_COLUMNS = ("estado_transaccion", "monto_usd")
_ID_SORT_ORDER = ("id_transaccion",)


def import_facts(facts: DataFrame, store: Store) -> None:
    """Import an existing fact table as is, including duplicates and null ids."""
    with store.draft() as draft:
        draft.replace(
            FACTS, _with_version_columns(facts, draft), event_day(), _ID_SORT_ORDER
        )
        draft.commit()


def append_unseen(
    feed: DataFrame, store: Store, merchants: DataFrame | None = None
) -> None:
    """Append the first row of each new id, with its merchant key from ``merchants`` if given."""
    with scratch_scope(), store.draft() as draft:
        _insert_new_facts(feed, lit(True), draft, merchants)
        draft.commit()


def fact_incremental_append(spark: SparkSession, data_dir: str) -> DataFrame:
    """Append the feed's new transactions to a copy of the stored facts and return all rows."""
    facts = read_stored_facts(spark, data_dir)
    store = Store.temporary(spark)
    import_facts(facts, store)
    append_unseen(
        read_feed(spark, data_dir), store, read_stored_merchants(spark, data_dir)
    )
    snapshot = store.snapshot()
    is_inserted = col("added_in") == snapshot.version
    return snapshot.read(FACTS).select(*facts.columns, is_inserted.alias("inserted"))


def upsert_latest(
    feed: DataFrame, store: Store, merchants: DataFrame | None = None
) -> None:
    """Upsert the latest row per id: update the stored status and amount, or insert a new fact.

    ``merchants`` supplies the merchant key of inserted rows. It is required once the table has
    the ``es_monto_inusual`` column.
    """
    with scratch_scope(), store.draft() as draft:
        latest = keep_last(_drop_null_ids(feed)).withColumn(
            "monto_usd", imputed_amount()
        )
        changes = stage(
            _detect_changes(
                latest,
                _read_candidate_facts(feed, draft, "fecha_hora", *_TRACKED_COLUMNS),
            )
        )
        updates = changes.where(isnotnull("stored_on"))
        affected_days = collect_distinct_days(
            updates.select(inline("stored_on")), col("day")
        )
        updated = _apply_updates(
            draft.read(FACTS, affected_days), _with_version_columns(updates, draft)
        )
        if "es_monto_inusual" in updated.columns:
            if merchants is None:
                raise ValueError(
                    "Changed amounts can only be flagged with the merchant dimension"
                )
            updated = _with_unusual_flag(updated, merchants, _get_unusual_limit(draft))
        inserts = _to_fact_rows(changes.where(isnull("stored_on")), draft, merchants)
        draft.replace_days(
            FACTS, updated.unionByName(inserts), event_day(), affected_days
        )
        draft.commit()


def fact_status_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert the feed into a copy of the stored facts and label each row with its merge action."""
    snapshot = _build_upserted_store(spark, data_dir).snapshot()
    action = (
        when(col("added_in") == snapshot.version, "inserted")
        .when(col("changed_in") == snapshot.version, "updated")
        .otherwise("unchanged")
    )
    return (
        snapshot.read(FACTS).withColumn("action", action).drop("added_in", "changed_in")
    )


def find_restated_days(before: Snapshot, after: Snapshot) -> DataFrame:
    """Return the days in ``before`` whose row count or approved total differs in ``after``.

    Only partitions whose files differ between the two snapshots are read.
    """
    old = before.tables[FACTS]
    new = after.tables[FACTS]
    days = {
        day
        for day in old.days()
        if old.on_days([day]).folders != new.on_days([day]).folders
    }
    old_rows = before.read(FACTS, days).withColumn("is_old", lit(True))
    new_rows = after.read(FACTS, days).withColumn("is_old", lit(False))
    is_old = col("is_old")
    approved_amount = when(is_approved(), col("monto_usd"))
    return (
        old_rows.unionByName(new_rows, allowMissingColumns=True)
        .groupBy(event_day().alias("event_day"))
        .agg(
            count_if(is_old).alias("rows_before"),
            count_if(~is_old).alias("rows_after"),
            total(when(is_old, approved_amount)).alias("approved_before"),
            total(when(~is_old, approved_amount)).alias("approved_after"),
        )
        .where("rows_before != rows_after OR approved_before != approved_after")
    )


def restated_days(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the stored days whose totals change on upserting the feed, making reports stale."""
    store = _build_upserted_store(spark, data_dir)
    return find_restated_days(store.snapshot(1), store.snapshot())


def backfill_late(
    feed: DataFrame, store: Store, merchants: DataFrame | None = None
) -> None:
    """Backfill new transactions into existing date partitions, ignoring those of other dates."""
    with scratch_scope(), store.draft() as draft:
        stored_days = [day for day in draft.tables[FACTS].days() if day is not None]
        _insert_new_facts(feed, is_in_dates(event_day(), stored_days), draft, merchants)
        draft.commit()


def late_day_backfill(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backfill late-arriving rows into a copy of the stored facts; return daily control totals."""
    store = Store.temporary(spark)
    import_facts(read_stored_facts(spark, data_dir), store)
    backfill_late(read_feed(spark, data_dir), store)
    snapshot = store.snapshot()
    is_inserted = col("added_in") == snapshot.version
    return (
        snapshot.read(FACTS)
        .groupBy(event_day().alias("event_day"))
        .agg(
            count_if(~is_inserted).alias("rows_before"),
            count_if(is_inserted).alias("rows_added"),
            count("*").alias("rows_after"),
            total("monto_usd").alias("amount_after"),
        )
    )


def add_unusual_flag(
    store: Store, merchants: DataFrame, limit: Number = UNUSUAL_LIMIT
) -> None:
    """Add the ``es_monto_inusual`` column. Later inserts are flagged using the same ``limit``."""
    with store.draft() as draft:
        draft.replace(
            FACTS,
            _with_unusual_flag(draft.read(FACTS), merchants, limit),
            event_day(),
            _ID_SORT_ORDER,
        )
        draft.commit(unusual_limit=str(limit))


def unusual_flag_backfill(spark: SparkSession, data_dir: str) -> DataFrame:
    """Add the unusual-amount flag to a copy of the stored facts and return all rows."""
    facts = read_stored_facts(spark, data_dir)
    store = Store.temporary(spark)
    import_facts(facts, store)
    add_unusual_flag(store, read_stored_merchants(spark, data_dir))
    return store.read(FACTS).select(*facts.columns, "es_monto_inusual")


def build_status_history(feed: DataFrame) -> DataFrame:
    """Build an SCD Type 2 history with one row per change of a transaction's status or amount."""
    has_id = isnotnull("id_transaccion")
    by_id = OrderedGroups(
        Sample.of(feed).where(has_id), ["id_transaccion"], ["secuencia"]
    )
    state = struct(*_TRACKED_COLUMNS)
    with_previous = by_id.annotate(feed.where(has_id), {"before": previous(state)})
    changes = with_previous.where(~state.eqNullSafe(col("before")))
    versions = by_id.annotate(
        changes, {"version_no": row_number(), "valid_to": following("fecha_archivo")}
    )
    return versions.select(
        "id_transaccion",
        "version_no",
        *_TRACKED_COLUMNS,
        col("fecha_archivo").alias("valid_from"),
        "valid_to",
        isnull("valid_to").alias("is_current"),
    )


def status_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store the status and amount history that deduplication discards, and read it back."""
    versions = build_status_history(read_feed(spark, data_dir))
    return Store.temporary(spark).publish(STATUS_HISTORY, versions)


def _build_upserted_store(spark: SparkSession, data_dir: str) -> Store:
    store = Store.temporary(spark)
    import_facts(read_stored_facts(spark, data_dir).drop("id_comercio"), store)
    upsert_latest(read_feed(spark, data_dir), store)
    return store


def _drop_null_ids(feed: DataFrame) -> DataFrame:
    return feed.where(isnotnull("id_transaccion")).select("secuencia", *RECORD_FIELDS)


def _get_unusual_limit(draft: Draft) -> Number:
    return Decimal(draft.notes.get("unusual_limit", UNUSUAL_LIMIT))


def _with_version_columns(df: DataFrame, draft: Draft) -> DataFrame:
    return df.withColumns(
        {"added_in": lit(draft.version), "changed_in": lit(draft.version)}
    )


def _with_unusual_flag(
    facts: DataFrame, merchants: DataFrame, limit: Number
) -> DataFrame:
    """Flag unusual amounts. A merchant key is international if any of its dimension rows is."""
    international = (
        merchants.where(is_international())
        .select("id_comercio", "tipo_comercio")
        .distinct()
    )
    enriched = join_dimension(facts, international, ["id_comercio"])
    return enriched.withColumn("es_monto_inusual", is_unusual(limit)).drop(
        "tipo_comercio"
    )


def _to_fact_rows(
    df: DataFrame, draft: Draft, merchants: DataFrame | None
) -> DataFrame:
    """Clean feed rows, add merchant keys and version columns, and project to the fact schema."""
    if merchants is None:
        enriched = df.withColumn("id_comercio", lit(None))
    else:
        merchant_keys = merchants.groupBy("tipo_comercio").agg(
            F.min("id_comercio").alias("id_comercio")
        )
        enriched = join_dimension(df, merchant_keys, ["tipo_comercio"], null_safe=True)
    facts = _with_version_columns(
        apply_amount_rules(enriched, _get_unusual_limit(draft)), draft
    )
    return facts.select(*draft.tables[FACTS].schema.names)


def _read_candidate_facts(feed: DataFrame, draft: Draft, *columns: str) -> DataFrame:
    """Read the id and ``columns`` of the stored facts whose id may appear in the feed."""
    facts = draft.read(FACTS).select("id_transaccion", *columns)
    return prune_to_batch_keys(facts, _drop_null_ids(feed), _ID_SORT_ORDER)


def _insert_new_facts(
    feed: DataFrame, condition: Column, draft: Draft, merchants: DataFrame | None
) -> None:
    existing_ids = distinct_keys(_read_candidate_facts(feed, draft), "id_transaccion")
    inserts = (
        keep_first(_drop_null_ids(feed))
        .where(condition)
        .join(existing_ids, "id_transaccion", "anti")
    )
    draft.append(FACTS, _to_fact_rows(inserts, draft, merchants), event_day())


def _detect_changes(latest: DataFrame, facts: DataFrame) -> DataFrame:
    """Return new or changed rows, with the date partitions that hold their id in ``stored_on``."""
    state = struct(*_TRACKED_COLUMNS)
    stored = facts.groupBy("id_transaccion").agg(
        F.min(state).alias("least"),
        F.max(state).alias("greatest"),
        collect_set(struct(event_day().alias("day"))).alias("stored_on"),
    )
    unchanged = state.eqNullSafe(col("least")) & state.eqNullSafe(col("greatest"))
    return (
        latest.join(stored, "id_transaccion", "left")
        .where(~unchanged)
        .drop("least", "greatest")
    )


def _apply_updates(facts: DataFrame, updates: DataFrame) -> DataFrame:
    """Apply each update to the matching facts whose status or amount differs from it."""
    aliases = {name: f"new_{name}" for name in (*_TRACKED_COLUMNS, "changed_in")}
    new_values = updates.select("id_transaccion", *aliases).withColumnsRenamed(aliases)
    new_state = struct(*(col(aliases[name]).alias(name) for name in _TRACKED_COLUMNS))
    is_changed = isnotnull(aliases["changed_in"]) & (
        new_state != struct(*_TRACKED_COLUMNS)
    )
    assignments = {
        name: when(is_changed, col(aliases[name])).otherwise(col(name))
        for name in aliases
    }
    return (
        join_dimension(facts, new_values, ["id_transaccion"])
        .withColumns(assignments)
        .drop(*aliases.values())
    )

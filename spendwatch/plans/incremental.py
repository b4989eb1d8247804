"""Build the spike report incrementally, persisting each customer's latest amount between runs.

A run reads only the seen ids and baselines that may match its input files, and appends the
baselines it changes. A customer's current baseline is the one with the highest ``version``.
"""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, isnotnull, isnull, lit

from spendwatch.functions.money import Number
from spendwatch.functions.rules import (
    SPIKE_MULTIPLE,
    is_approved,
    has_customer_and_time,
    is_spike,
)
from spendwatch.operators.cleaning import keep_last, deduplicate_transactions
from spendwatch.operators.joins import distinct_keys
from spendwatch.operators.narrowing import prune_to_batch_keys
from spendwatch.operators.ordered import OrderedGroups, nulls_last
from spendwatch.operators.scans import following, previous
from spendwatch.operators.skew import Sample
from spendwatch.operators.spikes import CARD_SCHEMA
from spendwatch.schema import CHARGE_FIELDS, SPIKE_REPORT
from spendwatch.sources.scratch import scratch_scope, stage
from spendwatch.sources.store import Draft, Store, collect_distinct_days
from spendwatch.sources.tables import read_feed, read_stored_facts

BASELINES = "baselines"
SEEN_IDS = "seen_ids"


def initialize_baselines(facts: DataFrame, store: Store) -> None:
    """Reset the report, seeding state with fact ids and each customer's latest approved amount."""
    approved = facts.where(is_approved() & has_customer_and_time())
    latest_approvals = keep_last(
        approved.select("id_cliente", "fecha_hora", "id_transaccion", "monto_usd"),
        ["id_cliente"],
        nulls_last("fecha_hora", "id_transaccion", "monto_usd"),
    )
    with store.draft() as draft:
        draft.drop(SPIKE_REPORT, BASELINES, SEEN_IDS)
        _save_incremental_state(
            draft, latest_approvals, distinct_keys(facts, "id_transaccion")
        )
        draft.commit(reported_days=[])


def report_new_files(
    feed: DataFrame,
    store: Store,
    through: date = date.max,
    multiple: Number = SPIKE_MULTIPLE,
) -> DataFrame:
    """Append and return the spikes from unprocessed files dated on or before ``through``.

    Late-arriving rows are evaluated in arrival order, so reported spikes are never revised.
    """
    file_date = col("fecha_archivo")
    with scratch_scope(), store.draft() as draft:
        reported_days = [
            date.fromisoformat(iso_date) for iso_date in draft.notes["reported_days"]
        ]
        unreported = feed.where(~file_date.isin(reported_days))
        deduped = deduplicate_transactions(
            unreported, "fecha_archivo", *CHARGE_FIELDS, "estado_transaccion"
        )
        seen_ids = prune_to_batch_keys(
            draft.read(SEEN_IDS), unreported, ["id_transaccion"]
        ).toDF("seen")
        unseen = deduped.join(
            seen_ids, col("id_transaccion").eqNullSafe(col("seen")), "anti"
        )
        batch = stage(unseen.where(file_date <= through))

        baselines = _get_latest_baselines(
            prune_to_batch_keys(draft.read(BASELINES), batch, ["id_cliente"])
        )
        history = stage(_build_approval_history(baselines.drop("version"), batch))
        spikes = history.where(is_spike(multiple)).select(
            file_date, *CARD_SCHEMA.report_columns()
        )
        appended = draft.append(SPIKE_REPORT, spikes)
        _save_incremental_state(
            draft, history.where(isnull("superseded") & file_date.isNotNull()), batch
        )
        reported_days += collect_distinct_days(
            unreported.where(file_date <= through), file_date
        )
        draft.commit(reported_days=sorted(map(date.isoformat, reported_days)))
    return appended


def spike_report_incremental(spark: SparkSession, data_dir: str) -> DataFrame:
    """Catch up from the stored facts, process the latest file separately, and return the report."""
    feed = read_feed(spark, data_dir)
    store = Store.temporary(spark)
    initialize_baselines(read_stored_facts(spark, data_dir), store)
    earlier_days = sorted(collect_distinct_days(feed, col("fecha_archivo")))[:-1]
    if earlier_days:
        report_new_files(feed, store, through=earlier_days[-1])
    report_new_files(feed, store)
    return store.read(SPIKE_REPORT)


def _save_incremental_state(
    draft: Draft, latest_approvals: DataFrame, processed: DataFrame
) -> None:
    baselines = latest_approvals.select(
        "id_cliente", "monto_usd", lit(draft.version).alias("version")
    )
    draft.append(BASELINES, baselines, order=["id_cliente"], fold=_get_latest_baselines)
    draft.append(SEEN_IDS, processed.select("id_transaccion"), order=["id_transaccion"])


def _get_latest_baselines(baselines: DataFrame) -> DataFrame:
    return keep_last(baselines, ["id_cliente"], "version")


def _build_approval_history(baselines: DataFrame, batch: DataFrame) -> DataFrame:
    """Order each customer's new approvals after their baseline and add the previous amount."""
    is_eligible = is_approved() & has_customer_and_time()
    order = [
        isnotnull("fecha_archivo"),
        "fecha_archivo",
        "fecha_hora",
        "id_transaccion",
    ]
    by_customer = OrderedGroups(
        Sample.of(batch).where(is_eligible), ["id_cliente"], order
    )
    approvals = batch.where(is_eligible).drop("estado_transaccion")
    combined = approvals.unionByName(baselines, allowMissingColumns=True)
    return by_customer.annotate(
        combined,
        {"monto_anterior": previous("monto_usd"), "superseded": following(lit(True))},
    )

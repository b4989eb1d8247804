"""Fraud patterns in customers' timelines that the two basic rules miss."""

from datetime import timedelta

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count_if,
    first,
    greatest,
    isnotnull,
    least,
    lit,
    max_by,
    min_by,
    struct,
    when,
)

from spendwatch.functions import rules
from spendwatch.functions.money import Number, to_money_total, decimal_literal, total
from spendwatch.functions.times import ONE_MICROSECOND, event_day, interval
from spendwatch.operators.baselines import find_spikes_over_baseline
from spendwatch.operators.cleaning import keep_first, deduplicate_transactions
from spendwatch.operators.ordered import OrderedGroups, nulls_last
from spendwatch.operators.scans import (
    last_before,
    max_before,
    previous,
    row_number,
    sum_before,
)
from spendwatch.operators.skew import Sample
from spendwatch.operators.sliding import TimeRange
from spendwatch.operators.spikes import CARD_SCHEMA, get_approved_history
from spendwatch.schema import CHARGE_FIELDS
from spendwatch.sources.tables import estimated_rows, read_feed, read_stored_facts


def find_spike_attempts(
    feed: DataFrame, multiple: Number = rules.SPIKE_MULTIPLE
) -> DataFrame:
    """Rejected or pending rows of ``multiple`` times the last approval strictly before them."""
    is_attempt = rules.is_rejected() | rules.is_pending()
    rows, sample = _prepare_timeline(
        feed, is_attempt | rules.is_approved(), "estado_transaccion"
    )
    # At equal times attempts sort first, which keeps an approval of that time from counting.
    order = ["fecha_hora", rules.is_approved(), "id_transaccion"]
    approval = struct(
        col("id_transaccion").alias("baseline_id"),
        col("monto_usd").alias("monto_anterior"),
    )
    own = (
        "id_transaccion",
        "id_cliente",
        "fecha_hora",
        "estado_transaccion",
        "monto_usd",
    )
    return (
        OrderedGroups(sample, ["id_cliente"], order)
        .annotate(rows, {"baseline": last_before(when(rules.is_approved(), approval))})
        .select(*own, "baseline.*")
        .where(is_attempt & rules.is_spike(multiple))
    )


def rejected_spike_attempts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Attempts that would have been spikes had they been approved."""
    return find_spike_attempts(read_feed(spark, data_dir))


def find_spikes_over_mean(
    feed: DataFrame,
    multiple: Number = rules.SPIKE_MULTIPLE,
    span: timedelta = timedelta(days=30),
) -> DataFrame:
    """Purchases of ``multiple`` times the customer's mean purchase in the ``span`` before them."""
    rows, sample = _prepare_timeline(feed, rules.is_purchase())
    count = col("range_count")
    amount = col("range_amount")
    return (
        TimeRange(-span, -ONE_MICROSECOND)
        .totals(rows, sample.staged())
        .where(
            (count > 0)
            & (col("monto_usd") * count >= decimal_literal(multiple) * amount)
        )
        .select(
            *CHARGE_FIELDS,
            count.alias("baseline_count"),
            amount.alias("baseline_total"),
        )
    )


def trailing_mean_spikes(spark: SparkSession, data_dir: str) -> DataFrame:
    """A steadier spike rule, which measures against the customer's last 30 days."""
    return find_spikes_over_mean(read_feed(spark, data_dir))


def find_bursts(
    feed: DataFrame, at_least: int = 5, span: timedelta = timedelta(minutes=10)
) -> DataFrame:
    """Rows that make ``at_least`` so many of one customer within the ``span``, ties included."""
    rows, sample = _prepare_timeline(feed, lit(True))
    return (
        TimeRange(-span, timedelta(0))
        .totals(rows, sample.staged())
        .where(col("range_count") >= at_least)
        .withColumnsRenamed(
            {"range_count": "window_count", "range_amount": "window_amount"}
        )
        .drop("monto_usd")
    )


def velocity_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Transactions that make five or more by one customer within ten minutes."""
    return find_bursts(read_feed(spark, data_dir))


def find_card_testing(feed: DataFrame, at_least: int = 3) -> DataFrame:
    """Approvals that directly follow ``at_least`` so many rejections in a row."""
    rows, sample = _prepare_timeline(feed, lit(True), "estado_transaccion")
    rejected = rules.null_as_false(rules.is_rejected())
    # A streak and the row that ends it have the same number of other rows before them.
    numbered = CARD_SCHEMA.timelines(sample).annotate(
        rows,
        {
            "streak": sum_before((~rejected).cast("int")),
            "after_rejection": previous(rejected),
        },
    )
    approval = first(
        when(rules.is_approved(), struct(*CHARGE_FIELDS)), ignorenulls=True
    )
    return (
        numbered.where(rejected | (rules.is_approved() & col("after_rejection")))
        .groupBy("id_cliente", "streak")
        .agg(
            approval.alias("approval"),
            count_if(rejected).alias("rejections"),
            F.min("fecha_hora").alias("streak_start"),
        )
        .where(isnotnull("approval") & (col("rejections") >= at_least))
        .select("approval.*", "rejections", "streak_start")
    )


def rejections_before_approval(spark: SparkSession, data_dir: str) -> DataFrame:
    """Card probing: an approval right after three or more rejections."""
    return find_card_testing(read_feed(spark, data_dir))


def find_double_charges(
    feed: DataFrame, within: timedelta = timedelta(minutes=5)
) -> DataFrame:
    """Purchases that repeat the customer, amount and merchant type of one just before."""
    rows, sample = _prepare_timeline(feed, rules.is_purchase(), "tipo_comercio")
    alike = OrderedGroups(
        sample,
        ["id_cliente", "monto_usd", "tipo_comercio"],
        ["fecha_hora", "id_transaccion"],
    )
    before = {
        "previous_id": previous("id_transaccion"),
        "previous_time": previous("fecha_hora"),
    }
    return (
        alike.annotate(rows, before)
        .where(col("fecha_hora") - col("previous_time") <= interval(within))
        .select(*CHARGE_FIELDS, "previous_id", "previous_time")
    )


def double_charges(spark: SparkSession, data_dir: str) -> DataFrame:
    """The same charge approved again within five minutes, under an id that hides the repeat."""
    return find_double_charges(read_feed(spark, data_dir))


def find_split_charges(
    feed: DataFrame, limit: Number = rules.UNUSUAL_LIMIT
) -> DataFrame:
    """Days on which a customer's unflagged purchases abroad add up to more than the limit."""
    abroad = (
        rules.has_customer_and_time() & rules.is_purchase() & rules.is_international()
    )
    unflagged = abroad & ~rules.is_unusual(limit)
    return (
        deduplicate_transactions(
            feed, "id_cliente", "fecha_hora", "monto_usd", where=unflagged
        )
        .groupBy("id_cliente", event_day().alias("event_day"))
        .agg(
            F.count("*").alias("charges"),
            total("monto_usd").alias("total_amount"),
            F.max("monto_usd").alias("largest_amount"),
        )
        .where(col("total_amount") > decimal_literal(limit))
    )


def threshold_splitting(spark: SparkSession, data_dir: str) -> DataFrame:
    """Customers who pass 1500 USD abroad in a day through charges that each escape the flag."""
    return find_split_charges(read_feed(spark, data_dir))


def find_escalations(
    feed: DataFrame, at_least: int = 2, multiple: Number = rules.SPIKE_MULTIPLE
) -> DataFrame:
    """Runs of ``at_least`` so many consecutive approvals of a customer that are all spikes."""
    sample = Sample.of(feed).staged()
    spikes = get_approved_history(feed, sample=sample, place=row_number()).where(
        rules.is_spike(multiple)
    )
    timelines = CARD_SCHEMA.timelines(sample.where(rules.is_approved()))
    # Along a run, a spike's place among approvals and its place among spikes grow in step.
    return (
        timelines.annotate(spikes, {"spike_place": row_number()})
        .groupBy("id_cliente", col("place") - col("spike_place"))
        .agg(
            min_by("id_transaccion", "place").alias("first_id"),
            min_by("fecha_hora", "place").alias("start_time"),
            max_by("fecha_hora", "place").alias("end_time"),
            F.count("*").alias("spikes"),
            min_by("monto_anterior", "place").alias("base_amount"),
            max_by("monto_usd", "place").alias("end_amount"),
        )
        .where(col("spikes") >= at_least)
        .select(
            "first_id",
            "id_cliente",
            "start_time",
            "end_time",
            "spikes",
            "base_amount",
            "end_amount",
        )
    )


def escalation_chains(spark: SparkSession, data_dir: str) -> DataFrame:
    """Chains of spikes, where a card is tried with ever larger amounts."""
    return find_escalations(read_feed(spark, data_dir))


def find_masked_spikes(
    feed: DataFrame,
    multiple: Number = rules.SPIKE_MULTIPLE,
    horizon: timedelta = timedelta(hours=24),
) -> DataFrame:
    """Spikes over the last unreported purchase; ``masked`` are those that the plain rule misses."""
    rows, sample = _prepare_timeline(feed, rules.is_purchase())
    reported = find_spikes_over_baseline(
        rows, CARD_SCHEMA.timelines(sample), multiple, horizon
    )
    return reported.select(
        *CHARGE_FIELDS,
        col("baseline.id_transaccion").alias("baseline_id"),
        col("baseline.monto_usd").alias("baseline_amount"),
        (~rules.is_spike(multiple)).alias("masked"),
    )


def masked_spikes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Large charges that hide behind an earlier spike."""
    return find_masked_spikes(read_feed(spark, data_dir))


def find_unmatched_refunds(feed: DataFrame, facts: DataFrame) -> DataFrame:
    """The feed's refunds for which no earlier purchase of that customer and amount is left.

    Only approved rows count, stored ones too, and each purchase covers one refund. ``refund_no``
    counts the refunds of the amount so far. Partial refunds match no purchase either, so rank by
    ``excess``: the part of the refund beyond all that the customer had spent, net of refunds. A
    refund with a reset clock has no place in time and is ignored.
    """
    amount = col("monto_usd")
    is_refund = amount < 0
    counted = rules.is_approved() & (
        (amount > 0) | (is_refund & ~rules.has_reset_clock())
    )
    rows, sample = _prepare_timeline_with_history(feed, facts, counted)
    spent = CARD_SCHEMA.timelines(sample).annotate(
        rows, {"net_spent": sum_before(amount)}
    )

    def with_size(charges: DataFrame) -> DataFrame:
        return charges.withColumn("size", F.abs(amount))

    order = ["fecha_hora", is_refund, "id_transaccion"]
    alike = OrderedGroups(sample.transform(with_size), ["id_cliente", "size"], order)
    counts = {
        "earlier_purchases": sum_before((~is_refund).cast("int")),
        "earlier_refunds": sum_before(is_refund.cast("int")),
    }
    # No purchase is left exactly when refunds lead purchases by as much as they ever have.
    lead = col("earlier_refunds") - col("earlier_purchases")
    covered = least(greatest("net_spent", lit(0)), "size")
    return (
        alike.annotate(with_size(spent), counts, {"record_lead": max_before(lead)})
        .where(col("is_new") & is_refund & (lead >= coalesce("record_lead", lit(0))))
        .withColumn("refund_no", col("earlier_refunds") + 1)
        .withColumn("excess", to_money_total(col("size") - covered))
        .select(*CHARGE_FIELDS, "earlier_purchases", "refund_no", "excess")
    )


def unmatched_refunds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Refunds that pay back no known purchase, a way to move money onto a card."""
    return find_unmatched_refunds(
        read_feed(spark, data_dir), read_stored_facts(spark, data_dir)
    )


def find_dormant_reactivations(
    feed: DataFrame,
    facts: DataFrame,
    quiet: timedelta = timedelta(days=14),
    at_least: Number = 500,
) -> DataFrame:
    """The feed's purchases of ``at_least`` an amount that end a ``quiet`` time of their customer.

    Any transaction is activity, stored or in the feed, unless its clock was reset. A customer's
    first transaction ends no quiet time.
    """
    rows, sample = _prepare_timeline_with_history(feed, facts, ~rules.has_reset_clock())
    is_large = (
        col("is_new")
        & rules.is_approved()
        & (col("monto_usd") >= decimal_literal(at_least))
    )
    return (
        CARD_SCHEMA.timelines(sample)
        .annotate(rows, {"last_active": previous("fecha_hora")})
        .where(is_large & (col("fecha_hora") - col("last_active") >= interval(quiet)))
        .select(*CHARGE_FIELDS, "last_active")
    )


def dormant_card_wakeups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cards that come back after two idle weeks with 500 USD or more, as stolen ones do."""
    return find_dormant_reactivations(
        read_feed(spark, data_dir), read_stored_facts(spark, data_dir)
    )


def _prepare_timeline_with_history(
    feed: DataFrame, facts: DataFrame, wanted: Column
) -> tuple[DataFrame, Sample]:
    """Like ``_placed``, with the wanted stored facts; ``is_new`` if only the feed has the id.

    Each id counts once, all nulls as one: by its earliest stored row, or else by that of the feed.
    """
    usable = rules.has_customer_and_time() & wanted
    columns = [*CHARGE_FIELDS, "estado_transaccion"]
    stored = facts.where(usable).select(*columns, lit(False).alias("is_new"))
    new = deduplicate_transactions(feed, *columns, where=usable).withColumn(
        "is_new", lit(True)
    )
    order = nulls_last("is_new", "fecha_hora", "id_cliente", "monto_usd")
    size = estimated_rows(feed) + estimated_rows(facts)
    sample = Sample.of(feed.select(columns).union(facts.select(columns)), size)
    return keep_first(stored.union(new), order=order), sample.where(usable).staged()


def _prepare_timeline(
    feed: DataFrame, wanted: Column, *columns: str
) -> tuple[DataFrame, Sample]:
    """The wanted transactions that have a customer and a time, and a sample like them."""
    usable = rules.has_customer_and_time() & wanted
    kept = deduplicate_transactions(feed, *CHARGE_FIELDS, *columns, where=usable)
    return kept, Sample.of(feed).where(usable)

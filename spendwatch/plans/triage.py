"""Alert triage: ranking, throttling, grouping, sampling and backtesting."""

from collections.abc import Sequence
from datetime import timedelta

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    broadcast,
    call_function,
    col,
    count,
    count_if,
    inline,
    lit,
    shiftright,
    struct,
    try_divide,
    when,
    xxhash64,
)

from spendwatch.functions import rules
from spendwatch.functions.money import Number
from spendwatch.functions.times import ONE_MICROSECOND, floor_time
from spendwatch.operators.cleaning import get_latest_verdicts, deduplicate_transactions
from spendwatch.operators.components import connected_components
from spendwatch.operators.cooldown import throttle
from spendwatch.operators.joins import lookup
from spendwatch.operators.ordered import OrderedGroups
from spendwatch.operators.scans import row_number
from spendwatch.operators.skew import Sample
from spendwatch.operators.sliding import TimeRange
from spendwatch.operators.spikes import get_approved_history, with_previous_approved
from spendwatch.schema import CHARGE_FIELDS, RECORD_FIELDS
from spendwatch.sources.scratch import stage
from spendwatch.sources.tables import read_feed, read_reviews

BACKTEST_MULTIPLES = (2, 3, 5, 10, 20)
BACKTEST_LIMITS = (500, 1000, 1500, 2000, 5000)

# Each stratum's sampling hashes are counted in 2 ** 9 equal-width buckets.
_HASH_BUCKET_BITS = 9


def queue_alerts(
    feed: DataFrame,
    multiple: Number = rules.SPIKE_MULTIPLE,
    limit: Number = rules.UNUSUAL_LIMIT,
) -> DataFrame:
    """Rank alerts: those matching both rules first, then by descending amount, then by arrival."""
    is_unusual = col("es_monto_inusual")
    is_spike = col("is_spike")
    flagged = feed.withColumn("es_monto_inusual", rules.is_unusual(limit))
    columns = ("secuencia", *CHARGE_FIELDS, "es_monto_inusual")
    can_alert = is_unusual | rules.is_approved()
    deduped = deduplicate_transactions(
        flagged, *columns, "estado_transaccion", where=can_alert
    )
    alerts = stage(
        with_previous_approved(deduped, Sample.of(flagged).where(can_alert))
        .select(*columns, rules.is_spike(multiple).alias("is_spike"))
        .where(is_unusual | is_spike)
    )
    priority_order = [~(is_unusual & is_spike), -col("monto_usd"), "secuencia"]
    queue = OrderedGroups(Sample.of(alerts), [], priority_order)
    ranked = queue.annotate(alerts, {"queue_position": row_number()})
    return ranked.select("queue_position", *CHARGE_FIELDS, is_unusual, is_spike)


def alert_queue(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build a ranked review queue of the transactions flagged by either fraud rule."""
    return queue_alerts(read_feed(spark, data_dir))


def throttle_spikes(
    feed: DataFrame,
    cooldown: timedelta = timedelta(hours=24),
    multiple: Number = rules.SPIKE_MULTIPLE,
) -> DataFrame:
    """Throttle spikes to one per customer per ``cooldown``; suppressed spikes don't extend it."""
    spikes = get_approved_history(feed).where(
        rules.is_spike(multiple) & rules.has_customer_and_time()
    )
    return throttle(
        spikes.select(*CHARGE_FIELDS),
        "id_cliente",
        "fecha_hora",
        "id_transaccion",
        cooldown,
    )


def alert_cooldown(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return at most one spike alert per customer in any 24 hours, with the suppressed count."""
    return throttle_spikes(read_feed(spark, data_dir))


def measure_exposure(
    feed: DataFrame,
    lookahead: timedelta = timedelta(hours=24),
    multiple: Number = rules.SPIKE_MULTIPLE,
) -> DataFrame:
    """Count and sum the customer's approvals within ``lookahead`` strictly after each spike."""
    sample = Sample.of(feed).staged()
    history = get_approved_history(feed, sample=sample).where(
        rules.has_customer_and_time()
    )
    history_sample = sample.where(rules.is_approved() & rules.has_customer_and_time())
    return (
        TimeRange(ONE_MICROSECOND, lookahead)
        .totals(history, history_sample, wanted=rules.is_spike(multiple))
        .withColumnsRenamed(
            {"range_count": "later_count", "range_amount": "later_amount"}
        )
        .drop("monto_anterior")
    )


def spike_exposure(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report spend in the 24 hours after each spike, which blocking the customer would prevent."""
    return measure_exposure(read_feed(spark, data_dir))


def group_linked_customers(
    feed: DataFrame, limit: Number = rules.UNUSUAL_LIMIT
) -> DataFrame:
    """Group customers connected by unusual charges of the same amount in the same clock hour."""
    is_candidate = rules.is_unusual(limit) & rules.has_customer_and_time()
    unusual_charges = deduplicate_transactions(
        feed, "id_cliente", "fecha_hora", "monto_usd", where=is_candidate
    )
    link_key = struct(
        "monto_usd", floor_time(col("fecha_hora"), minutes=60).alias("hour")
    )
    members = connected_components(
        unusual_charges.select("id_cliente", link_key).toDF("node", "link")
    )
    groups = members.groupBy("component").agg(
        F.min("node").alias("group_id"), count("*").alias("group_size")
    )
    return lookup(members, groups, ["component"]).select(
        col("node").alias("id_cliente"), "group_id", "group_size"
    )


def linked_customer_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group customers with identical unusual charges, so each fraud campaign becomes one case."""
    return group_linked_customers(read_feed(spark, data_dir))


def draw_review_sample(
    feed: DataFrame,
    one_in: int = 100,
    seed: int = 0,
    limit: Number = rules.UNUSUAL_LIMIT,
) -> DataFrame:
    """Sample all unusual transactions and exactly ``ceil(n / one_in)`` of each file's ``n`` others.

    The rows with the lowest hashes of ``secuencia`` are selected in each stratum. Hashes are
    counted per bucket first, so only the buckets containing selected rows are shuffled and sorted.
    """
    stratum_keys = ["fecha_archivo", "es_monto_inusual"]
    columns = [
        "secuencia",
        "fecha_archivo",
        "id_transaccion",
        "monto_usd",
        "es_monto_inusual",
    ]
    deduped = deduplicate_transactions(
        feed.withColumn("es_monto_inusual", rules.is_unusual(limit)), *columns
    )
    row_hash = xxhash64(lit(seed), "secuencia")
    hash_bucket = shiftright(row_hash, 64 - _HASH_BUCKET_BITS)

    stratum_window = Window.partitionBy(*stratum_keys)
    stratum_size = col("stratum_rows")
    quota = col("quota")
    sample_size = call_function("div", stratum_size + one_in - 1, lit(one_in))
    strata = (
        deduped.groupBy(*stratum_keys, hash_bucket.alias("range"))
        .count()
        .withColumn("stratum_rows", F.sum("count").over(stratum_window))
        .withColumn("so_far", F.sum("count").over(stratum_window.orderBy("range")))
        .withColumn(
            "quota", when(col("es_monto_inusual"), stratum_size).otherwise(sample_size)
        )
        .where(col("so_far") >= quota)
        .groupBy(*stratum_keys, stratum_size, quota)
        .agg(F.min("range").alias("last_range"))
    )
    # Safe to broadcast: there are at most two strata per calendar day.
    joined = deduped.join(broadcast(strata), stratum_keys)
    candidates = stage(joined.where(hash_bucket <= col("last_range")))
    return (
        OrderedGroups(Sample.of(candidates), stratum_keys, [row_hash, "secuencia"])
        .annotate(candidates, {"place": row_number()})
        .where(col("place") <= quota)
        .select(*columns, stratum_size, (stratum_size / quota).alias("sample_weight"))
    )


def review_sample(spark: SparkSession, data_dir: str) -> DataFrame:
    """Draw a deterministic stratified sample, with weights, for manual review."""
    return draw_review_sample(read_feed(spark, data_dir))


def backtest_rules(
    feed: DataFrame,
    reviews: DataFrame,
    multiples: Sequence[int] = BACKTEST_MULTIPLES,
    limits: Sequence[int] = BACKTEST_LIMITS,
) -> DataFrame:
    """Compute alert count, hit rate and recall for both rules at each threshold, in one pass."""
    deduped = deduplicate_transactions(feed, *RECORD_FIELDS)
    labelled = deduped.join(get_latest_verdicts(reviews), "id_transaccion", "left")
    is_fraud = col("es_fraude")

    def build_rule_metrics(rule_name: str, threshold: int, is_alert: Column) -> Column:
        return struct(
            lit(rule_name).alias("rule_name"),
            lit(threshold).alias("threshold"),
            count_if(is_alert).alias("alerts"),
            count_if(is_alert & is_fraud.isNotNull()).alias("labelled"),
            count_if(is_alert & is_fraud).alias("frauds"),
            count_if(is_fraud).alias("all_frauds"),
        )

    metrics = [
        build_rule_metrics("spike", multiple, rules.is_spike(multiple))
        for multiple in multiples
    ]
    metrics += [
        build_rule_metrics("unusual", limit, rules.is_unusual(limit))
        for limit in limits
    ]
    return (
        with_previous_approved(labelled, Sample.of(feed))
        .agg(array(*metrics).alias("tallies"))
        .select(inline("tallies"))
        .withColumn("hit_rate", try_divide("frauds", "labelled"))
        .withColumn("recall", try_divide("frauds", "all_frauds"))
        .drop("all_frauds")
    )


def rule_backtest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backtest both rules against analyst verdicts, to compare alert volume with fraud detected."""
    return backtest_rules(read_feed(spark, data_dir), read_reviews(spark, data_dir))

"""Summaries of spending and spikes by day, merchant type and customer."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_distinct,
    count_if,
    desc,
    grouping_id,
    lit,
    row_number,
)

from spendwatch.functions import rules
from spendwatch.functions.money import Number, total
from spendwatch.functions.times import event_day
from spendwatch.operators.cleaning import deduplicate_transactions
from spendwatch.operators.joins import join_dimension
from spendwatch.operators.skew import Sample
from spendwatch.operators.spikes import get_approved_history, with_previous_approved
from spendwatch.schema import RECORD_FIELDS
from spendwatch.sources.tables import (
    read_feed,
    read_stored_facts,
    read_stored_merchants,
)

# Aggregation levels of a cube over day and merchant type, ordered by grouping ID.
ROLLUP_LEVELS = ("day_type", "day", "type", "total")


def roll_up_spending(facts: DataFrame, merchants: DataFrame) -> DataFrame:
    """Aggregate volume, approved amount and exact distinct customers by day and merchant type.

    The result includes subtotals and a grand total. A merchant key with multiple types uses the
    minimum type, so the join does not duplicate facts.
    """
    type_lookup = merchants.groupBy("id_comercio").agg(
        F.min("tipo_comercio").alias("tipo_comercio")
    )
    per_customer = (
        join_dimension(facts, type_lookup, ["id_comercio"])
        .withColumn("event_day", event_day())
        .groupingSets(
            [
                ["id_cliente", "event_day", "tipo_comercio"],
                ["id_cliente", "event_day"],
                ["id_cliente", "tipo_comercio"],
                ["id_cliente"],
            ],
            "id_cliente",
            "event_day",
            "tipo_comercio",
        )
        .agg(
            lit(list(ROLLUP_LEVELS))[grouping_id().cast("int")].alias("level"),
            count("*").alias("transactions"),
            count_if(rules.is_approved()).alias("approved"),
            count_if(rules.is_rejected()).alias("rejected"),
            rules.approved_total().alias("approved_amount"),
        )
    )
    return per_customer.groupBy("level", "event_day", "tipo_comercio").agg(
        *(F.sum(name).alias(name) for name in ("transactions", "approved", "rejected")),
        total("approved_amount").alias("approved_amount"),
        count("id_cliente").alias("customers"),
    )


def star_spend_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report stored star schema spending by day and merchant type, with subtotals and a total."""
    facts = read_stored_facts(spark, data_dir)
    merchants = read_stored_merchants(spark, data_dir)
    return roll_up_spending(facts, merchants)


def profile_customers(
    feed: DataFrame,
    multiple: Number = rules.SPIKE_MULTIPLE,
    limit: Number = rules.UNUSUAL_LIMIT,
) -> DataFrame:
    """Summarize activity, spending and both rules' alerts per customer ID, including null."""
    df = with_previous_approved(
        deduplicate_transactions(feed, *RECORD_FIELDS), Sample.of(feed)
    )
    return df.groupBy("id_cliente").agg(
        count("*").alias("transactions"),
        count_if(rules.is_rejected()).alias("rejected"),
        count_if(rules.is_international()).alias("international"),
        count_if(rules.is_unusual(limit)).alias("unusual"),
        count_if(rules.is_spike(multiple)).alias("spikes"),
        rules.approved_total().alias("approved_amount"),
        F.min("fecha_hora").alias("first_time"),
        F.max("fecha_hora").alias("last_time"),
        count_distinct(event_day()).alias("active_days"),
    )


def customer_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each customer's activity and alerts, which the customer dimension does not store."""
    return profile_customers(read_feed(spark, data_dir))


def rank_spike_customers(
    feed: DataFrame, top_n: int = 10, multiple: Number = rules.SPIKE_MULTIPLE
) -> DataFrame:
    """Return each day's ``top_n`` customers by their spikes' total excess over previous amounts."""
    excess = (
        get_approved_history(feed)
        .where(rules.is_spike(multiple) & rules.has_customer_and_time())
        .groupBy(event_day().alias("event_day"), "id_cliente")
        .agg(
            count("*").alias("spikes"),
            total(col("monto_usd") - col("monto_anterior")).alias("excess_amount"),
        )
    )
    # Spark also applies the rank limit before the shuffle, so no task receives a full day's rows.
    window = Window.partitionBy("event_day").orderBy(
        desc("excess_amount"), "id_cliente"
    )
    ranked = excess.withColumn("day_rank", row_number().over(window)).where(
        col("day_rank") <= top_n
    )
    return ranked.select(
        "event_day", "day_rank", "id_cliente", "spikes", "excess_amount"
    )


def top_spike_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each day's top ten customers by excess spending from spikes."""
    return rank_spike_customers(read_feed(spark, data_dir))

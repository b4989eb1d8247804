"""Reports on analyst verdicts: label stability and confirmed fraud losses."""

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_if,
    floor,
    isnotnull,
    lag,
    lit,
    max_by,
    min_by,
    struct,
    when,
)

from spendwatch.functions.money import to_money_total
from spendwatch.functions.rules import is_purchase
from spendwatch.functions.times import event_day, to_epoch_micros
from spendwatch.operators.cleaning import keep_first, deduplicate_transactions
from spendwatch.operators.narrowing import prune_to_batch_keys
from spendwatch.operators.ordered import OrderedGroups
from spendwatch.operators.scans import previous
from spendwatch.operators.skew import Sample
from spendwatch.sources.scratch import stage
from spendwatch.sources.tables import read_feed, read_reviews


def find_reversals(reviews: DataFrame, feed: DataFrame) -> DataFrame:
    """Find transactions labelled both fraud and non-fraud, with the time to the final verdict.

    Verdicts are ordered by ``id_revision``; undecided reviews are ignored. Timestamps are floored
    to the second. ``seconds_after_charge`` is null for transactions missing from the feed.
    """
    verdicts = reviews.dropna(subset=["id_transaccion", "es_fraude"])
    ordered_groups = OrderedGroups(
        Sample.of(verdicts), ["id_transaccion"], ["id_revision"]
    )
    reversals = stage(
        ordered_groups.annotate(verdicts, {"label_before": previous("es_fraude")})
        .groupBy("id_transaccion")
        .agg(
            count("*").alias("verdicts"),
            count_if(col("es_fraude") != col("label_before")).alias("reversals"),
            min_by("es_fraude", "id_revision").alias("first_label"),
            max_by("es_fraude", "id_revision").alias("final_label"),
            min_by("fecha_revision", "id_revision").alias("first_time"),
            max_by("fecha_revision", "id_revision").alias("final_time"),
        )
        .where(col("reversals") > 0)
    )
    event_times = feed.select("id_transaccion", "secuencia", "fecha_hora")
    charge_times = keep_first(
        prune_to_batch_keys(event_times, reversals, ["id_transaccion"])
    ).drop("secuencia")
    return (
        reversals.join(charge_times, "id_transaccion", "left")
        .withColumn(
            "seconds_after_first",
            _to_epoch_seconds("final_time") - _to_epoch_seconds("first_time"),
        )
        .withColumn(
            "seconds_after_charge",
            _to_epoch_seconds("final_time") - _to_epoch_seconds("fecha_hora"),
        )
        .drop("first_time", "fecha_hora")
    )


def verdict_reversals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report transactions with conflicting verdicts, to assess label reliability."""
    return find_reversals(read_reviews(spark, data_dir), read_feed(spark, data_dir))


def compute_fraud_loss_history(feed: DataFrame, reviews: DataFrame) -> DataFrame:
    """Compute confirmed fraud per purchase day, as of each day its purchases received a verdict.

    A purchase's label as of a day is its verdict with the highest ``id_revision`` so far. Every
    row includes the totals for its ``event_day``, and a purchase day without verdicts produces
    one row with a null ``review_day``.
    """
    purchases = deduplicate_transactions(
        feed, "id_transaccion", "fecha_hora", "monto_usd", where=is_purchase()
    )
    with_label_changes = purchases.join(
        _compute_label_changes(reviews), "id_transaccion", "left"
    )
    is_first_row = coalesce("is_first", lit(True))
    amount = col("monto_usd")
    daily_deltas = with_label_changes.groupBy(
        event_day().alias("event_day"), "review_day"
    ).agg(
        count_if(is_first_row).alias("charges"),
        F.sum(when(is_first_row, amount)).alias("approved_amount"),
        F.sum("change").alias("frauds"),
        F.sum(col("change") * amount).alias("fraud_amount"),
    )
    # Window partitions stay small: each has at most one row per review day.
    day_window = Window.partitionBy("event_day")
    cumulative_window = day_window.orderBy("review_day")
    history = daily_deltas.withColumns(
        {
            "charges": F.sum("charges").over(day_window),
            "approved_amount": to_money_total(
                F.sum("approved_amount").over(day_window)
            ),
            "frauds": coalesce(F.sum("frauds").over(cumulative_window), lit(0)),
            "fraud_amount": to_money_total(
                F.sum("fraud_amount").over(cumulative_window)
            ),
            "review_days": count("review_day").over(day_window),
        }
    )
    return history.where(isnotnull("review_day") | (col("review_days") == 0)).drop(
        "review_days"
    )


def fraud_loss_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report how much of each day's approved amount was confirmed as fraud, by review day."""
    return compute_fraud_loss_history(
        read_feed(spark, data_dir), read_reviews(spark, data_dir)
    )


def _compute_label_changes(reviews: DataFrame) -> DataFrame:
    """Compute the label ``change`` per id and review day: 1 to fraud, -1 from fraud, otherwise 0.

    Aggregating by day first bounds the window partition size, even for heavily reviewed ids.
    """
    review_window = Window.partitionBy("id_transaccion").orderBy("review_day")
    prev_label = lag("label").over(review_window)
    return (
        reviews.dropna(
            subset=["id_revision", "id_transaccion", "fecha_revision", "es_fraude"]
        )
        .groupBy("id_transaccion", event_day("fecha_revision").alias("review_day"))
        .agg(F.max(struct("id_revision", "es_fraude")).alias("last"))
        .withColumn("label", F.max("last").over(review_window)["es_fraude"].cast("int"))
        .select(
            "id_transaccion",
            "review_day",
            (col("label") - coalesce(prev_label, lit(0))).alias("change"),
            prev_label.isNull().alias("is_first"),
        )
    )


def _to_epoch_seconds(time_col: str) -> Column:
    return floor(to_epoch_micros(col(time_col)).cast("decimal(20,0)") / 1_000_000).cast(
        "bigint"
    )

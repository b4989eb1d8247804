"""Feed data quality checks: control totals, conflicts, unexpected labels, lateness and drift."""

from collections.abc import Sequence
from functools import reduce
from operator import add
from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    btrim,
    col,
    concat_ws,
    count,
    count_if,
    datediff,
    isnotnull,
    isnull,
    lit,
    ln,
    max_by,
    min_by,
    struct,
    translate,
    when,
    zip_with,
)

from spendwatch.functions import rules
from spendwatch.functions.money import Number, to_money_total, decimal_literal, total
from spendwatch.functions.times import event_day
from spendwatch.operators.cleaning import deduplicate_transactions
from spendwatch.operators.joins import lookup
from spendwatch.operators.ordered import OrderedGroups
from spendwatch.operators.scans import max_before
from spendwatch.operators.skew import HOT_KEY_SAMPLE_THRESHOLD, Sample
from spendwatch.schema import RECORD_FIELDS
from spendwatch.sources.scratch import stage
from spendwatch.sources.tables import estimated_rows, read_feed, read_stored_facts

EXPECTED_LABELS = {
    "estado_transaccion": (rules.APPROVED, rules.REJECTED, rules.PENDING),
    "tipo_comercio": (rules.DOMESTIC, rules.INTERNATIONAL),
}
PADDING = " \t\N{NO-BREAK SPACE}"
AMOUNT_BIN_EDGES = (10, 50, 100, 500, 1500)
VALUES_PER_TASK = 400_000


def reconcile_files(feed: DataFrame, limit: Number = rules.UNUSUAL_LIMIT) -> DataFrame:
    """Compute row counts and amounts per file, including what cleaning removed or changed."""
    # Only fixed-width values are taken from each ID's first row, so Spark uses a hash aggregate.
    per_id_and_file = feed.groupBy("id_transaccion", "fecha_archivo").agg(
        count("*").alias("rows"),
        F.sum("monto_usd").alias("amount"),
        F.min("secuencia").alias("first"),
        min_by("monto_usd", "secuencia").alias("first_amount"),
        min_by(rules.is_rejected_without_amount(), "secuencia").alias("imputed"),
        min_by(rules.is_unusual(limit), "secuencia").alias("unusual"),
    )
    first_sequence = F.min("first").over(Window.partitionBy("id_transaccion"))
    is_kept, row_count = col("kept"), col("rows")
    kept_amount = total(when(is_kept, col("first_amount")))
    return (
        per_id_and_file.withColumn("kept", col("first") == first_sequence)
        .groupBy("fecha_archivo")
        .agg(
            F.sum(row_count).alias("raw_rows"),
            count_if(is_kept).alias("kept_rows"),
            F.sum(when(is_kept, row_count - 1).otherwise(0)).alias("same_file_repeats"),
            F.sum(when(is_kept, 0).otherwise(row_count)).alias("other_file_repeats"),
            count_if(is_kept & col("imputed")).alias("imputed_rows"),
            count_if(is_kept & col("unusual")).alias("unusual_rows"),
            kept_amount.alias("kept_amount"),
            to_money_total(total("amount") - kept_amount).alias("repeated_amount"),
        )
    )


def load_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report control totals per daily file and how much duplicates would have inflated amounts."""
    return reconcile_files(read_feed(spark, data_dir))


def find_conflicting_duplicates(feed: DataFrame) -> DataFrame:
    """Find IDs with conflicting duplicates and the fields that differ, treating null as a value."""
    key, *fields = RECORD_FIELDS

    def has_conflict(field: str) -> Column:
        is_partly_null = count(field).between(1, count("*") - 1)
        return is_partly_null | (F.min(field) != F.max(field))

    variants = (
        feed.where(isnotnull(key))
        .groupBy(key, *fields)
        .agg(count("*").alias("copies"), F.min("secuencia").alias("secuencia"))
    )
    differing_fields = concat_ws(
        ",", *(when(has_conflict(field), field) for field in fields)
    )
    return (
        variants.groupBy(key)
        .agg(
            F.sum("copies").alias("copies"),
            count("*").alias("variants"),
            differing_fields.alias("differing_fields"),
            F.min("secuencia").alias("first_secuencia"),
        )
        .where(col("variants") > 1)
    )


def duplicate_conflicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report transactions that lose information when deduplicated to their first row."""
    return find_conflicting_duplicates(read_feed(spark, data_dir))


def profile_columns(
    feed: DataFrame,
    columns: Sequence[str] = RECORD_FIELDS,
    values_per_task: int = VALUES_PER_TASK,
) -> DataFrame:
    """Compute row, null and exact distinct counts and maximum string length per file and column.

    Each task holds at most roughly ``values_per_task`` distinct values, regardless of feed size.
    """
    string_columns = [name for name, dtype in feed.dtypes if dtype == "string"]
    num_partitions = estimated_rows(feed) // values_per_task + 1
    # At this sampling rate, a value is detected as a hot key if it would fill a task by itself.
    sampled = feed.select(*columns).sample(
        min(HOT_KEY_SAMPLE_THRESHOLD / values_per_task, 1.0), seed=0
    )
    sample = Sample(stage(sampled) if num_partitions > 1 else None)

    def profile_column(name: str) -> DataFrame:
        length = F.length(name) if name in string_columns else lit(None).cast("int")
        counts = _value_counts(
            feed.select("fecha_archivo", name), sample.hot_keys([name]), num_partitions
        )
        return counts.groupBy("fecha_archivo").agg(
            lit(name).alias("column_name"),
            F.sum("count").alias("row_count"),
            F.sum(when(isnull(name), col("count")).otherwise(0)).alias("null_count"),
            count(name).alias("distinct_count"),
            F.max(length).alias("max_length"),
        )

    return reduce(DataFrame.union, map(profile_column, columns))


def feed_column_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report nulls, cardinality and maximum string length for each daily file's six columns."""
    return profile_columns(read_feed(spark, data_dir))


def find_unexpected_labels(feed: DataFrame) -> DataFrame:
    """Find unexpected labels and suggest any expected one that differs only in case or padding."""

    def is_expected(label: Column) -> Column:
        conditions = (
            (col("column_name") == name) & label.isin(*labels)
            for name, labels in EXPECTED_LABELS.items()
        )
        return rules.null_as_false(reduce(Column.__or__, conditions))

    unpivoted = feed.unpivot(
        "fecha_archivo", list(EXPECTED_LABELS), "column_name", "label"
    )
    normalized_label = _normalize_text("label")
    return (
        unpivoted.where(~is_expected(col("label")))
        .groupBy("column_name", "label")
        .agg(count("*").alias("row_count"), F.min("fecha_archivo").alias("first_seen"))
        .withColumn(
            "likely_label", when(is_expected(normalized_label), normalized_label)
        )
    )


def unexpected_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report statuses and merchant types that the exact-match rules silently miss."""
    return find_unexpected_labels(read_feed(spark, data_dir))


def find_customer_id_variants(feed: DataFrame) -> DataFrame:
    """Map case and padding variants of a customer ID to its most frequent form, ``likely_id``."""
    variants = (
        feed.where(isnotnull("id_cliente"))
        .groupBy("id_cliente")
        .agg(count("*").alias("row_count"), F.min("fecha_archivo").alias("first_seen"))
    )
    variants = stage(variants.withColumn("tidied", _normalize_text("id_cliente")))
    most_frequent_id = min_by("id_cliente", struct(-col("row_count"), "id_cliente"))
    canonical_ids = (
        variants.groupBy("tidied")
        .agg(most_frequent_id.alias("likely_id"), count("*").alias("spellings"))
        .where(col("spellings") > 1)
    )
    return (
        lookup(variants, canonical_ids, ["tidied"], "inner")
        .where(col("id_cliente") != col("likely_id"))
        .select("id_cliente", "likely_id", "row_count", "first_seen")
    )


def customer_id_variants(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report customer ID variants, which split a customer's timeline and can hide spikes."""
    return find_customer_id_variants(read_feed(spark, data_dir))


def profile_late_arrivals(feed: DataFrame) -> DataFrame:
    """Count transactions and per-customer out-of-order arrivals by file and days late."""
    deduped = deduplicate_transactions(
        feed, "secuencia", "fecha_archivo", "id_cliente", "fecha_hora"
    )
    arrivals = OrderedGroups(Sample.of(feed), ["id_cliente"], ["secuencia"])
    is_out_of_order = isnotnull("id_cliente") & (
        col("latest_so_far") > col("fecha_hora")
    )
    return (
        arrivals.annotate(deduped, {"latest_so_far": max_before("fecha_hora")})
        .groupBy(
            "fecha_archivo", datediff("fecha_archivo", event_day()).alias("days_late")
        )
        .agg(
            count("*").alias("transactions"),
            count_if(is_out_of_order).alias("out_of_order"),
        )
    )


def late_arrival_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report how late transactions arrive and how many are out of event-time order."""
    return profile_late_arrivals(read_feed(spark, data_dir))


def score_amount_drift(
    feed: DataFrame, history: DataFrame, edges: Sequence[Number] = AMOUNT_BIN_EDGES
) -> DataFrame:
    """Compute the population stability index of each file's approved amounts against ``history``.

    An amount on a bin edge falls in the lower bin. Add-one smoothing prevents empty bins.
    """
    is_eligible = rules.is_approved() & isnotnull("monto_usd")
    bin_id = reduce(
        add, ((col("monto_usd") > decimal_literal(edge)).cast("int") for edge in edges)
    )
    bins = range(len(edges) + 1)
    shares = array(
        *((count_if(bin_id == i) + 1) / (count("*") + len(bins)) for i in bins)
    )
    distributions = (
        feed.where(is_eligible)
        .groupBy("fecha_archivo")
        .agg(count("*").alias("row_count"), shares.alias("shares"))
        .withColumn("usual", history.where(is_eligible).agg(shares).scalar())
    )
    terms = zip_with("shares", "usual", lambda p, q: (p - q) * ln(p / q))
    psi = aggregate(terms, lit(0.0), lambda acc, term: acc + term)
    return distributions.select(
        "fecha_archivo", "row_count", psi.alias("stability_index")
    )


def amount_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each daily file's amount drift from the history used to set the thresholds."""
    return score_amount_drift(
        read_feed(spark, data_dir), read_stored_facts(spark, data_dir)
    )


def find_pending_transactions(feed: DataFrame) -> DataFrame:
    """Find transactions whose latest row is pending, with their age as of the latest file date."""
    pending_since = F.min(when(rules.is_pending(), col("fecha_archivo")))
    pending_row = when(rules.is_pending(), struct("id_cliente", "monto_usd"))
    latest_file_date = feed.agg(F.max("fecha_archivo")).scalar()
    return (
        feed.where(isnotnull("id_transaccion"))
        .groupBy("id_transaccion")
        .agg(
            max_by(pending_row, "secuencia").alias("last"),
            pending_since.alias("pending_since"),
        )
        .where(isnotnull("last"))
        .select(
            "id_transaccion",
            "last.*",
            "pending_since",
            datediff(latest_file_date, "pending_since").alias("days_open"),
        )
    )


def pending_aging(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the age of unsettled transactions, which never reach the spike report."""
    return find_pending_transactions(read_feed(spark, data_dir))


def _normalize_text(column: str) -> Column:
    """Lowercase ASCII letters and trim leading and trailing padding."""
    return btrim(translate(column, ascii_uppercase, ascii_lowercase), lit(PADDING))


def _value_counts(
    df: DataFrame, is_hot: Column | None, num_partitions: int
) -> DataFrame:
    """Return each distinct row with its ``count``.

    Only hot keys are aggregated before the shuffle. Other rows are first hash-partitioned into
    ``num_partitions``, because map-side aggregation would hold nearly all of a task's input.
    """
    keys = df.columns
    cold_rows = df if is_hot is None else df.where(~is_hot)
    counts = cold_rows.repartition(num_partitions, *keys).groupBy(*keys).count()
    return (
        counts
        if is_hot is None
        else counts.union(df.where(is_hot).groupBy(*keys).count())
    )

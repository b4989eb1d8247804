"""The spike report, and variants that show the impact of its design choices."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, when

from spendwatch.functions.money import Number
from spendwatch.functions.rules import SPIKE_MULTIPLE, is_approved, is_spike
from spendwatch.operators.scans import previous
from spendwatch.operators.skew import Sample
from spendwatch.operators.spikes import (
    CARD_SCHEMA,
    TransactionSchema,
    get_approved_history,
    find_spikes,
)
from spendwatch.sources.tables import read_feed, read_stored_facts, read_table

ORDERS = TransactionSchema(
    row_id="o_orderkey",
    customer="o_custkey",
    time="o_orderdate",
    amount="o_totalprice",
    status="o_orderstatus",
    approved="F",
)


def find_unkeyed_spikes(
    facts: DataFrame, multiple: Number = SPIKE_MULTIPLE, missing_is_spike: bool = False
) -> DataFrame:
    """Build the spike report for a Parquet fact table that may contain duplicate ids and rows.

    Ties on timestamp and id are broken by amount. Exact duplicates are ordered by file row index,
    which does not affect the result but lets a heavily duplicated row be split across tasks.
    """
    return find_spikes(
        facts.withColumn("copy", col("_metadata.row_index")),
        multiple,
        ledger=TransactionSchema(tiebreak=("monto_usd", "copy")),
        missing_is_spike=missing_is_spike,
    )


def spike_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return stored approvals of at least 5x the customer's previous approved amount, sorted."""
    return find_unkeyed_spikes(read_stored_facts(spark, data_dir))


def spike_report_missing_as_spike(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the spike report with null amounts ranked above any number, like NaN in PostgreSQL."""
    return find_unkeyed_spikes(
        read_stored_facts(spark, data_dir), missing_is_spike=True
    )


def previous_amount(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return approved transactions with their previous amount and factor, for threshold tuning."""
    return get_approved_history(read_feed(spark, data_dir)).select(
        *CARD_SCHEMA.report_columns()
    )


def other_ledger_spikes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find spikes in the orders table, which has its own column names and floating-point prices."""
    orders = read_table(spark, data_dir, "orders")
    timestamped_orders = orders.withColumn(
        ORDERS.time, col(ORDERS.time).cast("timestamp_ntz")
    )
    return find_spikes(timestamped_orders, ledger=ORDERS, sort=False)


def compare_spike_scopes(
    feed: DataFrame, multiple: Number = SPIKE_MULTIPLE
) -> DataFrame:
    """Return approvals that are spikes within their own file or across all files, but not both."""
    sample = Sample.of(feed).staged()
    history = get_approved_history(feed, "fecha_archivo", sample=sample)
    file_timelines = TransactionSchema(per=["fecha_archivo"]).timelines(
        sample.where(is_approved())
    )
    annotated = file_timelines.annotate(
        history, {"previous_in_file": previous("monto_usd")}
    )
    is_history_spike = is_spike(multiple)
    return annotated.where(
        is_history_spike != is_spike(multiple, previous="previous_in_file")
    ).select(
        "id_transaccion",
        "id_cliente",
        "fecha_archivo",
        "monto_usd",
        "previous_in_file",
        col("monto_anterior").alias("previous_overall"),
        when(is_history_spike, "history_only").otherwise("file_only").alias("found_by"),
    )


def daily_scope_spike_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the false negatives and false positives of detecting spikes per daily file."""
    return compare_spike_scopes(read_feed(spark, data_dir))

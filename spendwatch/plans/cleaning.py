"""Apply each data quality rule to the feed in isolation to inspect its effect."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from spendwatch.functions.rules import (
    imputed_amount,
    is_unusual,
    is_rejected_without_amount,
)
from spendwatch.functions.times import format_timestamp
from spendwatch.operators.cleaning import (
    apply_amount_rules,
    keep_first,
    deduplicate_transactions,
)
from spendwatch.schema import RECORD_FIELDS
from spendwatch.sources.tables import read_feed


def dedup_keep_first(spark: SparkSession, data_dir: str) -> DataFrame:
    """Keep the first row per transaction id in file order, so duplicates don't inflate totals."""
    return keep_first(read_feed(spark, data_dir))


def impute_rejected(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all feed rows, imputing zero for null amounts on rejected transactions."""
    return read_feed(spark, data_dir).select(
        "secuencia",
        "id_transaccion",
        "estado_transaccion",
        imputed_amount().alias("monto_usd"),
        is_rejected_without_amount().alias("imputed"),
    )


def flag_unusual(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all feed rows, flagging international transactions above 1500 USD."""
    return read_feed(spark, data_dir).select(
        "secuencia",
        "id_transaccion",
        "monto_usd",
        "tipo_comercio",
        is_unusual().alias("es_monto_inusual"),
    )


def cast_to_legacy_types(
    cleaned_df: DataFrame, null_placeholder: str = "nan"
) -> DataFrame:
    """Format timestamps and fill null strings with ``null_placeholder``. Null amounts stay null."""
    formatted_df = cleaned_df.withColumn(
        "fecha_hora", format_timestamp(col("fecha_hora"))
    )
    return formatted_df.select(*RECORD_FIELDS, "es_monto_inusual").fillna(
        null_placeholder
    )


def conform_types(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return cleaned transactions for consumers expecting string timestamps and 'nan' for null strings."""
    deduped_df = deduplicate_transactions(read_feed(spark, data_dir), *RECORD_FIELDS)
    return cast_to_legacy_types(apply_amount_rules(deduped_df))

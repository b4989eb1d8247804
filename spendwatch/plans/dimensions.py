"""Load dimensions incrementally from the feed, preserving the keys that existing facts reference."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import isnotnull, lit

from spendwatch.operators.cleaning import deduplicate_transactions
from spendwatch.operators.joins import distinct_keys
from spendwatch.operators.star import new_merchants
from spendwatch.schema import CUSTOMERS, MERCHANTS
from spendwatch.sources.scratch import scratch_scope
from spendwatch.sources.store import Store
from spendwatch.sources.tables import (
    read_feed,
    read_stored_customers,
    read_stored_merchants,
)


def import_customers(customers_df: DataFrame, store: Store) -> None:
    """Import a customer dimension, dropping null and duplicate ids and leaving ``added_on`` null."""
    customer_ids_df = distinct_keys(customers_df, "id_cliente")
    store.publish(
        CUSTOMERS, customer_ids_df.withColumn("added_on", lit(None).cast("date"))
    )


def merge_customers(feed_df: DataFrame, store: Store) -> DataFrame:
    """Insert and return new customers, setting ``added_on`` to their earliest file date."""
    first_seen_df = (
        deduplicate_transactions(feed_df, "id_cliente", "fecha_archivo")
        .where(isnotnull("id_cliente"))
        .groupBy("id_cliente")
        .agg(F.min("fecha_archivo").alias("added_on"))
    )
    with store.draft() as draft:
        new_customers_df = first_seen_df.join(
            draft.read(CUSTOMERS), "id_cliente", "anti"
        )
        inserted_df = draft.append(CUSTOMERS, new_customers_df)
        draft.commit()
    return inserted_df


def customer_dim_merge(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge the feed's customers into a copy of the stored dimension, and return the result."""
    store = Store.temporary(spark)
    import_customers(read_stored_customers(spark, data_dir), store)
    merge_customers(read_feed(spark, data_dir), store)
    return store.read(CUSTOMERS).select(
        "id_cliente", isnotnull("added_on").alias("is_new"), "added_on"
    )


def import_merchants(merchants_df: DataFrame, store: Store) -> None:
    """Import the distinct (type, key) pairs of a merchant-type dimension, dropping null keys."""
    pairs_df = merchants_df.where(isnotnull("id_comercio")).select(
        "tipo_comercio", "id_comercio"
    )
    store.publish(MERCHANTS, pairs_df.distinct().withColumn("is_new", lit(False)))


def extend_merchants(feed_df: DataFrame, store: Store) -> DataFrame:
    """Insert and return new merchant types, assigning the next available surrogate keys."""
    with scratch_scope(), store.draft() as draft:
        new_types_df = new_merchants(
            deduplicate_transactions(feed_df, "secuencia", "tipo_comercio"),
            draft.read(MERCHANTS),
        )
        inserted_df = draft.append(
            MERCHANTS, new_types_df.withColumn("is_new", lit(True))
        )
        draft.commit()
    return inserted_df


def merchant_dim_extend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Add the feed's new merchant types to a copy of the stored dimension, and return the result."""
    store = Store.temporary(spark)
    import_merchants(read_stored_merchants(spark, data_dir), store)
    extend_merchants(read_feed(spark, data_dir), store)
    return store.read(MERCHANTS)

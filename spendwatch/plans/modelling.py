"""Build the star schema and its individual tables from the typed feed."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql.functions import col, lag

from spendwatch.functions.money import Number
from spendwatch.functions.rules import UNUSUAL_LIMIT, null_as_false
from spendwatch.operators.cleaning import clean, keep_first, deduplicate_transactions
from spendwatch.operators.star import Star, customer_dimension, merchant_dimension
from spendwatch.schema import CUSTOMERS, MERCHANTS, RECORD_FIELDS
from spendwatch.sources.scratch import scratch_scope
from spendwatch.sources.store import Store
from spendwatch.sources.tables import read_feed


def build_star_from_feed(
    feed: DataFrame, store: Store, limit: Number = UNUSUAL_LIMIT
) -> Star:
    """Clean the feed and store it as a star schema. No rows are quarantined, even with null ids."""
    with scratch_scope(), store.draft() as draft:
        star = Star.build(clean(feed.select("secuencia", *RECORD_FIELDS), limit))
        draft.together(draft.replace, star.tables())
        draft.commit()
        return Star.read(draft.read)


def build_star(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clean the feed, store its two dimensions and its fact table, and return the facts."""
    return build_star_from_feed(
        read_feed(spark, data_dir), Store.temporary(spark)
    ).facts


def store_customers(feed: DataFrame, store: Store) -> DataFrame:
    """Replace the customer dimension, excluding customers found only in dropped duplicates."""
    return store.publish(
        CUSTOMERS, customer_dimension(deduplicate_transactions(feed, "id_cliente"))
    )


def customer_dim(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build and store the customer dimension, and read it back."""
    return store_customers(read_feed(spark, data_dir), Store.temporary(spark))


def store_merchants(feed: DataFrame, store: Store) -> DataFrame:
    """Replace the merchant-type dimension, excluding types found only in dropped duplicates."""
    with scratch_scope():
        deduped = deduplicate_transactions(feed, "secuencia", "tipo_comercio")
        return store.publish(MERCHANTS, merchant_dimension(deduped))


def merchant_dim(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build and store the merchant-type dimension, keyed by first appearance, and read it back."""
    return store_merchants(read_feed(spark, data_dir), Store.temporary(spark))


def compute_merchant_key_drift(feed: DataFrame) -> DataFrame:
    """Compare each merchant type's surrogate key in each daily rebuild with its previous key."""
    date_key = ["fecha_archivo"]
    df = feed.select(*date_key, "id_transaccion", "secuencia", "tipo_comercio")
    daily_keys = merchant_dimension(
        keep_first(df, [*date_key, "id_transaccion"]), per=date_key
    )
    previous_id = lag("id_comercio").over(
        Window.partitionBy("tipo_comercio").orderBy(*date_key)
    )
    key_history = daily_keys.select(
        *date_key, "id_comercio", "tipo_comercio", previous_id.alias("previous_id")
    )
    return key_history.withColumn(
        "changed", null_as_false(col("previous_id") != col("id_comercio"))
    )


def merchant_key_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report merchant key changes between daily rebuilds, so that snapshots can be combined."""
    return compute_merchant_key_drift(read_feed(spark, data_dir))

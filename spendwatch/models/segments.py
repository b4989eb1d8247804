"""Segment customers by spending behaviour."""

from pyspark.ml.clustering import KMeans
from pyspark.ml.feature import VectorAssembler
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    array,
    avg,
    col,
    count,
    count_if,
    exp,
    isnotnull,
    lit,
    ln,
    stddev_pop,
)

from spendwatch.functions.rules import is_international, is_purchase
from spendwatch.operators.cleaning import deduplicate_transactions
from spendwatch.sources.scratch import stage
from spendwatch.sources.tables import read_feed

_ROUNDING_TOLERANCE = 1e-12


def build_spending_features(feed: DataFrame) -> DataFrame:
    """Compute each customer's purchase count, geometric mean amount and international share."""
    is_eligible = is_purchase() & isnotnull("id_cliente")
    return (
        deduplicate_transactions(
            feed, "id_cliente", "monto_usd", "tipo_comercio", where=is_eligible
        )
        .groupBy("id_cliente")
        .agg(
            count("*").alias("transactions"),
            exp(avg(ln("monto_usd"))).alias("typical_amount"),
            (count_if(is_international()) / count("*")).alias("international_share"),
        )
    )


def segment_customers(feed: DataFrame, n_segments: int = 5, seed: int = 0) -> DataFrame:
    """Run k-means on standardised spending features, log-transforming counts and amounts first."""
    profiles = stage(build_spending_features(feed))
    features = [ln("transactions"), ln("typical_amount"), col("international_share")]
    (moments,) = profiles.agg(
        *(array(avg(feature), stddev_pop(feature)) for feature in features)
    ).collect()
    scaled_features = {
        f"axis_{index}": (feature - mean) / stddev
        for index, (feature, (mean, stddev)) in enumerate(zip(features, moments))
        if stddev and stddev > _ROUNDING_TOLERANCE
    }
    if not scaled_features:
        return profiles.withColumn("segment", lit(0))
    assembler = VectorAssembler(inputCols=list(scaled_features), outputCol="features")
    features_df = assembler.transform(profiles.withColumns(scaled_features))
    model = KMeans(k=n_segments, seed=seed, tol=1e-2, predictionCol="segment").fit(
        features_df
    )
    return model.transform(features_df).select(*profiles.columns, "segment")


def customer_segments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group customers into five segments, so that alerts can be assessed against their peers."""
    return segment_customers(read_feed(spark, data_dir))

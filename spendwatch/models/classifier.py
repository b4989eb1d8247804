"""Supervised fraud scoring, with analyst verdicts as labels.

Features are derived from the transaction itself and from the customer's earlier transactions,
ordered by file date and timestamp. This prevents leakage from later files in training and scoring.
"""

import logging
from datetime import date, datetime, time
from math import tau

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.regression import RandomForestRegressor
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    cos,
    hour,
    lit,
    ln,
    log1p,
    signum,
    sin,
    struct,
    try_divide,
    when,
)

from spendwatch.functions import rules
from spendwatch.functions.times import to_epoch_micros, time_literal
from spendwatch.operators.cleaning import keep_first, get_latest_verdicts
from spendwatch.operators.ordered import OrderedGroups
from spendwatch.operators.scans import previous, row_number, sum_before
from spendwatch.operators.skew import Sample
from spendwatch.sources.scratch import create_scratch_folder, scratch_scope, stage
from spendwatch.sources.tables import read_feed, read_reviews

log = logging.getLogger(__name__)

SCORING_START = date(2026, 7, 1)

_ID_COLUMNS = ("secuencia", "fecha_archivo", "id_transaccion")
# Below the range of every feature, so that a tree split can isolate missing values.
_MISSING_SENTINEL = -100.0


def build_transaction_features(feed: DataFrame) -> DataFrame:
    """Return one row per transaction with its ID columns and non-null numeric features."""
    amount = col("monto_usd")
    log_amount = ln(when(amount > 0, amount))
    hour_angle = hour("fecha_hora") * (tau / 24)
    is_abroad = rules.null_as_false(rules.is_international()).cast("int")
    is_rejected = rules.null_as_false(rules.is_rejected()).cast("int")
    order = ["fecha_archivo", "fecha_hora", "secuencia"]
    lag_fields = struct(
        "fecha_hora", log_amount.alias("log"), is_rejected.alias("rejected")
    )
    with_history = OrderedGroups(Sample.of(feed), ["id_cliente"], order).annotate(
        keep_first(feed),
        {
            "place": row_number(),
            "amounts": sum_before(log_amount.isNotNull().cast("int")),
            "log_sum": sum_before(log_amount),
            "abroad_sum": sum_before(is_abroad),
            "cos_sum": sum_before(cos(hour_angle)),
            "sin_sum": sum_before(sin(hour_angle)),
            "last": previous(lag_fields),
        },
    )
    gap_seconds = (
        to_epoch_micros(col("fecha_hora")) - to_epoch_micros(col("last.fecha_hora"))
    ) / 1e6
    hour_similarity = col("cos_sum") * cos(hour_angle) + col("sin_sum") * sin(
        hour_angle
    )
    features: dict[str, Column] = {
        "log_amount": log_amount,
        "amount_sign": signum(amount),
        "is_whole_amount": amount % 1 == 0,
        "is_abroad": is_abroad,
        "is_rejected": is_rejected,
        "is_pending": rules.is_pending(),
        "hour": hour("fecha_hora"),
        "log_place": ln("place"),
        "log_over_usual": log_amount - try_divide("log_sum", "amounts"),
        "log_over_last": log_amount - col("last.log"),
        "abroad_share": col("abroad_sum") / col("place"),
        "hour_fit": hour_similarity / col("place"),
        "log_gap": log1p(F.abs(gap_seconds)),
        "after_rejection": col("last.rejected"),
    }
    feature_cols = (
        value.cast("double").alias(name) for name, value in features.items()
    )
    return with_history.select(*_ID_COLUMNS, *feature_cols).fillna(
        _MISSING_SENTINEL, list(features)
    )


def train_fraud_model(
    features_df: DataFrame, reviews: DataFrame, cutoff: date, path: str
) -> None:
    """Train a random forest on files and verdicts before ``cutoff`` and save it to a new path.

    A regressor on 0/1 labels estimates the probability of fraud and, unlike a classifier,
    handles training data with a single class.
    """
    cutoff_time = time_literal(datetime.combine(cutoff, time.min))
    verdicts = get_latest_verdicts(reviews.where(col("fecha_revision") < cutoff_time))
    labels = verdicts.withColumn("label", col("es_fraude").cast("double"))
    labelled = features_df.where(col("fecha_archivo") < cutoff).join(
        labels, "id_transaccion"
    )
    feature_names = [name for name in features_df.columns if name not in _ID_COLUMNS]
    # Rely on feature subsampling only: a bootstrap sample of very few labels can be empty.
    forest = RandomForestRegressor(
        numTrees=24, maxDepth=7, minInstancesPerNode=5, bootstrap=False, seed=0
    )
    with scratch_scope():
        training_df = stage(labelled.select(*feature_names, "label"))
        if training_df.isEmpty():
            log.warning(
                "No verdict is older than %s, so every score will be 0.5", cutoff
            )
            training_df = reviews.sparkSession.range(1).select(
                *(lit(0.5).alias(name) for name in training_df.columns)
            )
        assembler = VectorAssembler(inputCols=feature_names, outputCol="features")
        Pipeline(stages=[assembler, forest]).fit(training_df).save(path)


def score_fraud(features_df: DataFrame, path: str) -> DataFrame:
    """Score transactions from 0 to 1 with a saved model."""
    scored = PipelineModel.load(path).transform(features_df)
    return scored.select(
        "secuencia", "id_transaccion", col("prediction").alias("fraud_score")
    )


def fraud_classifier(
    spark: SparkSession, data_dir: str, start: date = SCORING_START
) -> DataFrame:
    """Train on data available before ``start`` and score every transaction filed since."""
    features_df = stage(build_transaction_features(read_feed(spark, data_dir)))
    path = str(create_scratch_folder(spark, "model") / "fraud")
    train_fraud_model(features_df, read_reviews(spark, data_dir), start, path)
    return score_fraud(features_df.where(col("fecha_archivo") >= start), path)

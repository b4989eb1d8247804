"""Unsupervised anomaly scoring to detect unknown fraud patterns.

Four features of a transaction are compared with the customer's *other* transactions
(leave-one-out): amount, time of day, merchant type and time since the previous transaction. Each
yields a surprisal in nats, and the score is their sum, so an analyst can see why a row ranks high.
Customer profiles are shrunk towards a global prior, whose weight falls as rows accumulate. Rows
without a customer are scored against the global prior alone.
"""

from dataclasses import dataclass
from functools import reduce
from operator import add

from pyspark.sql import Column, DataFrame, Row, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    coalesce,
    col,
    count_if,
    greatest,
    hour,
    isnotnull,
    least,
    lit,
    ln,
    log1p,
    struct,
    try_divide,
    var_pop,
    when,
)

from spendwatch.functions.rules import DOMESTIC, is_international
from spendwatch.functions.times import to_epoch_micros
from spendwatch.operators.cleaning import deduplicate_transactions
from spendwatch.operators.joins import lookup
from spendwatch.operators.scans import previous
from spendwatch.operators.skew import Sample
from spendwatch.operators.spikes import CARD_SCHEMA
from spendwatch.schema import CHARGE_FIELDS
from spendwatch.sources.scratch import stage
from spendwatch.sources.tables import read_feed

# Weights of the global prior, in pseudo-observations. Customers differ most in their mean, so its
# prior is weak; a variance or a category frequency takes many rows to estimate.
_LEVEL_PRIOR_ROWS = 1
_SPREAD_PRIOR_ROWS = 20
_PRIOR_ROWS_PER_CATEGORY = 4
# Variance floor, so that tiny deviations from a constant amount do not score as anomalies.
_MIN_VARIANCE = 0.05
_HOURS_PER_BAND = 3


@dataclass(frozen=True)
class _NumericFeature:
    """An approximately normal feature. With ``low_only``, values above the mean score zero."""

    name: str
    low_only: bool = False

    def habit(self) -> Column:
        """Aggregate a customer's rows into a profile: count, mean and sum of squared deviations."""
        count, mean = F.count(self.name), avg(self.name)
        sum_sq = var_pop(self.name) * count
        return struct(count.alias("rows"), mean.alias("mean"), sum_sq.alias("scatter"))

    def pooled(self, profile: Column) -> Column:
        """Aggregate profiles into the global mean and within- and between-customer variances."""
        mean = try_divide(F.sum(profile.rows * profile.mean), F.sum(profile.rows))
        within_var = try_divide(
            F.sum(profile.scatter), F.sum(greatest(profile.rows - 1, lit(0)))
        )
        between_var = var_pop(profile.mean)
        return struct(
            mean.alias("mean"), within_var.alias("within"), between_var.alias("between")
        )

    def surprise(self, profile: Column, prior: Row) -> Column:
        """Return half the squared z-score, using the customer's smoothed leave-one-out profile."""
        global_mean, within_var, between_var = (stat or 0.0 for stat in prior)
        value = col(self.name)
        other_count = coalesce(profile.rows - 1, lit(0))
        other_sum = coalesce(profile.rows * profile.mean - value, lit(0.0))
        row_contribution = (
            try_divide(profile.rows, other_count) * (value - profile.mean) ** 2
        )
        other_sum_sq = coalesce(profile.scatter - row_contribution, lit(0.0))
        mean = (other_sum + _LEVEL_PRIOR_ROWS * global_mean) / (
            other_count + _LEVEL_PRIOR_ROWS
        )
        smoothed_var = (other_sum_sq + _SPREAD_PRIOR_ROWS * within_var) / (
            other_count + _SPREAD_PRIOR_ROWS
        )
        variance = greatest(
            smoothed_var + between_var / (other_count + 1), lit(_MIN_VARIANCE)
        )
        deviation = least(value - mean, lit(0.0)) if self.low_only else value - mean
        return deviation**2 / (2 * variance)


@dataclass(frozen=True)
class _CategoricalFeature:
    """A categorical feature encoded as an integer in ``range(options)``."""

    name: str
    options: int

    def habit(self) -> Column:
        """Aggregate a customer's rows into a profile: total and per-category counts."""
        counts = (
            count_if(col(self.name) == category) for category in range(self.options)
        )
        return struct(F.count(self.name).alias("rows"), array(*counts).alias("counts"))

    def pooled(self, profile: Column) -> Column:
        """Aggregate profiles into the global relative frequency of each category."""
        counts = (F.sum(profile.counts[category]) for category in range(self.options))
        return array(*(try_divide(count, F.sum(profile.rows)) for count in counts))

    def surprise(self, profile: Column, prior: list[float | None]) -> Column:
        """Return the negative log of the category's smoothed share of the customer's other rows."""
        category = col(self.name)
        prior_rows = _PRIOR_ROWS_PER_CATEGORY * self.options
        global_share = lit([share or 0.0 for share in prior])[category]
        share = (profile.counts[category] - 1 + prior_rows * global_share) / (
            profile.rows - 1 + prior_rows
        )
        return F.abs(ln(coalesce(share, global_share)))


_FEATURES = (
    _NumericFeature("amount"),
    _CategoricalFeature("hour", 24 // _HOURS_PER_BAND),
    _CategoricalFeature("type", 3),
    _NumericFeature("pace", low_only=True),
)


def score_anomalies(feed: DataFrame) -> DataFrame:
    """Return each transaction with its four feature scores, their sum and the top contributor."""
    features_df = stage(_extract_features(feed))
    profile_agg = struct(
        *(feature.habit().alias(feature.name) for feature in _FEATURES)
    )
    profiles = stage(features_df.groupBy("id_cliente").agg(profile_agg.alias("habit")))
    profile = col("habit")
    (priors,) = profiles.agg(
        *(feature.pooled(profile[feature.name]) for feature in _FEATURES)
    ).collect()

    scores, reasons = {}, []
    for feature, prior in zip(_FEATURES, priors):
        column = f"{feature.name}_surprise"
        score = feature.surprise(profile[feature.name], prior)
        scores[column] = when(isnotnull(feature.name), score).otherwise(0.0)
        reasons.append(
            struct(col(column).alias("surprise"), lit(feature.name).alias("trait"))
        )
    return (
        lookup(features_df, profiles, ["id_cliente"])
        .withColumns(scores)
        .select("secuencia", *CHARGE_FIELDS, *scores)
        .withColumn("anomaly_score", reduce(add, map(col, scores)))
        .withColumn("main_reason", greatest(*reasons)["trait"])
    )


def unsupervised_anomaly_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each transaction's amount, hour, type and pace against its customer's profile."""
    return score_anomalies(read_feed(spark, data_dir))


def _extract_features(feed: DataFrame) -> DataFrame:
    """Deduplicate transactions and add one column per feature, null where it is unknown."""
    deduplicated = deduplicate_transactions(
        feed, "secuencia", *CHARGE_FIELDS, "tipo_comercio"
    )
    with_previous = CARD_SCHEMA.timelines(Sample.of(feed)).annotate(
        deduplicated, {"before": previous("fecha_hora")}
    )
    gap_seconds = (
        to_epoch_micros(col("fecha_hora")) - to_epoch_micros(col("before"))
    ) / 1e6
    is_domestic = col("tipo_comercio") == DOMESTIC
    return with_previous.withColumns(
        {
            "amount": ln(when(col("monto_usd") != 0, F.abs("monto_usd"))),
            "hour": (hour("fecha_hora") / _HOURS_PER_BAND).cast("int"),
            "type": when(is_domestic, 0).when(is_international(), 1).otherwise(2),
            "pace": when(isnotnull("id_cliente"), log1p(gap_seconds)),
        }
    ).drop("before", "tipo_comercio")

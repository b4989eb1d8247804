"""Predict a customer's typical transaction amount for a merchant type.

The log amount is modelled as a global intercept plus a merchant type effect plus a customer
effect. Each effect is a mean residual, shrunk towards zero for small samples, so fitting takes
two aggregations and an unseen key has an effect of zero.
"""

from __future__ import annotations

from dataclasses import dataclass
from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, exp, lit, ln

from spendwatch.functions.rules import is_approved
from spendwatch.operators.cleaning import deduplicate_transactions
from spendwatch.operators.joins import join_dimension, lookup
from spendwatch.sources.scratch import stage
from spendwatch.sources.tables import read_feed

PREDICTION_START = date(2026, 7, 1)

# Shrinkage strength, as a number of pseudo-observations with zero residual.
_TYPE_PRIOR_ROWS = 50
_CUSTOMER_PRIOR_ROWS = 0.7


@dataclass(frozen=True)
class AmountModel:
    level: float
    type_effects: DataFrame
    customer_effects: DataFrame

    @classmethod
    def fit(cls, df: DataFrame) -> AmountModel:
        """Fit the model on rows with a positive amount."""
        group_stats = stage(
            df.where(col("monto_usd") > 0)
            .groupBy("id_cliente", "tipo_comercio")
            .agg(count("*").alias("rows"), F.sum(ln("monto_usd")).alias("log_sum"))
        )

        def estimate_effect(prediction: Column, prior_rows: float) -> Column:
            residual_sum = F.sum(col("log_sum") - col("rows") * prediction)
            return residual_sum / (F.sum("rows") + prior_rows)

        ((intercept,),) = group_stats.agg(
            coalesce(estimate_effect(lit(0), 0), lit(0.0))
        ).collect()
        type_effect = estimate_effect(lit(intercept), _TYPE_PRIOR_ROWS).alias(
            "type_effect"
        )
        type_effects = stage(group_stats.groupBy("tipo_comercio").agg(type_effect))
        customer_effect = estimate_effect(
            intercept + col("type_effect"), _CUSTOMER_PRIOR_ROWS
        )
        joined = join_dimension(
            group_stats, type_effects, ["tipo_comercio"], null_safe=True
        )
        customer_effects = joined.groupBy("id_cliente").agg(
            customer_effect.alias("customer_effect")
        )
        return cls(intercept, type_effects, customer_effects)

    def predict(self, df: DataFrame) -> DataFrame:
        """Add ``expected_amount``, which is always positive and ignores the actual amount."""
        with_customer = lookup(df, self.customer_effects, ["id_cliente"])
        joined = join_dimension(
            with_customer, self.type_effects, ["tipo_comercio"], null_safe=True
        )
        with_effects = joined.fillna(0.0, ["type_effect", "customer_effect"])
        expected = exp(self.level + col("type_effect") + col("customer_effect"))
        return with_effects.select(*df.columns, expected.alias("expected_amount"))


def predict_amounts(feed: DataFrame, start: date) -> DataFrame:
    """Train on approved transactions filed before ``start`` and predict those filed since."""
    columns = ("secuencia", "id_transaccion", "id_cliente", "monto_usd")
    deduplicated = deduplicate_transactions(
        feed, *columns, "fecha_archivo", "tipo_comercio", where=is_approved()
    )
    approved = stage(deduplicated)
    is_recent = col("fecha_archivo") >= start
    model = AmountModel.fit(approved.where(~is_recent))
    return model.predict(approved.where(is_recent)).select(*columns, "expected_amount")


def expected_amount_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict amounts of recent approved transactions, for imputation and outlier detection."""
    return predict_amounts(read_feed(spark, data_dir), PREDICTION_START)

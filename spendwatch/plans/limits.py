"""Derive unusual-amount thresholds from the data instead of using one fixed limit."""

from collections.abc import Mapping
from decimal import Decimal

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    exp,
    greatest,
    isnotnull,
    least,
    lit,
    ln,
    shiftright,
    sqrt,
    struct,
    when,
)

from spendwatch.functions import rules
from spendwatch.functions.money import Number, decimal_literal
from spendwatch.operators.cleaning import deduplicate_transactions
from spendwatch.operators.joins import fits_broadcast, join_on, lookup
from spendwatch.operators.ordered import OrderedGroups
from spendwatch.operators.scans import group_max, group_sum, row_number, sum_before
from spendwatch.operators.skew import Sample
from spendwatch.schema import TOTAL_TYPE
from spendwatch.sources.scratch import stage
from spendwatch.sources.tables import read_feed

PERCENTILES = {
    "p50": Decimal("0.5"),
    "p90": Decimal("0.9"),
    "p99": Decimal("0.99"),
    "p999": Decimal("0.999"),
}
# Tolerance that keeps values exactly on a clipping bound despite floating-point rounding.
_BOUND_SLACK = 1 + 1e-12
_TYPE = ["tipo_comercio"]


def compute_exact_percentiles(
    feed: DataFrame,
    quantiles: Mapping[str, Number] = PERCENTILES,
    limit: Number = rules.UNUSUAL_LIMIT,
) -> DataFrame:
    """Compute nearest-rank (``ceil(q * n)``) percentiles of approved amounts per merchant type."""
    counts = _count_by_amount(feed, rules.is_approved() & isnotnull("monto_usd"))
    ranked = OrderedGroups(Sample.of(counts), _TYPE, ["monto_usd"]).annotate(
        counts, {"below": sum_before("count"), "size": group_sum("count")}
    )
    amount, count = col("monto_usd"), col("count")

    def percentile(q: Number) -> Column:
        return F.min(
            when(col("below") + count >= decimal_literal(q) * col("size"), amount)
        )

    return ranked.groupBy(*_TYPE).agg(
        F.sum(count).alias("transactions"),
        F.sum(when(amount > decimal_literal(limit), count).otherwise(0)).alias(
            "above_limit"
        ),
        *(percentile(q).alias(name) for name, q in quantiles.items()),
    )


def amount_percentiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return exact percentiles of approved amounts per merchant type, to compare with 1500 USD."""
    return compute_exact_percentiles(read_feed(spark, data_dir))


def find_robust_outliers(feed: DataFrame, num_mads: Number = 5) -> DataFrame:
    """Find outliers among approved amounts using the median absolute deviation (MAD).

    An outlier is more than ``num_mads`` MADs above its customer's exact median.
    """
    is_eligible = rules.is_approved() & isnotnull("id_cliente") & isnotnull("monto_usd")
    df = deduplicate_transactions(
        feed, "id_transaccion", "id_cliente", "monto_usd", where=is_eligible
    )
    deviation = col("monto_usd") - col("median_amount")

    sample = Sample.of(feed).where(is_eligible)
    by_amount = OrderedGroups(sample, ["id_cliente"], ["monto_usd", "id_transaccion"])
    df = _with_median(df, by_amount, "median_amount")
    if by_amount.is_split:
        # The second sort key depends on the median, so hot customer keys must be resampled.
        df = stage(df)
    sample = Sample.of(df) if by_amount.is_split else Sample(None)
    abs_deviation = F.abs(deviation).cast(TOTAL_TYPE)
    by_deviation = OrderedGroups(
        sample, ["id_cliente"], [abs_deviation, "id_transaccion"]
    )
    mad = col("median_deviation")
    return _with_median(df, by_deviation, "median_deviation").where(
        (mad > 0) & (deviation > decimal_literal(num_mads) * mad)
    )


def robust_amount_outliers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return approved transactions whose amount is far above their customer's median."""
    return find_robust_outliers(read_feed(spark, data_dir))


def derive_clipped_limits(
    feed: DataFrame, num_stddevs: float = 3, passes: int = 10
) -> DataFrame:
    """Derive an amount limit per merchant type by iterative sigma clipping on a log scale.

    The limit is ``num_stddevs`` standard deviations above the mean. Amounts beyond that distance
    on either side are permanently excluded and the limit is recomputed, until convergence or for
    at most ``passes`` iterations. Each iteration reads pre-aggregated counts per amount.
    """
    counts = _count_by_amount(feed, rules.is_purchase()).withColumn(
        "x", ln("monto_usd")
    )
    x, count = col("x"), col("count")
    # Compute moments about the mode to avoid catastrophic cancellation when amounts are close.
    type_stats = stage(
        counts.groupBy(*_TYPE).agg(
            F.sum(count).alias("transactions"),
            F.max(struct(count, x))["x"].alias("pivot"),
            F.min(x).alias("low"),
            F.max(x).alias("high"),
        )
    )
    can_broadcast = fits_broadcast(type_stats)
    for _ in range(passes + 1):
        if can_broadcast:
            with_bounds = join_on(
                counts, broadcast(type_stats), _TYPE, "inner", null_safe=True
            )
        else:
            with_bounds = lookup(counts, type_stats, _TYPE, "inner", null_safe=True)
        inliers = with_bounds.where(x.between(col("low"), col("high")))
        type_stats = stage(_compute_clipping_bounds(inliers, num_stddevs))
        if type_stats.where("has_outliers").isEmpty():
            break
    return type_stats.select(*_TYPE, "transactions", "remaining", "amount_limit")


def clipped_amount_limits(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return an unusual-amount limit per merchant type that is robust to outliers."""
    return derive_clipped_limits(read_feed(spark, data_dir))


def _count_by_amount(feed: DataFrame, condition: Column) -> DataFrame:
    """Count transactions per merchant type and amount, so later steps read far fewer rows."""
    deduped = deduplicate_transactions(feed, *_TYPE, "monto_usd", where=condition)
    return stage(deduped.groupBy(*_TYPE, "monto_usd").count())


def _compute_clipping_bounds(inliers: DataFrame, num_stddevs: float) -> DataFrame:
    """Compute each merchant type's amount limit and its clipping bounds for the next iteration."""
    x, count = col("x"), col("count")
    offset = x - col("pivot")
    mean_offset = F.sum(count * offset) / F.sum(count)
    variance = greatest(
        F.sum(count * offset * offset) / F.sum(count) - mean_offset * mean_offset,
        lit(0.0),
    )
    mean = col("pivot") + mean_offset
    margin = num_stddevs * sqrt(variance)
    all_equal = F.min(x) == F.max(x)
    low = when(all_equal, F.min(x)).otherwise(
        greatest(F.min(x), mean - margin * _BOUND_SLACK)
    )
    high = when(all_equal, F.max(x)).otherwise(
        least(F.max(x), mean + margin * _BOUND_SLACK)
    )
    limit = when(all_equal, F.max("monto_usd").cast("double")).otherwise(
        exp(mean + margin)
    )
    return inliers.groupBy(*_TYPE, "transactions", "pivot").agg(
        F.sum(count).alias("remaining"),
        limit.alias("amount_limit"),
        low.alias("low"),
        high.alias("high"),
        ((low > F.min(x)) | (high < F.max(x))).alias("has_outliers"),
    )


def _with_median(df: DataFrame, groups: OrderedGroups, output_column: str) -> DataFrame:
    """Add the lower median of each group's first sort key as ``output_column``."""
    is_median_row = col("place") == shiftright(col("size") + 1, 1)
    return groups.annotate(
        df,
        {"place": row_number(), "size": group_sum(lit(1))},
        {output_column: group_max(when(is_median_row, groups.order[0]))},
    ).drop("place", "size")

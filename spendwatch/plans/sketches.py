"""Approximate queries over the feed, using probabilistic sketches."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    call_function,
    col,
    count,
    explode,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    inline,
    isnotnull,
    lit,
    map_from_arrays,
    percentile_approx,
    spark_partition_id,
    unix_date,
    when,
    xxhash64,
)

from spendwatch.functions.money import to_cents
from spendwatch.operators.bloom import BloomTable
from spendwatch.operators.joins import distinct_keys
from spendwatch.operators.spikes import get_approved_history
from spendwatch.sources.store import Store
from spendwatch.sources.tables import read_feed, read_stored_facts

CUSTOMER_SKETCHES = "customer_sketches"
ID_FILTER = "id_filter"
FACTOR_PERCENTILES = (50, 90, 95, 99)

# 2 ** 14 HyperLogLog registers: 16 kB per day, for a standard error of 0.8%.
_HLL_BITS = 14
# The relative rank error of an approximate percentile is at most 1 / _RANK_ACCURACY.
_RANK_ACCURACY = 1000
# Number of intermediate groups for merging per-task frequent-item sketches before the final merge.
_MERGE_GROUPS = 256


def update_daily_sketches(feed: DataFrame, store: Store) -> None:
    """Idempotently merge each file's customers into one stored HyperLogLog sketch per day."""
    customer_hash = when(isnotnull("id_cliente"), xxhash64("id_cliente"))
    new_sketches = feed.groupBy("fecha_archivo").agg(
        hll_sketch_agg(customer_hash, _HLL_BITS).alias("sketch")
    )
    with store.draft() as draft:
        all_sketches = draft.read(
            CUSTOMER_SKETCHES, or_empty=new_sketches.schema
        ).unionByName(new_sketches)
        merged = all_sketches.groupBy("fecha_archivo").agg(
            hll_union_agg("sketch").alias("sketch")
        )
        draft.replace(CUSTOMER_SKETCHES, merged)
        draft.commit()


def estimate_active_customers(store: Store) -> DataFrame:
    """Estimate daily, trailing 7-day and cumulative distinct customers from the stored sketches."""
    # An unpartitioned window is safe here: the table has one row per calendar day.
    date_window = Window.orderBy(unix_date("fecha_archivo"))
    sketch_union = hll_union_agg("sketch")
    period_sketches = {
        "day_customers": col("sketch"),
        "week_customers": sketch_union.over(date_window.rangeBetween(-6, 0)),
        "total_customers": sketch_union.over(date_window),
    }
    estimates = (
        hll_sketch_estimate(sketch).alias(name)
        for name, sketch in period_sketches.items()
    )
    return store.read(CUSTOMER_SKETCHES).select("fecha_archivo", *estimates)


def approx_active_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate active customer counts, for sizing the customer dimension."""
    store = Store.temporary(spark)
    update_daily_sketches(read_feed(spark, data_dir), store)
    return estimate_active_customers(store)


def estimate_factor_percentiles(
    feed: DataFrame, percentiles: Sequence[int] = FACTOR_PERCENTILES
) -> DataFrame:
    """Estimate per-file percentiles of the unrounded ratio of consecutive positive approvals."""
    amount = col("monto_usd")
    prev_amount = col("monto_anterior")
    quantiles = [percentile / 100 for percentile in percentiles]
    estimates = percentile_approx(
        to_cents(amount) / to_cents(prev_amount), quantiles, _RANK_ACCURACY
    )
    by_percentile = map_from_arrays(lit(list(percentiles)), "estimates")
    return (
        get_approved_history(feed, "fecha_archivo")
        .where((amount > 0) & (prev_amount > 0))
        .groupBy("fecha_archivo")
        .agg(count("*").alias("factors"), estimates.alias("estimates"))
        .select("*", explode(by_percentile).alias("percentile", "factor_estimate"))
        .select("fecha_archivo", "percentile", "factors", "factor_estimate")
    )


def approx_factor_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate daily percentiles of the increase factor, to show how rare a 5x increase is."""
    return estimate_factor_percentiles(read_feed(spark, data_dir))


def find_heavy_hitter_customers(feed: DataFrame, min_share: float = 0.002) -> DataFrame:
    """Return every customer with more than ``min_share`` of the rows, and none below half of that.

    A single scan builds fixed-size frequent-item sketches, avoiding a per-customer shuffle. With
    ``k`` counters the count error is under ``3.5 / k`` of the rows, here under ``min_share / 5``.
    """
    num_counters = lit(round(20 / min_share))
    num_candidates = lit(round(2 / min_share))
    sketch = call_function("approx_top_k_accumulate", col("id_cliente"), num_counters)
    merged_sketch = call_function("approx_top_k_combine", col("summary"), num_counters)
    frequent_items = call_function(
        "approx_top_k_estimate", col("summary"), num_candidates
    )
    partial_sketches = (
        feed.where(isnotnull("id_cliente"))
        .withColumn("group", spark_partition_id() % _MERGE_GROUPS)
        .groupBy("group")
        .agg(sketch.alias("summary"), count("*").alias("rows"))
    )
    # Group by a constant, because an ungrouped merge fails on a partition with no sketches.
    return (
        partial_sketches.groupBy(lit("all"))
        .agg(merged_sketch.alias("summary"), F.sum("rows").alias("total_rows"))
        .select(
            inline(frequent_items).alias("id_cliente", "estimated_rows"), "total_rows"
        )
        .where(col("estimated_rows") > 0.75 * min_share * col("total_rows"))
    )


def heavy_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the heavy-hitter accounts that dominate the feed and skew every per-customer rule."""
    return find_heavy_hitter_customers(read_feed(spark, data_dir))


def store_id_filter(facts: DataFrame, store: Store) -> None:
    """Store a Bloom filter of a fact table's ids, for membership checks in later runs."""
    bloom = BloomTable.of(facts, "id_transaccion")
    with store.draft() as draft:
        draft.replace(ID_FILTER, bloom.blocks)
        draft.commit(id_filter_blocks=bloom.block_count)


def screen_ids(feed: DataFrame, store: Store) -> DataFrame:
    """Return the feed's ids with a ``maybe_stored`` flag. Only flagged ids need an exact lookup."""
    snapshot = store.snapshot()
    bloom = BloomTable(snapshot.read(ID_FILTER), snapshot.notes["id_filter_blocks"])
    return bloom.probe(
        distinct_keys(feed, "id_transaccion"), "id_transaccion", "maybe_stored"
    )


def seen_id_screen(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check the feed's transaction ids against a Bloom filter of the stored ids."""
    store = Store.temporary(spark)
    store_id_filter(read_stored_facts(spark, data_dir), store)
    return screen_ids(read_feed(spark, data_dir), store)

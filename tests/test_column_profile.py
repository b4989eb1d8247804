"""Tests for exact distinct counts with task memory independent of the feed size."""

from datetime import date

from pyspark.sql.functions import col, lit, lpad, when

from spendwatch.plans.quality import profile_columns
from tests.support import measure_peak_task_memory, rows_moved, collect_row_counts

DAY = date(2026, 6, 1)


def make_single_file_df(spark, num_rows, value_expr):
    df = spark.range(num_rows, numPartitions=1)
    return df.select(lit(DAY).alias("fecha_archivo"), value_expr.alias("value"))


def test_task_memory_stays_bounded_as_cardinality_grows(spark):
    def measure_peak_memory(num_rows):
        def assert_profile():
            feed_df = make_single_file_df(
                spark, num_rows, lpad(col("id").cast("string"), 12, "0")
            )
            assert collect_row_counts(profile_columns(feed_df, ["value"])) == {
                (DAY, "value", num_rows, 0, num_rows, 12): 1
            }

        return measure_peak_task_memory(spark, assert_profile)

    assert measure_peak_memory(2_400_000) < 1.5 * measure_peak_memory(300_000)


def test_frequent_value_and_nulls_are_aggregated_before_shuffle(spark):
    row_id = col("id")
    value_expr = when(row_id < 100, row_id.cast("string")).when(
        row_id % 2 == 0, "aprobada"
    )
    with rows_moved(spark) as metrics:
        profile = collect_row_counts(
            profile_columns(
                make_single_file_df(spark, 40_100, value_expr), ["value"], 1000
            )
        )
    assert profile == {(DAY, "value", 40_100, 20_000, 101, 8): 1}
    assert metrics["shuffled"] < 1000

"""Skew-tolerant counts and sums over a sliding time window, computed in linear time.

Spark recomputes a sliding ``rangeBetween`` frame for every row, which is quadratic for a high-volume
customer. A sliding total is the difference of two running totals, each of which takes linear time.
"""

from collections.abc import Sequence
from dataclasses import dataclass
from datetime import timedelta

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, stack, struct, when

from spendwatch.functions.money import to_money_total
from spendwatch.functions.times import ONE_MICROSECOND, to_epoch_micros
from spendwatch.operators.ordered import OrderedGroups
from spendwatch.operators.scans import sum_before
from spendwatch.operators.skew import Sample


@dataclass(frozen=True)
class TimeRange:
    """A per-group window frame from ``start`` to ``end`` inclusive, relative to each row's timestamp.

    Negative offsets refer to the past. ``row_id`` breaks ties between equal timestamps.
    """

    start: timedelta
    end: timedelta
    keys: Sequence[str] = ("id_cliente",)
    time: str = "fecha_hora"
    amount: str = "monto_usd"
    row_id: str = "id_transaccion"

    def totals(
        self, df: DataFrame, sample: Sample, wanted: Column | None = None
    ) -> DataFrame:
        """Return rows matching ``wanted`` (default: all) with ``range_count`` and ``range_amount``.

        Rows excluded by ``wanted`` still count towards the totals. Timestamps must not be null.
        """
        wanted = lit(True) if wanted is None else wanted
        is_hot = sample.hot_keys(self.keys)
        if is_hot is None:
            return self._by_frames(df).where(wanted)
        non_skewed_df = self._by_frames(df.where(~is_hot)).where(wanted)
        return non_skewed_df.unionByName(
            self._by_sweep(df.where(is_hot), sample.where(is_hot), wanted)
        )

    def _by_frames(self, df: DataFrame) -> DataFrame:
        window = Window.partitionBy(*self.keys).orderBy("_micros")
        through_end = window.rangeBetween(
            Window.unboundedPreceding, self.end // ONE_MICROSECOND
        )
        before_start = window.rangeBetween(
            Window.unboundedPreceding, self.start // ONE_MICROSECOND - 1
        )
        count, amount = F.count("*"), F.sum(self.amount)
        range_amount = to_money_total(amount.over(through_end)) - to_money_total(
            amount.over(before_start)
        )
        return df.withColumn("_micros", to_epoch_micros(col(self.time))).select(
            *df.columns,
            (count.over(through_end) - count.over(before_start)).alias("range_count"),
            to_money_total(range_amount).alias("range_amount"),
        )

    def _by_sweep(self, df: DataFrame, sample: Sample, wanted: Column) -> DataFrame:
        """Total hot keys with a sweep line: unlike range frames, running totals can be sliced."""
        event_groups = OrderedGroups(
            sample.transform(lambda sample_df: self._events(sample_df, lit(True))),
            self.keys,
            ["at", -col("step"), self.row_id],
        )
        totals_df = event_groups.annotate(
            self._events(df, wanted),
            {"range_count": sum_before("step"), "range_amount": sum_before("change")},
        )
        return totals_df.where(col("step") == 0).select(
            "row.*",
            "range_count",
            to_money_total(col("range_amount")).alias("range_amount"),
        )

    def _events(self, df: DataFrame, wanted: Column) -> DataFrame:
        """Expand each row into events: window entry (step 1), query (0, if ``wanted``) and exit (-1)."""
        micros = to_epoch_micros(col(self.time))
        amount = col(self.amount)
        row = struct(*df.columns)
        events = stack(
            lit(3),
            *(micros - self.end // ONE_MICROSECOND, lit(1), amount, lit(None)),
            *(micros, lit(0), lit(None), when(wanted, row)),
            *(micros - self.start // ONE_MICROSECOND, lit(-1), -amount, lit(None)),
        )
        return df.select(
            *self.keys, self.row_id, events.alias("at", "step", "change", "row")
        ).where((col("step") != 0) | col("row").isNotNull())

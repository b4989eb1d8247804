"""Detect spikes: approved amounts that are several times the customer's previous approved amount."""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, struct, when

from spendwatch.functions.money import Number, increase_factor, to_money
from spendwatch.functions.rules import APPROVED, SPIKE_MULTIPLE, is_approved, is_spike
from spendwatch.operators.cleaning import deduplicate_transactions
from spendwatch.operators.ordered import OrderedGroups
from spendwatch.operators.scans import Scan, last_before, previous
from spendwatch.operators.skew import Sample
from spendwatch.schema import CHARGE_FIELDS


@dataclass(frozen=True)
class TransactionSchema:
    """The column names and approved status value of a transaction table.

    A customer's rows are ordered by ``time``, ``row_id`` and then ``tiebreak``, nulls last. Each
    partition defined by the ``per`` columns, such as a delivery day, is processed independently.
    """

    row_id: str = "id_transaccion"
    customer: str = "id_cliente"
    time: str = "fecha_hora"
    amount: str = "monto_usd"
    status: str = "estado_transaccion"
    approved: str = APPROVED
    tiebreak: Sequence[str] = ()
    per: Sequence[str] = ()

    def is_approved(self) -> Column:
        return col(self.status) == self.approved

    def timelines(self, sample: Sample) -> OrderedGroups:
        sort_columns = [self.time, self.row_id, *self.tiebreak]
        return OrderedGroups(sample, [*self.per, self.customer], sort_columns)

    def report_order(self) -> list[Column]:
        sort_columns = (
            *self.per,
            self.customer,
            self.time,
            self.row_id,
            *self.tiebreak,
        )
        return [col(name).asc_nulls_last() for name in sort_columns]

    def report_columns(self) -> list[Column | str]:
        """Return the report columns. The input must have a ``monto_anterior`` column."""
        factor = increase_factor(col(self.amount), col("monto_anterior"))
        return [
            *self.per,
            self.row_id,
            self.customer,
            self.time,
            "monto_anterior",
            col(self.amount).alias("monto_actual"),
            factor.alias("factor_incremento"),
        ]


CARD_SCHEMA = TransactionSchema()


def find_spikes(
    facts_df: DataFrame,
    multiple: Number = SPIKE_MULTIPLE,
    *,
    ledger: TransactionSchema = CARD_SCHEMA,
    missing_is_spike: bool = False,
    extra_columns: Sequence[str] = (),
    sort: bool = True,
) -> DataFrame:
    """Return the spikes in a stored table, sorted by customer, time and id by default.

    Non-approved rows are filtered out first, so they are never a baseline. A row with a null
    amount is not a spike, but is still the next row's baseline. With ``missing_is_spike``, null
    ranks above every number, like NaN in PostgreSQL, and the row is reported unless it is the
    customer's first. ``extra_columns`` are passed through to the output.
    """
    amount = to_money(col(ledger.amount))
    approved_df = facts_df.where(ledger.is_approved()).withColumn(ledger.amount, amount)
    timelines = ledger.timelines(Sample.of(approved_df))
    lagged_df = timelines.annotate(
        approved_df, {"_before": previous(struct(ledger.amount))}
    )
    spike_condition = is_spike(multiple, ledger.amount)
    if missing_is_spike:
        spike_condition |= col("_before").isNotNull() & col(ledger.amount).isNull()
    spikes_df = lagged_df.withColumn(
        "monto_anterior", col("_before")[ledger.amount]
    ).where(spike_condition)
    if sort:
        # A sort reads its input twice. Shuffle the few spikes first to avoid recomputing the windows.
        repartitioned_df = spikes_df.repartition(
            ledger.customer, ledger.row_id, *ledger.tiebreak
        )
        spikes_df = repartitioned_df.orderBy(*ledger.report_order())
    return spikes_df.select(*ledger.report_columns(), *extra_columns)


def get_approved_history(
    feed_df: DataFrame, *columns: str, sample: Sample | None = None, **scans: Scan
) -> DataFrame:
    """Return the feed's deduplicated, approved transactions with ``monto_anterior``.

    The output includes the id, customer, time and amount, any additional ``columns``, and one
    column per entry in ``scans``, computed over the customer's approved transactions.
    """
    approved_df = deduplicate_transactions(
        feed_df, *CHARGE_FIELDS, *columns, where=is_approved()
    )
    timelines = CARD_SCHEMA.timelines(
        (sample or Sample.of(feed_df)).where(is_approved())
    )
    return timelines.annotate(
        approved_df, {"monto_anterior": previous("monto_usd"), **scans}
    )


def with_previous_approved(df: DataFrame, sample: Sample) -> DataFrame:
    """Add the previous approved amount as ``monto_anterior``, which is null on non-approved rows."""
    approved_amount = when(is_approved(), struct("monto_usd"))
    return (
        CARD_SCHEMA.timelines(sample)
        .annotate(df, {"_approval": last_before(approved_amount)})
        .withColumn("monto_anterior", when(is_approved(), col("_approval.monto_usd")))
        .drop("_approval")
    )

"""Business rules as column expressions. Labels match exactly, without trimming or case folding."""

from datetime import date

from pyspark.sql import Column
from pyspark.sql.functions import coalesce, col, lit, when

from spendwatch.functions.money import Number, decimal_literal, total

# Status labels, merchant-type labels and default thresholds for the bank's rules.
APPROVED = "aprobada"
REJECTED = "rechazada"
PENDING = "pendiente"
DOMESTIC = "nacional"
INTERNATIONAL = "internacional"
UNUSUAL_LIMIT = 1500
SPIKE_MULTIPLE = 5
# The date a terminal's clock restarts from after a reset.
CLOCK_RESET_DAY = date(2000, 1, 1)


def null_as_false(condition: Column) -> Column:
    """Coalesce a null condition to false so it can be safely stored or negated."""
    return coalesce(condition, lit(False))


def is_approved() -> Column:
    return col("estado_transaccion") == APPROVED


def is_rejected() -> Column:
    return col("estado_transaccion") == REJECTED


def is_pending() -> Column:
    return col("estado_transaccion") == PENDING


def is_international() -> Column:
    return col("tipo_comercio") == INTERNATIONAL


def is_purchase() -> Column:
    """Match approved transactions with a positive amount, excluding refunds and card checks."""
    return is_approved() & (col("monto_usd") > 0)


def has_customer_and_time() -> Column:
    """Match rows with a customer id and a timestamp, both required for per-customer ordering."""
    return col("id_cliente").isNotNull() & col("fecha_hora").isNotNull()


def has_reset_clock() -> Column:
    """Match rows dated on the clock reset day, whose timestamps are unreliable."""
    return col("fecha_hora").cast("date") == CLOCK_RESET_DAY


def is_rejected_without_amount() -> Column:
    """Match rejected transactions with a null amount. Never returns null."""
    return null_as_false(col("monto_usd").isNull() & is_rejected())


def imputed_amount() -> Column:
    """Return the amount, imputing zero for rejections with a null amount since no money moved."""
    return when(is_rejected_without_amount(), lit(0)).otherwise(col("monto_usd"))


def is_unusual(limit: Number = UNUSUAL_LIMIT) -> Column:
    """Match international amounts strictly above ``limit``, in any status. Never returns null."""
    return null_as_false(
        (col("monto_usd") > decimal_literal(limit)) & is_international()
    )


def is_spike(
    multiple: Number = SPIKE_MULTIPLE,
    amount: str = "monto_usd",
    previous: str = "monto_anterior",
) -> Column:
    """Match amounts of at least ``multiple`` times the previous amount. Never returns null.

    Compares against the product instead of the ratio, so it also applies after a zero or a refund.
    """
    return null_as_false(col(amount) >= decimal_literal(multiple) * col(previous))


def approved_total() -> Column:
    """Sum the amounts of approved transactions."""
    return total(when(is_approved(), col("monto_usd")))

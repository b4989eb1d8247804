"""Data quality rules for raw records: deduplication, amount imputation and outlier flagging.

Deduplication uses an aggregate rather than a window: duplicates are combined before the shuffle,
so an id that was resent a billion times costs one row per map task. Select the columns that you
need first, because Spark does not prune the fields of the retained row.
"""

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import isnotnull, max_by, min_by, struct, when

from spendwatch.functions.money import Number
from spendwatch.functions.rules import UNUSUAL_LIMIT, imputed_amount, is_unusual


def keep_first(
    rows: DataFrame,
    keys: Sequence[str] = ("id_transaccion",),
    order: Column | str = "secuencia",
) -> DataFrame:
    """Return the first row per key by a non-null ``order``. Null keys are treated as equal."""
    return _deduplicate_by_key(rows, keys, order, min_by)


def keep_last(
    rows: DataFrame,
    keys: Sequence[str] = ("id_transaccion",),
    order: Column | str = "secuencia",
) -> DataFrame:
    """Return the last row per key by a non-null ``order``. Null keys are treated as equal."""
    return _deduplicate_by_key(rows, keys, order, max_by)


def deduplicate_transactions(
    feed: DataFrame, *columns: str, where: Column | None = None
) -> DataFrame:
    """Return ``columns`` from each transaction's first row, if that row satisfies ``where``.

    Do not filter the feed beforehand, or a later duplicate could replace the first row. Rows that
    fail the predicate still take part in deduplication, but are shuffled without their payload.
    """
    payload = struct(*(name for name in columns if name != "id_transaccion"))
    first_row = min_by(payload if where is None else when(where, payload), "secuencia")
    deduplicated = (
        feed.groupBy("id_transaccion")
        .agg(first_row.alias("row"))
        .where(isnotnull("row"))
    )
    return deduplicated.select("id_transaccion", "row.*").select(*columns)


def apply_amount_rules(rows: DataFrame, limit: Number = UNUSUAL_LIMIT) -> DataFrame:
    """Impute zero for missing amounts on rejected rows and add the ``es_monto_inusual`` flag."""
    return rows.withColumn("monto_usd", imputed_amount()).withColumn(
        "es_monto_inusual", is_unusual(limit)
    )


def clean(
    records: DataFrame, limit: Number = UNUSUAL_LIMIT, group_cols: Sequence[str] = ()
) -> DataFrame:
    """Deduplicate transactions within each ``group_cols`` group, then apply the amount rules."""
    return apply_amount_rules(
        keep_first(records, [*group_cols, "id_transaccion"]), limit
    )


def get_latest_verdicts(reviews: DataFrame) -> DataFrame:
    """Return the latest non-null ``es_fraude`` label for each reviewed transaction."""
    labelled = reviews.dropna(subset=["id_transaccion", "es_fraude"])
    latest_verdict = max_by("es_fraude", "id_revision")
    return labelled.groupBy("id_transaccion").agg(latest_verdict.alias("es_fraude"))


def _deduplicate_by_key(
    rows: DataFrame, keys: Sequence[str], order: Column | str, agg_func: Callable
) -> DataFrame:
    payload = struct(*(name for name in rows.columns if name not in keys))
    deduplicated = rows.groupBy(*keys).agg(agg_func(payload, order).alias("_row"))
    return deduplicated.select(*keys, "_row.*").select(*rows.columns)

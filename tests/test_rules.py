"""Edge case tests for the four business rules and the star schema."""

from decimal import Decimal

import pytest
from pyspark.sql.functions import lit

from spendwatch.functions.money import increase_factor
from spendwatch.operators.spikes import find_spikes
from spendwatch.plans.modelling import build_star_from_feed
from spendwatch.plans.spikes import spike_report
from spendwatch.schema import RECORD_FIELDS
from spendwatch.sources.tables import read_feed
from tests.support import (
    make_charge,
    make_feed_df,
    collect_as_dict,
    collect_sorted_values,
)

EDGE_CASE_LINES = """\
E-01,K-1,2026-01-01 08:00:00,0.07,nacional,aprobada
E-02,K-1,2026-01-01 09:00:00,0.35,nacional,aprobada
E-03,K-2,2026-01-01 08:00:00,8.00,internacional,aprobada
E-04,K-2,2026-01-01 08:30:00,,nacional,rechazada
E-05,K-2,2026-01-01 09:00:00,41.00,nacional,aprobada
E-06,K-3,2026-01-01 08:00:00,0.00,nacional,aprobada
E-07,K-3,2026-01-01 09:00:00,0.00,nacional,aprobada
E-08,K-4,2026-01-01 08:00:00,10.00,nacional,aprobada
E-09,K-4,2026-01-01 09:00:00,N/A,internacional,aprobada
E-10,K-4,2026-01-01 10:00:00,900.00,nacional,aprobada
E-11,K-5,2026-01-01 08:00:00,1500.00,internacional,aprobada
E-12,K-5,2026-01-01 09:00:00,1500.01,internacional,rechazada
E-12,K-9,2026-01-01 07:00:00,1.00,online,aprobada
E-13,K-6,2026-01-01 08:00:00,-10.00,,aprobada
E-14,K-6,2026-01-01 09:00:00,1.00,nacional,aprobada
E-16,K-7,2026-01-01 08:00:00,60.00,nacional,aprobada
E-15,K-7,2026-01-01 08:00:00,10.00,nacional,aprobada
E-17,K-8,2026-01-01 08:00:00,,nacional,Rechazada""".splitlines()


def test_spike_threshold_is_exact_for_fractional_multiple(spark):
    feed_df = make_feed_df(
        spark,
        make_charge("a", 0, "0.10"),
        make_charge("b", 1, "0.11"),
        make_charge("c", 2, "0.12"),
    )
    assert collect_sorted_values(
        find_spikes(feed_df, multiple=1.1), "id_transaccion"
    ) == ["b"]


def test_surrogate_keys_are_consecutive_for_high_cardinality_merchant_types(
    spark, store, as_if_huge
):
    feed_df = make_feed_df(
        spark, *(make_charge(f"T{n}", kind=f"type {-n}") for n in range(1, 201))
    )
    surrogate_keys = collect_as_dict(
        build_star_from_feed(feed_df, store).merchants, "tipo_comercio", "id_comercio"
    )
    assert surrogate_keys == {f"type {-n}": n for n in range(1, 201)}


@pytest.mark.parametrize(
    ("amount", "previous", "factor"),
    [
        ("100", "15", "6.67"),
        ("-41", "8", "-5.13"),
        ("9999999999999999.99", "0.01", "999999999999999999.00"),
        ("49999999999999.99", "9999999999999998.01", "0.00"),
    ],
)
def test_increase_factor_rounds_half_away_from_zero(spark, amount, previous, factor):
    operands = (lit(value).cast("decimal(18,2)") for value in (amount, previous))
    assert spark.range(1).select(increase_factor(*operands)).first()[0] == Decimal(
        factor
    )

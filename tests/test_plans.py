"""Tests for physical plan structure, which determines whether a job scales to a large cluster."""

import re

import pytest

from spendwatch.plans import (
    cleaning,
    integrity,
    patterns,
    quality,
    reports,
    spikes,
    triage,
)

SINGLE_PLAN_JOBS = [
    spikes.spike_report,
    spikes.daily_scope_spike_gaps,
    integrity.fk_violations,
    quality.load_reconciliation,
    quality.late_arrival_profile,
    reports.customer_profile,
    reports.star_spend_rollup,
    reports.top_spike_customers,
    patterns.velocity_alerts,
    patterns.escalation_chains,
    triage.spike_exposure,
    triage.review_sample,
]


@pytest.fixture
def plan_of(capsys):
    def explain(df, mode="simple"):
        df.explain(mode)
        return capsys.readouterr().out.partition("== Initial Plan ==")[0]

    return explain


def test_spike_report_uses_predicate_pushdown_and_column_pruning(
    spark, small_dir, plan_of
):
    report_df = spikes.spike_report(spark, small_dir)
    formatted_plan = plan_of(report_df, "formatted")
    assert "EqualTo(estado_transaccion,aprobada)" in formatted_plan
    assert "id_comercio" not in formatted_plan
    operators = re.findall("Exchange|Window", plan_of(report_df))
    assert operators[operators.index("Window") :] == ["Window", "Exchange"]


def test_deduplication_partially_aggregates_before_single_shuffle(
    spark, small_dir, plan_of
):
    plan = plan_of(cleaning.dedup_keep_first(spark, small_dir))
    assert re.findall("Exchange|partial_min_by", plan) == ["Exchange", "partial_min_by"]

"""Registry of jobs that run on a data directory's standard tables, keyed by name."""

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from spendwatch.models import amounts, anomalies, classifier, forecast, segments
from spendwatch.plans import (
    cleaning,
    daily,
    deliveries,
    dimensions,
    files,
    history,
    incremental,
    integrity,
    limits,
    modelling,
    patterns,
    quality,
    reports,
    sketches,
    spikes,
    triage,
    verdicts,
    warehouse,
)
from spendwatch.streaming import (
    alerts,
    ingest,
    lateness,
    reviews,
    sessions,
    star,
    totals,
)

_ENTRY_POINTS = (
    daily.daily_star_load,
    daily.daily_fraud_run,
    deliveries.publish_star,
    warehouse.database_star_load,
    warehouse.database_fraud_run,
    files.csv_scan,
    files.csv_quarantine,
    cleaning.dedup_keep_first,
    cleaning.impute_rejected,
    cleaning.flag_unusual,
    cleaning.conform_types,
    modelling.build_star,
    modelling.customer_dim,
    modelling.merchant_dim,
    modelling.merchant_key_drift,
    spikes.spike_report,
    spikes.spike_report_missing_as_spike,
    spikes.previous_amount,
    spikes.other_ledger_spikes,
    spikes.daily_scope_spike_gaps,
    incremental.spike_report_incremental,
    integrity.pk_violations,
    integrity.fk_violations,
    integrity.stored_fact_repair,
    dimensions.customer_dim_merge,
    dimensions.merchant_dim_extend,
    history.fact_incremental_append,
    history.fact_status_upsert,
    history.restated_days,
    history.late_day_backfill,
    history.unusual_flag_backfill,
    history.status_history,
    quality.load_reconciliation,
    quality.duplicate_conflicts,
    quality.feed_column_profile,
    quality.unexpected_labels,
    quality.customer_id_variants,
    quality.late_arrival_profile,
    quality.amount_drift,
    quality.pending_aging,
    reports.star_spend_rollup,
    reports.customer_profile,
    reports.top_spike_customers,
    patterns.rejected_spike_attempts,
    patterns.trailing_mean_spikes,
    patterns.velocity_alerts,
    patterns.rejections_before_approval,
    patterns.double_charges,
    patterns.threshold_splitting,
    patterns.escalation_chains,
    patterns.masked_spikes,
    patterns.unmatched_refunds,
    patterns.dormant_card_wakeups,
    triage.alert_queue,
    triage.alert_cooldown,
    triage.spike_exposure,
    triage.linked_customer_groups,
    triage.review_sample,
    triage.rule_backtest,
    verdicts.verdict_reversals,
    verdicts.fraud_loss_report,
    limits.amount_percentiles,
    limits.robust_amount_outliers,
    limits.clipped_amount_limits,
    sketches.approx_active_customers,
    sketches.approx_factor_quantiles,
    sketches.heavy_customers,
    sketches.seen_id_screen,
    ingest.daily_file_ingest,
    star.stream_star_load,
    alerts.stream_spike_alerts,
    totals.stream_hourly_totals,
    totals.stream_rejection_bursts,
    totals.stream_customer_exposure,
    sessions.stream_customer_sessions,
    lateness.stream_late_rows,
    reviews.stream_alert_reviews,
    classifier.fraud_classifier,
    segments.customer_segments,
    amounts.expected_amount_model,
    forecast.hourly_volume_forecast,
    anomalies.unsupervised_anomaly_scores,
)

JOBS: dict[str, Callable[[SparkSession, str], DataFrame]] = {
    job.__name__: job for job in _ENTRY_POINTS
}

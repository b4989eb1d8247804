"""Tests for the ML jobs: accuracy on held-out data and absence of data leakage."""

from collections import Counter
from datetime import date, datetime, timedelta

import numpy as np
import pandas as pd
import pyarrow.parquet as pq
import pytest
from pyspark.sql.functions import col, desc

from spendwatch.models import amounts, anomalies, classifier, forecast, segments
from spendwatch.schema import REVIEWS_SCHEMA
from spendwatch.sources.tables import read_feed
from tests.support import (
    REVIEWS_ARROW_SCHEMA,
    make_charge,
    make_feed_df,
    group_rows,
    read_deduplicated_rows,
    collect_as_dict,
    collect_row_counts,
    table,
)

JULY = date(2026, 7, 1)


def read_fraud_labels(data_dir):
    reviews = (
        pq.read_table(f"{data_dir}/revisiones.parquet")
        .sort_by("id_revision")
        .to_pylist()
    )
    labeled_reviews = (
        row for row in reviews if None not in (row["id_transaccion"], row["es_fraude"])
    )
    return {row["id_transaccion"]: row["es_fraude"] for row in labeled_reviews}


def area_under_roc(scores, labels):
    labeled_ids = [txn_id for txn_id in scores if txn_id in labels]
    ranks = pd.Series([scores[txn_id] for txn_id in labeled_ids]).rank().to_numpy()
    is_fraud = np.array([labels[txn_id] for txn_id in labeled_ids])
    return (ranks[is_fraud].mean() - (is_fraud.sum() + 1) / 2) / (~is_fraud).sum()


def read_purchases(data_dir):
    approved = (
        row
        for row in read_deduplicated_rows(data_dir)
        if row["estado_transaccion"] == "aprobada"
    )
    return [row for row in approved if (row["monto_usd"] or 0) > 0]


def test_classifier_meets_auc_threshold_on_held_out_data(spark, medium_dir):
    scores = collect_as_dict(
        classifier.fraud_classifier(spark, medium_dir), "id_transaccion", "fraud_score"
    )
    assert area_under_roc(scores, read_fraud_labels(medium_dir)) >= 0.85


def test_features_do_not_change_when_later_files_arrive(spark, small_dir):
    feed_df = read_feed(spark, small_dir)
    before_july = col("fecha_archivo") < JULY
    recomputed_df = classifier.build_transaction_features(feed_df).where(before_july)
    assert collect_row_counts(recomputed_df) == collect_row_counts(
        classifier.build_transaction_features(feed_df.where(before_july))
    )


def test_classifier_ignores_labels_from_training_cutoff_onward(spark, tmp_path):
    features_df = classifier.build_transaction_features(
        make_feed_df(spark, make_charge("a"), make_charge("b", 1, 900))
    )
    reviews_table = table([(1, "b", datetime(2026, 7, 1), True)], REVIEWS_ARROW_SCHEMA)
    reviews_df = spark.createDataFrame(reviews_table, REVIEWS_SCHEMA)
    classifier.train_fraud_model(features_df, reviews_df, JULY, str(tmp_path / "model"))
    scores_df = classifier.score_fraud(features_df, str(tmp_path / "model"))
    assert collect_as_dict(scores_df, "id_transaccion", "fraud_score") == {
        "a": 0.5,
        "b": 0.5,
    }


def test_segments_are_compact_and_customer_features_are_correct(spark, medium_dir):
    segments_df = segments.customer_segments(spark, medium_dir)
    segments_pdf = segments_df.toArrow().to_pandas().set_index("id_cliente")
    purchases = group_rows(read_purchases(medium_dir), "id_cliente")
    assert set(segments_pdf.index) == set(purchases) - {None}
    for customer_id, count, typical_amount, share, _ in segments_pdf.itertuples():
        log_amounts = np.log(
            [float(row["monto_usd"]) for row in purchases[customer_id]]
        )
        expected_share = np.mean(
            [row["tipo_comercio"] == "internacional" for row in purchases[customer_id]]
        )
        assert (count, typical_amount, share) == pytest.approx(
            (len(log_amounts), np.exp(log_amounts.mean()), expected_share)
        )

    features = np.log(segments_pdf[["transactions", "typical_amount"]]).join(
        segments_pdf.international_share
    )
    features = (features - features.mean()) / features.std()
    centroids = features.groupby(segments_pdf.segment).mean()
    squared_distances = (
        (features.to_numpy()[:, None] - centroids.to_numpy()) ** 2
    ).sum(axis=2)
    assert list(centroids.index) == [0, 1, 2, 3, 4]
    assert (squared_distances.argmin(axis=1) == segments_pdf.segment).mean() >= 0.95
    inertia = squared_distances[
        np.arange(len(segments_pdf)), segments_pdf.segment
    ].sum()
    assert inertia <= 0.45 * (features.to_numpy() ** 2).sum()


@pytest.mark.parametrize("customers", ["", "A", "AB"])
def test_segmentation_handles_fewer_customers_than_clusters(spark, customers):
    feed_df = make_feed_df(
        spark,
        *(make_charge(customer_id, customer=customer_id) for customer_id in customers),
    )
    actual = collect_as_dict(
        segments.segment_customers(feed_df), "id_cliente", "segment"
    )
    assert actual == dict.fromkeys(customers, 0)


def test_expected_amount_model_outperforms_mean_baseline(spark, medium_dir):
    predictions = collect_as_dict(
        amounts.expected_amount_model(spark, medium_dir), "secuencia", "expected_amount"
    )
    purchases_pdf = pd.DataFrame(read_purchases(medium_dir))
    log_amounts = np.log(purchases_pdf.monto_usd.astype(float))
    is_held_out = purchases_pdf.fecha_archivo >= JULY
    log_predictions = np.log(purchases_pdf.secuencia[is_held_out].map(predictions))
    mae = (log_amounts[is_held_out] - log_predictions).abs().mean(skipna=False)
    assert (
        mae
        <= 0.65
        * (log_amounts[is_held_out] - log_amounts[~is_held_out].mean()).abs().mean()
    )


def test_forecast_outperforms_constant_rate_baseline(spark, medium_dir):
    start = datetime(2026, 7, 6)
    timestamped_rows = (
        row for row in read_deduplicated_rows(medium_dir) if row["fecha_hora"]
    )
    events = [(row["fecha_hora"], row["fecha_archivo"]) for row in timestamped_rows]
    hourly_counts = Counter(
        ts.replace(minute=0, second=0, microsecond=0) for ts, _ in events
    )
    training_count = sum(
        datetime(2026, 6, 1) <= ts < start and file_date < start.date()
        for ts, file_date in events
    )
    baseline_rate = training_count / 840
    forecast_rows = sorted(
        collect_row_counts(forecast.hourly_volume_forecast(spark, medium_dir))
    )
    hours = [start + timedelta(hours=offset) for offset in range(168)]
    assert [row[:2] for row in forecast_rows] == [
        (hour, hourly_counts[hour]) for hour in hours
    ]
    total_error = sum(abs(actual - predicted) for _, actual, predicted in forecast_rows)
    assert total_error <= 0.35 * sum(
        abs(actual - baseline_rate) for _, actual, _ in forecast_rows
    )


def test_forecast_trains_only_on_earlier_files(spark):
    minutes_per_week = 7 * 1440
    feed_df = make_feed_df(
        spark,
        make_charge("known", 60),
        make_charge("known", 61),
        make_charge("timeless", None),
        make_charge("too old", -1),
        make_charge("filed late", 120, day=8),
        make_charge("new", minutes_per_week, day=8),
    )
    forecast_rows = sorted(
        collect_row_counts(
            forecast.forecast_week(feed_df, date(2026, 6, 8), training_weeks=1)
        )
    )
    assert [row[1:] for row in forecast_rows] == [(1, 0), (0, 1)] + [(0, 0)] * 166


def test_unsupervised_anomaly_scores_meet_auc_threshold(spark, medium_dir):
    scores_df = anomalies.unsupervised_anomaly_scores(spark, medium_dir)
    assert (
        area_under_roc(
            collect_as_dict(scores_df, "id_transaccion", "anomaly_score"),
            read_fraud_labels(medium_dir),
        )
        >= 0.8
    )


def test_main_reason_identifies_each_anomaly_type(spark):
    def minutes_at_noon(day):
        return 1440 * day + 720

    normal_charges = [make_charge(f"T{day}", minutes_at_noon(day)) for day in range(40)]
    anomalous_charges = [
        make_charge("amount", minutes_at_noon(40), 900),
        make_charge("type", minutes_at_noon(41), kind="internacional"),
        make_charge("pace", minutes_at_noon(20) + 1),
        make_charge("hour", minutes_at_noon(42) + 500),
    ]
    scores_df = anomalies.score_anomalies(
        make_feed_df(spark, *normal_charges, *anomalous_charges)
    )
    top_anomalies_df = scores_df.orderBy(desc("anomaly_score")).limit(4)
    assert collect_as_dict(top_anomalies_df, "id_transaccion", "main_reason") == {
        row[1]: row[1] for row in anomalous_charges
    }

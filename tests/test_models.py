"""Tests for the models: held-out accuracy, test set leakage and scoring with a saved model."""

import math
from statistics import fmean

import numpy as np
import pytest

from tests.support import decision_model
from tests.support.rows import (
    assert_rows_equal,
    index_by,
    create_df,
    pick,
    collect_rows,
)
from tidegate.jobs.models import run_fraud_model, run_segmentation, run_verdict_model
from tidegate.models import accounts, anomalies, classifier
from tidegate.operators.frames import with_columns
from tidegate.plans import DEFAULT_AS_OF, models
from tidegate.schemas import FEATURES
from tidegate.sinks.tables import SnapshotTable
from tidegate.sources.tables import Tables


def pairwise_auc(rows):
    test_rows = [row for row in rows if row["split_name"] == "TEST"]
    positives, negatives = (
        [r["score"] for r in test_rows if r["label"] is label]
        for label in (True, False)
    )
    return (np.sign(np.subtract.outer(positives, negatives)).mean() + 1) / 2


def test_verdict_model(spark, natural, tmp_path):
    locations = natural.path, tmp_path / "scores", tmp_path / "model"
    rows = collect_rows(run_verdict_model(spark, *locations))
    assert len(rows) == len(natural.table("stored_features"))
    verdicts = decision_model.verdicts(natural.rows("service_replies"))
    for row in rows:
        verdict = verdicts.get(decision_model.case_key(row), decision_model.FALLBACK)
        is_blocked = {"PASS": False, "HOLD": True, "REJECT": True}.get(
            verdict["final_decision"]
        )
        assert row["label"] is (None if verdict["is_fallback"] else is_blocked)
        split = "TEST" if row["user_code"].endswith(("0", "5")) else "TRAIN"
        assert row["split_name"] == ("UNLABELLED" if row["label"] is None else split)
        assert 0 <= row["score"] <= 1
    assert pairwise_auc(rows) >= 0.85
    metrics = SnapshotTable(
        spark, tmp_path / "model" / "metrics", classifier.METRICS_SCHEMA
    ).read()
    assert metrics.first().test_auc == pytest.approx(pairwise_auc(rows))
    assert_rows_equal(run_verdict_model(spark, *locations, train=False), rows)


def test_fraud_model_meets_auc_threshold_without_label_leakage(
    spark, natural, tmp_path
):
    scored = run_fraud_model(
        spark, natural.path, tmp_path / "out", tmp_path / "a", DEFAULT_AS_OF
    )
    scores = index_by("user_code", scored)
    labelled = [
        dict(scores[account["user_code"]], label=account["confirmed_fraud"])
        for account in natural.rows("accounts")
    ]
    assert pairwise_auc(labelled) >= 0.75

    examples = accounts.build_fraud_dataset(Tables(spark, natural.path), DEFAULT_AS_OF)
    flipped = with_columns(examples, label="IF(user_code % 5 = 0, NOT label, label)")
    rerun = classifier.train_and_score(flipped, accounts.FRAUD_FEATURES, tmp_path / "b")
    assert_rows_equal(rerun.scored.select(scored.columns), scores.values())


def test_single_class_labels_fall_back_to_base_rate(spark, tmp_path):
    rows = [
        (1.0, False, "TRAIN"),
        (float("nan"), False, "TRAIN"),
        (None, None, "UNLABELLED"),
    ]
    examples = create_df(spark, "x double, label boolean, split_name string", rows)
    run = classifier.train_and_score(examples, ["x"], tmp_path)
    assert [row.score for row in run.scored.collect()] == pytest.approx([0.25] * 3)
    assert run.test_auc is None


def test_segmentation_builds_compact_clusters_and_writes_centroids(
    spark, natural, tmp_path
):
    rows = collect_rows(run_segmentation(spark, natural.path, tmp_path))
    count_sources = {
        name: ("id", name.removeprefix("n_")) for name in accounts.ACTIVITY_COUNTS
    }
    count_sources |= {
        "n_addresses": ("address", "withdrawals"),
        "n_devices": ("device_id", "logins"),
    }
    count_subqueries = ", ".join(
        f"(SELECT count(DISTINCT {column}) FROM {table} WHERE user_code = a.user_code) AS {name}"
        for name, (column, table) in count_sources.items()
    )
    expected = natural.query(f"SELECT user_code, {count_subqueries} FROM accounts a")
    assert_rows_equal([pick(row, *expected[0]) for row in rows], expected)

    points = np.log1p([[row[name] for name in count_sources] for row in rows])
    points = (points - points.mean(axis=0)) / points.std(axis=0)
    segments = np.array([row["segment"] for row in rows])
    centroids = np.array(
        [points[segments == segment].mean(axis=0) for segment in range(6)]
    )
    distances = ((points[:, None] - centroids) ** 2).sum(axis=2)
    assert (distances.argmin(axis=1) == segments).mean() >= 0.95
    assert ((points - centroids[segments]) ** 2).sum() <= 0.3 * (points**2).sum()
    means = SnapshotTable(
        spark, tmp_path / "segment_means", accounts.SEGMENT_MEANS_SCHEMA
    ).read()
    assert np.allclose([row.centre for row in sorted(means.collect())], centroids)


def test_anomaly_scores_equal_squared_mahalanobis_distance(spark, data):
    rows = data.rows("stored_features")
    raw = np.array(
        [[row[name] or 0 for name in anomalies.ANOMALY_FEATURES] for row in rows]
    )
    raw[~np.isfinite(raw)] = 0
    points = np.sign(raw) * np.log1p(np.abs(raw))
    points -= points.mean(axis=0)
    inverse_cov = np.linalg.inv(np.cov(points.T, bias=True) + 1e-6 * np.eye(8))
    expected = [
        dict(
            pick(row, "user_code", "txn_id"),
            anomaly_score=score,
            is_outlier=score > 26.12,
        )
        for row, score in zip(
            rows, ((points @ inverse_cov) * points).sum(axis=1).tolist()
        )
    ]
    assert_rows_equal(models.withdrawal_anomaly_scores(spark, data.path), expected)


def test_outlier_is_flagged_among_null_and_non_finite_values(spark):
    ratios = [None, 0.0, math.nan, math.inf, -math.inf] * 20 + [-50.0]
    rows = [
        dict(txn_id=str(n), withdrawal_ratio=ratio) for n, ratio in enumerate(ratios)
    ]
    scored = index_by(
        "txn_id", anomalies.compute_anomaly_scores(create_df(spark, FEATURES, rows))
    )
    assert scored.pop("100")["is_outlier"]
    assert (
        len({(row["anomaly_score"], row["is_outlier"]) for row in scored.values()}) == 1
    )
    assert scored["0"]["anomaly_score"] == pytest.approx(0.01, rel=1e-4)


def test_suggested_rules_are_executable_and_beat_base_rate_on_held_out_users(
    spark, natural
):
    active_rules = decision_model.sort_rules(natural.rows("risk_rules"))
    labels = {
        str(row["user_code"]): row["confirmed_fraud"]
        for row in natural.rows("accounts")
    }
    unblocked = [
        (row, labels[row["user_code"]])
        for row in natural.rows("stored_features")
        if labels.get(row["user_code"]) is not None
        and (decision_model.first_match(active_rules, row) or {}).get("action")
        not in ("HOLD", "REJECT")
    ]
    suggestions = collect_rows(models.rule_suggestions(spark, natural.path))
    for rule in suggestions:
        condition = rule["logic_expression"]
        flagged_labels = [
            label
            for row, label in unblocked
            if decision_model.evaluate_condition(condition, row)
        ]
        assert (rule["n_flagged"], rule["n_fraud"]) == (
            len(flagged_labels),
            sum(flagged_labels),
        )
    test_metrics = [
        (r["test_precision"], r["n_test_flagged"])
        for r in suggestions
        if r["n_test_flagged"]
    ]
    assert fmean(*zip(*test_metrics)) > 2 * fmean(label for _, label in unblocked)

"""Test the predictive models for quality on held-out weeks and for data leakage from those weeks."""

from datetime import datetime

import numpy as np
import pandas as pd
import pyarrow.parquet as pq
import pytest

from learnflow.models import correctness, dropout, next_page, recommendations
from learnflow.models.training import QUALITY
from learnflow.schemas import LEARNER_POINT_KEY, POINT_KEY, POSITION_KEY
from learnflow.storage.store import Store
from tests.building import (
    write_input_tables,
    make_exercise_line,
    make_page_line,
    records,
)
from tests.comparing import (
    area_under_curve,
    as_pandas,
    collect_sorted_rows,
    run_named_query,
)

CUTOFF_TIME = datetime(2024, 3, 26)


def read_quality_metrics(spark, model_dir):
    return dict(Store(spark, str(model_dir)).read(QUALITY).collect())


def log_loss(probabilities, labels):
    return -np.log(np.where(labels, probabilities, 1 - probabilities)).mean()


def read_records_before(cutoff, data_dir, table):
    rows = pq.read_table(f"{data_dir}/{table}.parquet").to_pylist()
    return [tuple(row.values()) for row in rows if str(row["arrived_at"]) < cutoff]


def test_correctness_model_beats_base_rate_baseline(spark, samples, tmp_path):
    data_dir = str(samples / "sf0.01")
    attempts = run_named_query("attempts", data_dir)
    is_holdout = attempts.arrived_at >= correctness.DEFAULT_CUTOFF

    scored = as_pandas(
        correctness.answer_correctness_model(spark, data_dir, str(tmp_path))
    )

    metrics = {
        "auc": area_under_curve(scored.p_correct, scored.is_correct),
        "log_loss": log_loss(scored.p_correct, scored.is_correct),
        "baseline_log_loss": log_loss(
            attempts.is_correct[~is_holdout].mean(), scored.is_correct
        ),
    }
    assert len(scored.merge(attempts[is_holdout])) == len(scored) == is_holdout.sum()
    assert metrics["auc"] >= 0.62
    assert metrics["log_loss"] <= 0.98 * metrics["baseline_log_loss"]
    reported_metrics = read_quality_metrics(spark, tmp_path / "answer_correctness")
    assert reported_metrics == pytest.approx(metrics, abs=1e-4)


def test_correctness_model_avoids_label_leakage_and_handles_cold_start(
    spark, odd_dir, tmp_path
):
    train_records = read_records_before(correctness.DEFAULT_CUTOFF, odd_dir, "qz_log")
    holdout_lines = [
        make_exercise_line(user, istrue=istrue) for user in (7, 999) for istrue in "01"
    ]
    holdout_lines += [make_exercise_line(999, 999, 999, "new")]
    data_dir = write_input_tables(
        tmp_path, qz_log=train_records + records(holdout_lines, start=CUTOFF_TIME)
    )

    probabilities = [
        row[-1]
        for row in collect_sorted_rows(
            correctness.answer_correctness_model(spark, data_dir)
        )
    ]

    assert probabilities[0] == probabilities[1] != probabilities[2] == probabilities[3]
    assert all(0 < probability < 1 for probability in probabilities)


def test_next_page_model_beats_most_frequent_baseline(spark, samples, tmp_path):
    data_dir = str(samples / "sf0.01")
    jumps = run_named_query("jumps", data_dir)
    is_holdout = jumps.arrived_at >= next_page.DEFAULT_CUTOFF

    scored = as_pandas(next_page.next_page_model(spark, data_dir, str(tmp_path)))

    most_frequent_page = jumps.next_page_id[~is_holdout].mode()[0]
    metrics = {
        "accuracy": (scored.next_page_id == scored.predicted_page_id).mean(),
        "baseline_accuracy": (scored.next_page_id == most_frequent_page).mean(),
    }
    assert (
        len(scored.merge(jumps[is_holdout], on=POSITION_KEY))
        == len(scored)
        == is_holdout.sum()
    )
    assert metrics["accuracy"] >= metrics["baseline_accuracy"] + 0.08
    assert scored.confidence.between(0, 1, inclusive="right").all()
    assert read_quality_metrics(spark, tmp_path / "next_page") == pytest.approx(metrics)


def test_unseen_route_falls_back_to_page_then_site_level(spark, tmp_path):
    train_lines = (
        [make_page_line(1, 5, 6)] * 30
        + [make_page_line(2, 5, 7)] * 20
        + [make_page_line(0, 9, 0)] * 50
    )
    holdout_lines = [
        make_page_line(2, 5, 0),
        make_page_line(8, 5, 0),
        make_page_line(8, 8, 1),
        "{}",
    ]
    data_dir = write_input_tables(
        tmp_path,
        page_log=records(train_lines) + records(holdout_lines, 100, start=CUTOFF_TIME),
    )
    predictions = [
        row[-2:]
        for row in collect_sorted_rows(next_page.next_page_model(spark, data_dir))
    ]
    assert predictions == [(7, 0.7), (6, 0.6), (0, 0.5)]


def test_dropouts_get_higher_risk_scores(spark, samples, tmp_path):
    data_dir = str(samples / "sf0.1")
    attempts = run_named_query("attempts", data_dir)
    days_since_cutoff = (
        attempts.arrived_at - pd.Timestamp(dropout.DEFAULT_CUTOFF)
    ).dt.days

    result = dropout.dropout_risk_model(spark, data_dir, str(tmp_path))

    risks = as_pandas(result).set_index("userid")
    assert (
        risks.n_attempts.to_dict()
        == attempts.userid[days_since_cutoff < 0].value_counts().to_dict()
    )
    assert (
        risks.dropped
        == ~risks.index.isin(attempts.userid[days_since_cutoff.between(0, 13)])
    ).all()
    auc = area_under_curve(risks.risk, risks.dropped)
    assert auc >= 0.75
    assert read_quality_metrics(spark, tmp_path / "dropout_risk")[
        "auc"
    ] == pytest.approx(auc, abs=1e-4)


def test_records_after_cutoff_do_not_affect_risk_scores(spark, odd_dir, tmp_path):
    logs = {
        log: read_records_before(dropout.DEFAULT_CUTOFF, odd_dir, log)
        for log in ("qz_log", "page_log")
    }
    full_data_risks, pre_cutoff_risks = (
        collect_sorted_rows(
            dropout.dropout_risk_model(spark, data_dir).select("userid", "risk")
        )
        for data_dir in (odd_dir, write_input_tables(tmp_path, **logs))
    )
    assert full_data_risks == pre_cutoff_risks
    assert all(0 < risk < 1 for _, risk in full_data_risks)


def get_unattempted_points(data_dir):
    """Return each learner's candidate points, most popular first, flagging holdout attempts."""
    attempts = run_named_query("attempts", data_dir)
    is_train = attempts.arrived_at < recommendations.DEFAULT_CUTOFF
    train, holdout = (
        attempts[list(LEARNER_POINT_KEY)][mask] for mask in (is_train, ~is_train)
    )
    popularity = (
        train.groupby(list(POINT_KEY))
        .userid.nunique()
        .sort_values(ascending=False, kind="stable")
    )
    train_keys, holdout_keys = (
        {*df.itertuples(index=False)} for df in (train, holdout)
    )
    keys = [
        (user, *point) for user in train.userid.unique() for point in popularity.index
    ]
    rows = [(*key, key in holdout_keys) for key in keys if key not in train_keys]
    return pd.DataFrame(rows, columns=[*LEARNER_POINT_KEY, "tried_later"])


def test_recommendations_beat_popularity_baseline(spark, samples, tmp_path):
    data_dir = str(samples / "sf0.01")
    candidates = get_unattempted_points(data_dir)

    recommended = as_pandas(
        recommendations.point_recommendations(spark, data_dir, str(tmp_path))
    )

    most_popular = candidates.groupby("userid").head(5)
    rankings = {"hits": recommended.merge(candidates), "baseline_hits": most_popular}
    metrics = {
        name: df.userid[df.tried_later].nunique() for name, df in rankings.items()
    }
    assert metrics["hits"] >= 1.3 * metrics["baseline_hits"]
    assert read_quality_metrics(spark, tmp_path / "point_recommendations") == metrics


def test_recommends_up_to_five_unattempted_points_per_learner(spark, odd_dir):
    candidates = get_unattempted_points(odd_dir)
    recommended = as_pandas(
        recommendations.point_recommendations(spark, odd_dir)
    ).sort_values("place")
    assert len(recommended.drop_duplicates(LEARNER_POINT_KEY).merge(candidates)) == len(
        recommended
    )
    for user, n_candidates in candidates.userid.value_counts().items():
        user_recommendations = recommended[recommended.userid == user]
        assert list(user_recommendations.place) == list(
            range(1, min(n_candidates, 5) + 1)
        )
        assert user_recommendations.score.is_monotonic_decreasing

import numpy as np
import pytest

from learnflow.models.segments import SEGMENTS, learner_segments
from learnflow.storage.store import Store
from tests.building import write_input_tables, make_exercise_line, records
from tests.comparing import as_pandas, collect_sorted_rows, run_named_query


def test_segments_are_compact_and_learners_are_assigned_to_nearest_centroid(
    spark, samples, tmp_path
):
    data_dir = str(samples / "sf0.01")
    assignments = as_pandas(learner_segments(spark, data_dir, str(tmp_path))).set_index(
        "userid"
    )

    attempts = run_named_query("attempts", data_dir)
    dates_by_user = attempts.arrived_at.dt.date.groupby(attempts.userid)
    assert assignments.n_attempts.to_dict() == dates_by_user.size().to_dict()
    assert assignments.n_days.to_dict() == dates_by_user.nunique().to_dict()

    features = np.column_stack(
        [np.log(assignments[["n_attempts", "n_days"]]), assignments.correct_rate]
    )
    scaled_features = (features - features.mean(0)) / features.std(0)
    labels = assignments.segment.to_numpy()
    centroids = np.array(
        [scaled_features[labels == label].mean(0) for label in range(5)]
    )
    nearest = ((scaled_features[:, None] - centroids) ** 2).sum(2).argmin(1)
    assert ((scaled_features - centroids[labels]) ** 2).sum() <= 0.45 * (
        scaled_features**2
    ).sum()
    assert (nearest == labels).mean() >= 0.95

    saved_segments = np.array(
        collect_sorted_rows(Store(spark, f"{tmp_path}/learner_segments").read(SEGMENTS))
    )
    assert list(saved_segments[:, 1]) == list(np.bincount(labels))
    assert saved_segments[:, 2:] == pytest.approx(centroids)


@pytest.mark.parametrize("profiles", [1, 3, 6])
def test_identical_profiles_share_a_segment_and_no_segment_is_empty(
    spark, tmp_path, profiles
):
    attempt_counts = [1] * 200 + list(range(1, profiles + 1))
    lines = [
        make_exercise_line(user)
        for user, n in enumerate(attempt_counts)
        for _ in range(n)
    ]
    data_dir = write_input_tables(tmp_path, qz_log=records([*lines, None]))
    assignments = as_pandas(learner_segments(spark, data_dir))
    assert assignments.groupby("n_attempts").segment.nunique().max() == 1
    assert set(assignments.segment) == set(range(min(profiles, 5)))

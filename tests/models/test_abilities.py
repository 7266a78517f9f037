import numpy as np
import pandas as pd
import pytest
from pyspark.errors import PythonException

from learnflow.models import abilities
from learnflow.models.abilities import ability_difficulty_fit
from learnflow.operators import minimise
from tests.building import write_input_tables, make_exercise_line, records
from tests.comparing import as_pandas, run_named_query


@pytest.fixture(autouse=True)
def few_passes(monkeypatch):
    monkeypatch.setattr(minimise, "MAX_PASSES", 40)


def fit_by_newton(data_dir):
    """Fit all parameters jointly using Newton's method with a dense Hessian."""
    attempts = run_named_query("attempts", data_dir).astype(
        {"userid": str, "courseid": str, "pointid": str}
    )
    attempts["question"] = (
        attempts.courseid + ":" + attempts.pointid + ":" + attempts.questionid
    )
    pairs = (
        attempts.groupby(["userid", "question"])
        .is_correct.agg(["size", "sum"])
        .reset_index()
    )
    learners, questions = (
        pd.get_dummies(ids, dtype=int) for ids in (pairs.userid, pairs.question)
    )
    design = pd.concat({"learner": learners, "question": -questions}, axis=1)
    design_matrix = design.to_numpy()
    n_attempts = pairs["size"].to_numpy()
    n_correct = pairs["sum"].to_numpy()
    params = np.zeros(design_matrix.shape[1])
    for _ in range(100):
        p_correct = 1 / (1 + np.exp(-design_matrix @ params))
        hessian = design_matrix.T * (
            n_attempts * p_correct * (1 - p_correct)
        ) @ design_matrix + np.eye(len(params))
        params += (
            np.linalg.solve(
                hessian, design_matrix.T @ (n_correct - n_attempts * p_correct) - params
            )
            / 2
        )
    columns = {
        "n_attempts": n_attempts @ abs(design_matrix),
        "n_correct": n_correct @ abs(design_matrix),
    }
    return pd.DataFrame(
        columns | {"strength": np.exp(params)}, design.columns
    ).sort_index()


def assert_matches_newton_fit(result, data_dir):
    actual = as_pandas(result).set_index(["kind", "item"]).sort_index()
    pd.testing.assert_frame_equal(
        actual, fit_by_newton(data_dir), rtol=2e-6, check_names=False
    )


def test_multi_block_fit_converges_to_optimum(spark, odd_dir):
    assert_matches_newton_fit(
        ability_difficulty_fit(spark, odd_dir, results_per_block=150), odd_dir
    )


def test_fit_does_not_stop_early_on_heavily_repeated_answers(spark, tmp_path):
    lines = [
        *[make_exercise_line(user=1, question="always right")] * 100_000,
        *[
            make_exercise_line(user=2, question="mixed", istrue=istrue)
            for istrue in "110"
        ]
        * 30_000,
        make_exercise_line(user=2, question="always right", istrue="0"),
        make_exercise_line(user=3, question="mixed", istrue="0"),
    ]
    data_dir = write_input_tables(tmp_path, qz_log=records(lines))
    assert_matches_newton_fit(ability_difficulty_fit(spark, data_dir), data_dir)


def test_fits_learner_with_more_questions_than_block_size(spark, tmp_path):
    answers = [(1001, question) for question in range(90)]
    answers += [(user, user * step % 90) for user in range(20) for step in range(1, 5)]
    lines = [
        make_exercise_line(u, question=q, istrue=int((u + q) % 3 > 0))
        for u, q in answers
    ]
    data_dir = write_input_tables(tmp_path, qz_log=records(lines))
    assert_matches_newton_fit(
        ability_difficulty_fit(spark, data_dir, results_per_block=50), data_dir
    )


def test_raises_when_abilities_do_not_converge(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(abilities, "_MAX_NEWTON_STEPS", 1)
    with pytest.raises(PythonException, match="abilities still move"):
        ability_difficulty_fit(
            spark, write_input_tables(tmp_path, qz_log=records([make_exercise_line()]))
        )

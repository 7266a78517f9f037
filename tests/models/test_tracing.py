import random

import pytest

from learnflow.models import tracing
from learnflow.operators import parsing
from learnflow.operators.sequences import ANSWER_ORDER
from learnflow.schemas import LEARNER_POINT_KEY
from learnflow.storage.store import Store
from tests.building import (
    write_input_tables,
    make_exercise_line,
    make_df,
    make_records_df,
    records,
)
from tests.comparing import collect_sorted_rows, run_named_query


def compute_expected_mastery(answers, p_initial, p_learn, p_guess, p_slip):
    """Apply the standard Bayesian knowledge tracing update to each answer in order."""
    p_known = p_initial
    for is_correct in answers:
        likelihood_known, likelihood_unknown = (
            (1 - p_slip, p_guess) if is_correct else (p_slip, 1 - p_guess)
        )
        p_known = (
            p_known
            * likelihood_known
            / (p_known * likelihood_known + (1 - p_known) * likelihood_unknown)
        )
        p_known += (1 - p_known) * p_learn
    return p_known


def read_fitted_parameters(spark, output_dir):
    course_params = Store(spark, f"{output_dir}/knowledge_tracing").read(
        tracing.COURSE_PARAMETERS
    )
    return {
        row[0]: row[1:]
        for row in collect_sorted_rows(course_params.select("courseid", *tracing.PRIOR))
    }


def test_mastery_matches_sequential_update(spark, odd_dir, tmp_path):
    mastery = tracing.knowledge_tracing(spark, odd_dir, str(tmp_path))

    course_params = read_fitted_parameters(spark, tmp_path)
    sorted_attempts = run_named_query("timed_attempts", odd_dir).sort_values(
        list(ANSWER_ORDER)
    )
    assert collect_sorted_rows(mastery.drop("p_next_correct")) == [
        (
            *key,
            len(answers),
            answers.sum(),
            pytest.approx(compute_expected_mastery(answers, *course_params[key[1]])),
        )
        for key, answers in sorted_attempts.groupby(list(LEARNER_POINT_KEY)).is_correct
    ]


def test_long_sequence_does_not_underflow():
    answers = [0, 0, 0, 1] * 2000 + [1, 1]
    params = (0.4, 0.05, 0.3, 0.2)
    lines = [make_exercise_line(istrue=answer) for answer in answers]
    splits = tracing.enumerate_splits(
        parsing.filter_timed(parsing.parse_attempts(make_records_df(lines)))
    )
    course_params = make_df(tracing.COURSE_PARAMETERS.ddl, [(2, *params, 0, 0.0)])
    p_known = tracing.trace_knowledge(splits, course_params).first().p_known
    assert p_known == pytest.approx(compute_expected_mastery(answers, *params))


def test_recovers_true_parameters_from_simulated_learners(spark, tmp_path):
    p_initial, p_learn, p_guess, p_slip = true_params = (0.25, 0.15, 0.2, 0.1)
    rng, lines = random.Random(9), []
    for user in range(1000):
        is_mastered = rng.random() < p_initial
        for _ in range(12):
            is_correct = rng.random() < (1 - p_slip if is_mastered else p_guess)
            lines.append(make_exercise_line(user, istrue=int(is_correct)))
            is_mastered = is_mastered or rng.random() < p_learn

    tracing.knowledge_tracing(
        spark, write_input_tables(tmp_path, qz_log=records(lines)), str(tmp_path)
    )

    assert read_fitted_parameters(spark, tmp_path)[2] == pytest.approx(
        true_params, abs=0.05
    )


def test_non_convergence_raises_without_saving_parameters(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(tracing, "MAX_ITERATIONS", 1)
    data_dir = write_input_tables(tmp_path, qz_log=records([make_exercise_line()]))
    with pytest.raises(ArithmeticError, match="still rises"):
        tracing.knowledge_tracing(spark, data_dir, str(tmp_path))
    assert read_fitted_parameters(spark, tmp_path) == {}

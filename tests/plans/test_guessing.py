"""Test that rapid-guessing runs are detected without materialising slow answers. All logs are synthetic."""

import random
from datetime import datetime, timedelta

import pytest

from learnflow.plans import guessing
from learnflow.sql import load_sql
from learnflow.storage.workspace import materialised
from tests.building import write_input_tables, make_exercise_line, records
from tests.comparing import assert_same_rows, collect_sorted_rows, run_sql

SECOND = timedelta(seconds=1)
# Falls on a chunk boundary for any power-of-two chunk duration up to a year.
BOUNDARY_TIME = datetime(1970, 1, 1) + 51 * 2**25 * SECOND


def make_answer_line(question, second, **fields):
    return make_exercise_line(
        question=question, time=BOUNDARY_TIME + second * SECOND, **fields
    )


def test_slow_answers_are_not_materialised_but_still_reduce_only_rushed_count(
    spark, tmp_path, monkeypatch
):
    slow_answers = [make_answer_line("a", 1000 + 32 * i) for i in range(200)]
    rapid_answers = [
        make_answer_line(question, 100 + i) for i, question in enumerate("abcde")
    ]
    materialised_dfs = []

    def materialised_spy(df):
        materialised_dfs.append(materialised(df))
        return materialised_dfs[-1]

    monkeypatch.setattr(guessing, "materialised", materialised_spy)
    data_dir = write_input_tables(
        tmp_path, qz_log=records(slow_answers + rapid_answers)
    )
    expected_run = (
        1,
        2,
        3,
        BOUNDARY_TIME + 100 * SECOND,
        BOUNDARY_TIME + 104 * SECOND,
        5,
        5,
        5,
        4,
    )
    assert collect_sorted_rows(guessing.rapid_guessing_runs(spark, data_dir)) == [
        expected_run
    ]
    assert max(df.count() for df in materialised_dfs) == len(rapid_answers)


@pytest.mark.parametrize(
    "max_gap, min_questions", [(3, 5), (3, 4), (0, 2), (2, 1), (9000, 6)]
)
def test_runs_match_sql_across_chunks_ties_duplicates_and_malformed_lines(
    spark, tmp_path, max_gap, min_questions
):
    rng = random.Random(7)
    questions = ["", "a", "A", "b,c", "d", "e", "f", "g"]
    lines = [
        make_answer_line(
            rng.choice(questions),
            base_second + rng.randint(-20, 20),
            user=user,
            istrue=istrue,
        )
        for user in range(60)
        for base_second in (0, 500, 2**13)
        for istrue in rng.choices(["0", "1", "true"], k=rng.randint(1, 20))
    ]
    # Add the sparsest qualifying run at every offset across a chunk boundary, plus a multi-chunk run.
    for shift in range(-14, 3):
        lines += [
            make_answer_line(q, shift + 3 * n, point=shift)
            for n, q in enumerate("abcde")
        ]
    lines += [
        make_answer_line(second % 7, second, user=99)
        for second in range(-30, 2**13 + 30, 3)
    ]
    lines += [
        *lines[::3],
        None,
        "",
        make_exercise_line(user="x"),
        make_exercise_line(time="never"),
    ]
    data_dir = write_input_tables(tmp_path, qz_log=records(lines))
    reference_sql = (
        load_sql("rapid_guessing_runs")
        .replace("INTERVAL 3 SECONDS", f"INTERVAL {max_gap} SECONDS")
        .replace(">= 5 AS rushed", f">= {min_questions} AS rushed")
    )
    expected = run_sql(reference_sql, data_dir)
    assert expected.num_rows > 0
    assert_same_rows(
        guessing.rapid_guessing_runs(spark, data_dir, max_gap, min_questions), expected
    )


@pytest.mark.parametrize("lines", [[], [None, "", make_answer_line("a", 100)]])
def test_log_without_rapid_answers_has_no_runs(spark, tmp_path, lines):
    data_dir = write_input_tables(tmp_path, qz_log=records(lines))
    assert guessing.rapid_guessing_runs(spark, data_dir).isEmpty()

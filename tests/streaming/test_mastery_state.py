"""Tests for seeding the mastery job's state from stored tables and applying new records."""

from learnflow.streaming import runner
from learnflow.streaming.mastery import mastery_stream_job
from tests.building import write_input_tables, make_exercise_line, records
from tests.comparing import collect_sorted_rows


def test_seed_has_one_row_per_stored_row_and_preserves_question_ids(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr(runner, "_SEED_ROWS_PER_FILE", 2)
    # Synthetic tables with duplicate, empty and null IDs, and keys present in only one table.
    history_rows = [(1, "a,b,c,a,"), (1, "d"), (2, None), (4, "x,y"), (None, "n")]
    data_dir = write_input_tables(
        tmp_path / "data",
        qz_point_history=[
            (user, 2, 3, ids, "then", "then") for user, ids in history_rows
        ],
        qz_point_detail=[
            (user, 2, 3, 4, 9, 2, 0.5, 0.1, "then", "then") for user in (1, 3, None)
        ],
        qz_log=records(
            [*(make_exercise_line(user, question="b") for user in (1, 2, 3, 4)), None]
        ),
        offset_manager=[],
    )
    result_df = mastery_stream_job(spark, data_dir, str(tmp_path))
    assert collect_sorted_rows(
        result_df.select("userid", "qz_sum", "qz_count", "questionids")
    ) == [
        (None, 4, 9, None),
        (1, 5, 5, ",a,b,c,d"),
        (2, 1, 1, "b"),
        (3, 5, 1, "b"),
        (4, 1, 3, "b,x,y"),
    ]
    (seed_dir,) = tmp_path.glob("mastery/**/seed")
    assert spark.read.parquet(str(seed_dir)).count() == len(history_rows) + 3
    assert len(list(seed_dir.glob("*.parquet"))) == 5

import pytest

from learnflow.operators import mastery
from learnflow.operators.parsing import parse_attempts
from learnflow.state.tables import DETAIL, HISTORY
from tests.building import make_exercise_line, make_df, make_records_df
from tests.comparing import collect_sorted_rows

KEY = (1, 2, 3)


def attempts(*answers):
    return parse_attempts(
        make_records_df(make_exercise_line(*KEY, *answer) for answer in answers)
    )


def merge_with_history(answers, history=()):
    totals_df = mastery.batch_totals(attempts(*answers))
    return mastery.with_history(totals_df, make_df(HISTORY.ddl, history))


def test_duplicate_answers_count_as_attempts_but_not_as_distinct_questions():
    answers = [("a", "1", "t2"), ("a", "1", "t2"), ("", "true", "t1"), ("b", "0", "t3")]
    metrics_df = mastery.compute_mastery_metrics(attempts(*answers))
    assert collect_sorted_rows(metrics_df) == [(*KEY, 4, 3, 2, 0.5, 3 / 30 * 0.5, "t1")]


def test_mastery_is_not_capped():
    answers = [(question, "1", "t") for question in range(6)]
    metrics_df = mastery.compute_mastery_metrics(
        attempts(*answers), questions_per_point=4
    )
    assert metrics_df.first().mastery_rate == 1.5


def test_new_history_row_uses_earliest_answer_time_for_both_timestamps():
    history_df = mastery.build_history_rows(
        merge_with_history([("b", "1", "t2"), ("a", "0", "t1")]), "now"
    )
    assert collect_sorted_rows(history_df) == [(*KEY, "a,b", "t1", "t1", None)]


def test_existing_history_row_preserves_createtime_and_merges_new_ids():
    existing_rows = [(*KEY, "z,,z", "t5", "then", None)]
    history_df = mastery.build_history_rows(
        merge_with_history([("a", "1", "t1"), ("z", "1", "t1")], existing_rows), "now"
    )
    assert collect_sorted_rows(history_df) == [(*KEY, ",a,z", "t5", "now", None)]


def test_question_id_with_comma_is_not_split_in_later_batches():
    history_rows = collect_sorted_rows(
        mastery.build_history_rows(merge_with_history([("a,b", "1", "t")]), "now")
    )
    merged_df = merge_with_history([("a,b", "1", "t"), ("a", "1", "t")], history_rows)
    assert merged_df.first().questions == ["a", "a,b"]


def test_detail_increments_existing_counts_and_derives_question_count_from_history():
    batch_df = merge_with_history(
        [("a", "1", "t1"), ("a", "0", "t1")], [(*KEY, "x,y", "t5", "then", None)]
    )
    existing_df = make_df(DETAIL.ddl, [(*KEY, 8, 99, 3, 0.0, 0.0, "t7", "then")])
    detail_df = mastery.build_detail_rows(batch_df, existing_df, "now").select(
        *DETAIL.schema.names
    )
    assert collect_sorted_rows(detail_df) == [
        (*KEY, 10, 3, 4, 0.4, pytest.approx(0.04), "t7", "now")
    ]

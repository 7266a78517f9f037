import math
import random

from learnflow.llm.line_dedup import drop_duplicate_lines, build_keep_bitmaps
from learnflow.llm.queries import repeated_line_report
from learnflow.sql import load_sql
from tests.comparing import (
    assert_same_rows,
    get_physical_plan,
    collect_sorted_rows,
    run_sql,
)
from tests.llm.corpora import (
    CONFLICTING_COLUMN_NAMES,
    ascii_lower,
    make_edge_case_rows,
    documents,
    sort_rows,
)


def brute_force_line_dedup(rows):
    def normalise(line):
        return ascii_lower(line.strip(" \t\n\v\f\r"))

    def sort_key(doc_id):
        return math.inf if doc_id is None else doc_id

    first_doc_by_line = {}
    for doc_id, text in rows:
        for line in (text or "").split("\n"):
            first_doc_by_line[normalise(line)] = min(
                first_doc_by_line.get(normalise(line), math.inf), sort_key(doc_id)
            )
    for doc_id, text in rows:
        lines = (text or "").split("\n")
        retained_lines = [
            line
            for line in lines
            if len(normalise(line)) < 10
            or first_doc_by_line[normalise(line)] == sort_key(doc_id)
        ]
        yield doc_id, text and "\n".join(retained_lines), *CONFLICTING_COLUMN_NAMES


def test_first_document_keeps_its_duplicates_and_case_folding_is_ascii_only(spark):
    rows = [
        (1, "Ten chars!\nten chars!\nnine char\nÉcole normale"),
        (2, " TEN CHARS!\r\nnine char\n\nécole normale\nÉCOLE NORMALE\n"),
        (3, "ten chars!"),
    ]
    assert collect_sorted_rows(
        drop_duplicate_lines(documents(spark, rows)).select("doc_id", "text")
    ) == [
        rows[0],
        (2, "nine char\n\nécole normale\n"),
        (3, ""),
    ]


def test_frequent_lines_long_documents_and_edge_cases_match_brute_force(spark):
    rng = random.Random(1)

    def generate_line():
        return rng.choice(
            ["the same in a third", f"line no. {rng.randrange(9000)}", "short"]
        )

    line_counts = [1, 64, 65, 300] * 25
    rows = [
        (n, "\n".join(generate_line() for _ in range(n_lines)))
        for n, n_lines in enumerate(line_counts)
    ]
    mostly_unique_lines = [
        "the same in a third" if n in (63, 64, 700) else f"only here {n}"
        for n in range(999)
    ]
    rows += [(500, "\n".join(mostly_unique_lines)), *make_edge_case_rows()]
    assert collect_sorted_rows(
        drop_duplicate_lines(documents(spark, rows))
    ) == sort_rows(brute_force_line_dedup(rows))


def test_bitmaps_are_sparse_and_use_one_range_shuffle(spark):
    trailing_duplicate = "\n" * 130 + "a repeated line"
    bitmaps = build_keep_bitmaps(
        documents(spark, [(1, "a repeated line"), (2, trailing_duplicate)])
    )
    assert collect_sorted_rows(bitmaps.select("doc_key", "keep")) == [
        (2, [(2, ~0b100)])
    ]
    plan = get_physical_plan(bitmaps)
    assert (
        plan.count("Exchange rangepartitioning")
        == plan.count("Exchange hashpartitioning")
        == 1
    )
    assert "Python" not in plan and "Arrow" not in plan


def test_empty_input_returns_no_rows(spark):
    assert drop_duplicate_lines(documents(spark, [])).collect() == []


def test_repeated_line_report_matches_reference_sql(spark, samples):
    data_dir = str(samples / "sf0.01")
    expected = run_sql(load_sql("repeated_line_report"), data_dir)
    assert_same_rows(repeated_line_report(spark, data_dir), expected)

import os
from collections import Counter
from itertools import pairwise

import numpy as np
import pytest

from learnflow.llm.queries import read_corpus, repetition_report
from learnflow.llm.repetition import (
    drop_repetitive,
    compute_quality_metrics,
    build_suffix_array,
)
from tests.comparing import collect_sorted_rows
from tests.llm.corpora import (
    CONFLICTING_COLUMN_NAMES,
    make_edge_case_rows,
    documents,
    sort_rows,
    generate_text,
    words_of,
)


def covered(words, ngram_size):
    ngrams = [
        tuple(words[start : start + ngram_size])
        for start in range(len(words) - ngram_size + 1)
    ]
    counts = Counter(ngrams)
    starts = [start for start, ngram in enumerate(ngrams) if counts[ngram] > 1]
    return len({start + offset for start in starts for offset in range(ngram_size)})


def brute_force_repetition_stats(doc_id, text):
    words = words_of(text)
    lines = [line for line in (text or "").split("\n") if words_of(line)]
    n_repeated_words = covered(words, 3)
    longest_repeat = 0
    while covered(words, max(3, longest_repeat + 1)):
        longest_repeat = max(3, longest_repeat + 1)
    fails_basic_rules = len(words) < 50 or 100 * n_repeated_words > 50 * len(words)
    repeated_fraction = covered(words, 10) / max(1, len(words))
    n_symbols = sum(character in "#*$%&|<>" for character in text or "")
    counts = (
        len(words),
        sum(map(len, words)),
        n_symbols,
        len(lines) - len(set(lines)),
        n_repeated_words,
    )
    is_retained = (
        not fails_basic_rules and repeated_fraction <= 0.4 and longest_repeat <= 200
    )
    return (
        doc_id,
        *counts,
        fails_basic_rules,
        is_retained,
        repeated_fraction,
        longest_repeat,
    )


@pytest.mark.parametrize("alphabet", [1, 2, 5, 1000])
def test_suffix_array_matches_naive_sort(alphabet):
    symbols = [
        *np.random.default_rng(alphabet).integers(0, alphabet, 300).tolist(),
        alphabet,
    ]
    suffix_array, lcp = build_suffix_array(np.array(symbols))
    assert suffix_array.tolist() == sorted(
        range(301), key=lambda start: symbols[start:]
    )
    common_prefixes = [
        os.path.commonprefix([symbols[a:], symbols[b:]])
        for a, b in pairwise(suffix_array)
    ]
    assert lcp.tolist() == [0, *map(len, common_prefixes)]


def test_quality_metrics_match_brute_force(spark):
    rows = [(n, generate_text(n, 5 * n, vocabulary=1 + n % 13)) for n in range(60)]
    rows += [(70, "a#b\n a#b\na#b\n \n \n<é>\r\n<é>\r\n"), *make_edge_case_rows()]
    metrics = documents(spark, rows).select(
        "doc_id", compute_quality_metrics("text").alias("all")
    )
    assert collect_sorted_rows(metrics.select("doc_id", "all.*")) == sort_rows(
        brute_force_repetition_stats(*row) for row in rows
    )


def test_rejects_documents_just_past_each_threshold(spark):
    def make_repetitive_text(n_repeat_words, n_filler_words):
        return " ".join(
            [
                generate_text("repeat", n_repeat_words),
                generate_text("other", n_filler_words),
                generate_text("repeat", n_repeat_words),
            ]
        )

    retained_rows = [
        (1, generate_text(1, 50)),
        (2, make_repetitive_text(20, 60)),
        (3, make_repetitive_text(200, 2000)),
    ]
    rejected_rows = [
        (4, generate_text(1, 49)),
        (5, make_repetitive_text(20, 59)),
        (6, make_repetitive_text(201, 2000)),
        (7, None),
    ]
    assert collect_sorted_rows(
        drop_repetitive(documents(spark, retained_rows + rejected_rows))
    ) == [(*row, *CONFLICTING_COLUMN_NAMES) for row in retained_rows]
    assert drop_repetitive(documents(spark, [])).collect() == []


def test_keeps_high_quality_sample_documents_meeting_min_word_count(spark, samples):
    data_dir = str(samples / "sf0.01")
    labels = read_corpus(spark, data_dir, "labels")
    labelled_report = repetition_report(spark, data_dir).join(labels, "doc_id")
    outcomes = (
        labelled_report.filter("n_words >= 50").select("quality", "kept").distinct()
    )
    assert collect_sorted_rows(outcomes) == [(0, False), (0, True), (1, True)]

import math
from itertools import combinations

import numpy as np
import pytest

from learnflow.llm.jaccard import (
    drop_near_duplicates,
    jaccard_join,
    find_near_duplicate_groups,
)
from learnflow.llm.metric_join import find_similar_pairs
from learnflow.llm.queries import near_copy_report, read_corpus
from learnflow.llm.shingles import Similarity
from learnflow.llm.voronoi import SetSpace, find_pairs_in_region
from learnflow.operators.components import find_component_roots
from tests.comparing import collect_sorted_rows
from tests.llm.corpora import (
    CONFLICTING_COLUMN_NAMES,
    ascii_lower,
    make_edge_case_rows,
    documents,
    replace_random_words,
    sort_rows,
    generate_text,
    words_of,
)

STRICT_SIMILARITY = Similarity(4, 85)


def shingles(text, size):
    words = words_of(ascii_lower(text or ""))
    return {
        tuple(words[n : n + size])
        for n in range(max(len(words) - size + 1, bool(words)))
    }


def all_links(sets, threshold_percent):
    for (i, a), (j, b) in combinations(enumerate(sets), 2):
        if (
            a
            and b
            and 100 * min(len(a), len(b)) >= threshold_percent * max(len(a), len(b))
        ):
            overlap = len(a & b)
            if 100 * overlap >= threshold_percent * (len(a) + len(b) - overlap):
                yield i, j


def roots(n_nodes, edges):
    return find_component_roots(
        n_nodes, *np.array(list(edges), int).reshape(-1, 2).T
    ).tolist()


def brute_force_clusters(rows, similarity):
    rows = sorted(rows, key=lambda row: math.inf if row[0] is None else row[0])
    sets = [shingles(text, similarity.shingle_words) for _, text in rows]
    component_roots = roots(len(rows), all_links(sets, similarity.percent))
    return sort_rows(
        (rows[n][0], len(sets[n]), rows[root][0])
        for n, root in enumerate(component_roots)
    )


def make_near_duplicate_corpus():
    """Return tight and loose clusters, a chain of overlapping texts, duplicates, and texts sharing a passage."""
    tight_base = generate_text("tight", 150)
    loose_base = generate_text("loose", 120)
    chain_words = generate_text("chain", 600).split()
    texts = [replace_random_words(tight_base, n, 1) for n in range(60)] + [
        replace_random_words(loose_base, n, n % 4) for n in range(50)
    ]
    texts += [" ".join(chain_words[start : start + 100]) for start in range(0, 500, 6)]
    texts += [tight_base.upper()] * 20 + [
        f"{generate_text('passage', 90)} {generate_text(n, n)}" for n in range(40)
    ]
    return list(enumerate([*texts, "a b", "A  b\n", "a b c", "a b c d", "a b c d"]))


def make_interval_sets():
    """Return sliding intervals that pivots can partition, plus a dense cluster that they cannot."""
    intervals = [
        set(range(start, start + 100)) for start in range(0, 420, 2) if start % 140 > 20
    ]
    return intervals + [
        set(range(1000, 1100)) - {1000 + n} | {2000 + n} for n in range(70)
    ]


def as_binary(members):
    return np.array(sorted(members), np.uint64).tobytes()


@pytest.mark.parametrize("percent", [30, 85, 95, 100])
def test_in_task_recursion_finds_each_pair_once(percent):
    sets = make_interval_sets()
    space = SetSpace([*map(as_binary, sets)])
    members = np.arange(len(sets))
    batches = find_pairs_in_region(space, members, members >= 0, Similarity(1, percent))
    pairs = [tuple(sorted(pair)) for endpoints in batches for pair in zip(*endpoints)]
    assert sorted(pairs) == list(all_links(sets, percent))


@pytest.mark.parametrize("every_link", [True, False])
def test_distributed_recursion_and_tiling_match_brute_force(spark, every_link):
    sets = make_interval_sets()
    rows = [
        (0, node, as_binary(members), len(members)) for node, members in enumerate(sets)
    ]
    region = spark.createDataFrame(
        rows, "region long, node long, shingles binary, size long"
    )
    edges = find_similar_pairs(
        region, STRICT_SIMILARITY, every_link, tile_shingles=25_000
    ).collect()
    expected = list(all_links(sets, 85))
    if every_link:
        assert sorted(tuple(sorted(edge)) for edge in edges) == expected
    else:
        assert roots(len(sets), edges) == roots(len(sets), expected)
        assert len(edges) < len(expected)


def test_groups_match_brute_force_on_near_duplicates_and_edge_cases(spark):
    rows = make_near_duplicate_corpus() + make_edge_case_rows()
    assert collect_sorted_rows(
        find_near_duplicate_groups(documents(spark, rows), STRICT_SIMILARITY)
    ) == brute_force_clusters(rows, STRICT_SIMILARITY)


def test_join_returns_class_members_and_all_pairs_at_or_above_threshold(spark):
    boundary_words = generate_text("edge", 23).split()
    rows = make_near_duplicate_corpus() + [
        (700 + offset, " ".join(boundary_words[offset:])) for offset in (0, 3, 4)
    ]
    classes = {}
    for doc_id, text in rows:
        classes.setdefault(frozenset(shingles(text, 4)), doc_id)
    class_ids = list(classes.values())
    result = jaccard_join(documents(spark, rows), STRICT_SIMILARITY)
    pairs = collect_sorted_rows(result.pairs)
    assert pairs == [
        (class_ids[a], class_ids[b]) for a, b in all_links(list(classes), 85)
    ]
    assert (700, 703) in pairs and (700, 704) not in pairs
    members = collect_sorted_rows(result.members.select("doc_id", "class_id"))
    assert members == [
        (doc_id, classes[frozenset(shingles(text, 4))]) for doc_id, text in rows
    ]


def test_sets_larger_than_tile_size_are_compared_in_full(spark):
    long_text = generate_text("long", 9000)
    rows = [
        (1, long_text),
        (2, replace_random_words(long_text, 0, 20)),
        (3, generate_text("other", 9000)),
    ]
    groups = find_near_duplicate_groups(
        documents(spark, rows), STRICT_SIMILARITY, tile_shingles=4000
    )
    assert collect_sorted_rows(groups) == brute_force_clusters(rows, STRICT_SIMILARITY)


def test_dedup_keeps_one_row_per_group_and_all_empty_documents(spark):
    text = generate_text(1, 200)
    other_text = generate_text(2, 200)
    retained_rows = [(1, text), (1, other_text), (4, ""), (4, ""), (None, None)]
    duplicate_rows = [
        (1, text),
        (2, replace_random_words(text, 0, 2)),
        (None, other_text),
    ]
    deduplicated = drop_near_duplicates(
        documents(spark, retained_rows + duplicate_rows)
    )
    assert collect_sorted_rows(deduplicated) == sort_rows(
        (*row, *CONFLICTING_COLUMN_NAMES) for row in retained_rows
    )


@pytest.mark.parametrize("rows", [[], [(1, None)]])
def test_corpus_without_words_has_no_near_duplicates(spark, rows):
    assert collect_sorted_rows(
        find_near_duplicate_groups(documents(spark, rows))
    ) == brute_force_clusters(rows, Similarity())


def test_near_duplicate_report_matches_brute_force(spark, samples):
    data_dir = str(samples / "sf0.01")
    rows = read_corpus(spark, data_dir).select("doc_id", "text").collect()
    assert collect_sorted_rows(
        near_copy_report(spark, data_dir)
    ) == brute_force_clusters(rows, STRICT_SIMILARITY)

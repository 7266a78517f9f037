import hashlib
import random
from collections import Counter, defaultdict

import numpy as np
import pytest

from learnflow.llm.interval_tree import Segment, find_maximal_repeats
from learnflow.llm.queries import read_corpus, repeated_passage_report
from learnflow.llm.substring_dedup import remove_repeats, find_repeat_groups
from tests.comparing import get_physical_plan, collect_sorted_rows
from tests.llm.corpora import (
    make_edge_case_rows,
    documents,
    replace_random_words,
    sort_rows,
    generate_text,
)


def brute_force_substring_dedup(rows, min_bytes):
    texts = [(text or "").encode() for _, text in rows]
    counts = Counter(
        t[n : n + min_bytes] for t in texts for n in range(len(t) - min_bytes + 1)
    )
    for (doc_id, _), text in zip(rows, texts, strict=True):
        is_duplicate = np.zeros(len(text), bool)
        for start in range(len(text) - min_bytes + 1):
            if counts[text[start : start + min_bytes]] > 1:
                is_duplicate[start : start + min_bytes] = True
        spans = np.flatnonzero(
            np.diff(is_duplicate, prepend=False, append=False)
        ).reshape(-1, 2)
        yield doc_id, [*map(tuple, spans.tolist())], np.frombuffer(text, "u1")[
            ~is_duplicate
        ].tobytes()


def removed(spark, rows, *dedup_args):
    result = remove_repeats(documents(spark, rows), *dedup_args)
    return collect_sorted_rows(result.select("row.doc_id", "removed", "kept"))


def brute_force_maximal_repeats(segments, min_bytes):
    """Yield repeated substrings around the anchor that are both left- and right-maximal."""
    occurrences = defaultdict(list)
    for segment_index, (data, anchor_offset, n_copies) in enumerate(segments):
        for start in range(anchor_offset + 1):
            for end in range(start + min_bytes, len(data) + 1):
                occurrences[data[start:end]] += [(segment_index, start)] * n_copies
    for substring, positions in occurrences.items():
        preceding_bytes = {segments[n].data[:start][-1:] for n, start in positions}
        following_bytes = {
            segments[n].data[start + len(substring) :][:1] for n, start in positions
        }
        if len(positions) > 1 and all(
            b"" in context or len(context) > 1
            for context in (preceding_bytes, following_bytes)
        ):
            yield substring, sorted(set(positions))


@pytest.mark.parametrize("seed", range(60))
def test_finds_all_maximal_repeats_and_occurrences(seed):
    rng = random.Random(seed)

    def generate_context():
        return bytes(rng.choices(b"aaab", k=rng.randrange(3, 7)))

    strings = sorted(
        {generate_context() + b"|" + generate_context() for _ in range(2 + seed % 20)}
    )
    segments = [
        Segment(data, data.index(b"|"), rng.choice([1, 1, 2])) for data in strings
    ]
    actual = [
        (data, sorted(positions))
        for data, positions in find_maximal_repeats(segments, 7, nested=True)
    ]
    assert sorted(actual) == sorted(brute_force_maximal_repeats(segments, 7))


@pytest.mark.parametrize("shard_segments", [3, 4096])
def test_dense_overlapping_repeats_match_brute_force(spark, shard_segments):
    rng = random.Random(3)
    base_text = generate_text("base", 60)
    texts = [
        "".join(rng.choices("abé", [5, 4, 1], k=rng.randrange(300))) for _ in range(60)
    ]
    texts += [replace_random_words(base_text, n, n % 9) for n in range(30)] + [
        "x" * 16,
        "y" * 17,
        "z" * 15,
        "z" * 15,
    ]
    rows = [*enumerate([*texts, "uvw" * 500]), (0, texts[0])]
    assert removed(spark, rows, 16, shard_segments) == sort_rows(
        brute_force_substring_dedup(rows, 16)
    )


def test_length_threshold_and_edge_cases_match_brute_force(spark):
    passage = generate_text("passage", 99)[:400]
    short_text = generate_text("short", 99)[:399]
    rows = [
        (1, f"<{passage}>"),
        (2, f"({passage})"),
        (3, f"<{short_text}>"),
        (4, f"({short_text})"),
    ]
    long_text = dict(make_edge_case_rows())[903]
    rows += [
        (5, passage[:200]),
        (6, passage[200:]),
        (7, long_text[65_300:66_200]),
        *make_edge_case_rows(),
    ]
    assert removed(spark, rows) == sort_rows(brute_force_substring_dedup(rows, 400))


def test_dedup_is_exact_when_passage_contexts_exceed_shard_size(spark):
    passage = generate_text("passage", 90)
    rows = [
        (n, f"{generate_text(n, 60, 2)} {passage} {generate_text(-n, 60, 2)}")
        for n in range(1, 80)
    ]
    assert removed(spark, rows, 400, 4) == sort_rows(
        brute_force_substring_dedup(rows, 400)
    )


def test_repeat_group_covers_full_passage_and_all_occurrences(spark):
    passage = generate_text("passage", 999)[:3000]
    rows = [
        (n, f"{generate_text(n, n)}{delimiter}{passage}{delimiter}")
        for n, delimiter in enumerate("ABCDE")
    ]
    groups = find_repeat_groups(documents(spark, rows)).collect()
    assert len({row.repeat_id for row in groups}) == 1
    assert sorted(row[1:] for row in groups) == [
        (n, text.index(passage), 3000) for n, text in rows
    ]


def test_text_shuffle_is_reused_by_both_joins(spark, samples):
    result = repeated_passage_report(spark, str(samples / "sf0.001"))
    result.collect()
    assert get_physical_plan(result).count("FileScan parquet [doc_id") == 1


def test_long_texts_reach_python_intact_in_bounded_arrow_batches(spark, monkeypatch):
    text_size = 2**20
    passage = generate_text("passage", 99)[:400]
    unique_texts = {
        n: chr(n) + random.Random(n).randbytes(text_size // 2).hex()
        for n in range(65, 77)
    }
    docs = documents(
        spark, [(n, passage + text) for n, text in unique_texts.items()]
    ).coalesce(1)
    n_bytes = spark.sparkContext.accumulator(0)
    n_oversized = spark.sparkContext.accumulator(0)
    map_in_arrow = type(docs).mapInArrow

    def record_batch_size(batch):
        n_bytes.add(batch.nbytes)
        n_oversized.add(int(batch.nbytes > 6 * text_size))
        return batch

    def spy_map_in_arrow(df, func, schema):
        return map_in_arrow(
            df, lambda batches: func(map(record_batch_size, batches)), schema
        )

    monkeypatch.setattr(type(docs), "mapInArrow", spy_map_in_arrow)
    result = collect_sorted_rows(
        remove_repeats(docs).select("row.doc_id", "removed", "kept")
    )
    assert result == [
        (n, [(0, 400)], text.encode()) for n, text in unique_texts.items()
    ]
    assert n_bytes.value > len(unique_texts) * text_size
    assert n_oversized.value == 0


def test_empty_input_returns_no_rows(spark):
    assert removed(spark, []) == []


def test_report_matches_brute_force(spark, samples):
    data_dir = str(samples / "sf0.001")
    rows = read_corpus(spark, data_dir).select("doc_id", "text").collect()
    expected = []
    for doc_id, spans, deduped_text in brute_force_substring_dedup(rows, 400):
        n_removed_bytes = sum(end - start for start, end in spans)
        digest = hashlib.sha256(deduped_text).hexdigest()
        expected.append(
            (
                doc_id,
                len(deduped_text) + n_removed_bytes,
                n_removed_bytes,
                len(spans),
                digest,
            )
        )
    assert collect_sorted_rows(repeated_passage_report(spark, data_dir)) == sort_rows(
        expected
    )

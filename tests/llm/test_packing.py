import math
import os
import random
import zlib
from collections import Counter

import numpy as np
import pytest
from pyspark.errors import PythonException
from tokenizers import Tokenizer

from learnflow.llm import tokens, words
from learnflow.llm.packing import assemble_sequences, pack_pieces
from learnflow.llm.packing_plan import best_fit_decreasing, plan_sequences
from learnflow.llm.queries import TOKENIZER_FILE, read_corpus, sequence_layout
from learnflow.llm.tokens import tokenize_documents
from tests.comparing import as_pandas, collect_sorted_rows
from tests.llm.corpora import make_edge_case_rows, documents, sort_rows, generate_text


def get_tokenizer_path(filename=TOKENIZER_FILE):
    return os.path.join(os.environ["TOKENIZER_DIR"], filename)


def brute_force_token_chunks(rows, tokenizer_file, max_tokens):
    tokenizer = Tokenizer.from_file(get_tokenizer_path(tokenizer_file))
    for doc_id, text in rows:
        ids = [*tokenizer.encode(text or "", add_special_tokens=False).ids, 1]
        for chunk_index, start in enumerate(range(0, len(ids), max_tokens)):
            chunk = np.array(ids[start : start + max_tokens], "<u4")
            yield doc_id, chunk_index, start, len(chunk), chunk.tobytes()


def count_sequences(patterns):
    return sum(pattern.times for pattern in patterns)


def assert_gapless(packed, capacity):
    ordered = packed.sort_values(["sequence_id", "offset"])
    end_offsets = ordered.groupby("sequence_id")["length"].cumsum()
    assert (
        end_offsets == ordered["offset"] + ordered["length"]
    ).all() and end_offsets.max() <= capacity


@pytest.mark.parametrize("seed", range(30))
def test_plan_assigns_each_chunk_once_within_capacity(seed):
    rng = random.Random(seed)
    lengths = rng.sample(range(1, 61), rng.randrange(1, 30))
    histogram = {length: rng.choice([1, 2, 3, 50, 10**9]) for length in lengths}
    assigned_counts = Counter()
    for pattern in plan_sequences(histogram, 60):
        assert 0 <= pattern.gap == 60 - sum(pattern.lengths) and pattern.times > 0
        for length in pattern.lengths:
            assigned_counts[length] += pattern.times
    assert assigned_counts == histogram


def test_exact_fit_packing_is_optimal_where_best_fit_is_not():
    histogram = {51: 6, 27: 6, 26: 6, 23: 12}
    assert count_sequences(best_fit_decreasing(histogram, 100)) == 11
    assert count_sequences(plan_sequences(histogram, 100)) == 9


def test_short_chunks_are_packed_with_long_chunks_first():
    assert count_sequences(plan_sequences({60: 8, 25: 8}, 100)) == 8


@pytest.mark.parametrize(
    ("name", "by_word"), [(TOKENIZER_FILE, True), ("byte_bpe_50k.json", False)]
)
def test_chunks_match_full_text_tokenization(spark, name, by_word):
    rows = [
        *make_edge_case_rows(),
        (1, "It's 42 <|endoftext|>x é ́a ΟΔΟΣ   " + "z" * 9000),
    ]
    chunks = tokenize_documents(
        documents(spark, rows), get_tokenizer_path(name), 1, 100, by_word
    )
    assert collect_sorted_rows(chunks) == sort_rows(
        brute_force_token_chunks(rows, name, 100)
    )


def test_word_cache_collisions_and_evictions_do_not_change_token_ids(
    spark, monkeypatch
):
    monkeypatch.setattr(tokens, "_WORD_SLOTS", 50)
    monkeypatch.setattr(tokens, "_REMEMBERED_IDS", 900)
    monkeypatch.setattr(words, "_SLICE_BYTES", 300)
    rows = [(n, generate_text(n, n % 60, vocabulary=120)) for n in range(200)]
    chunks = tokenize_documents(
        documents(spark, rows).coalesce(1), get_tokenizer_path(), 1, 100, True
    )
    assert collect_sorted_rows(chunks) == sort_rows(
        brute_force_token_chunks(rows, TOKENIZER_FILE, 100)
    )


def test_token_ids_must_fit_requested_byte_width(spark):
    def encode_ids(id_bytes):
        docs = documents(spark, [(1, "hello world")])
        return (
            tokenize_documents(docs, get_tokenizer_path(), 1, 8, True, id_bytes)
            .first()
            .ids
        )

    assert (
        np.frombuffer(encode_ids(2), "<u2").tolist()
        == np.frombuffer(encode_ids(4), "<u4").tolist()
    )
    with pytest.raises(PythonException, match="needs more than 1 bytes"):
        encode_ids(1)


def test_assembled_sequences_contain_every_chunk(spark):
    chunks = tokenize_documents(
        documents(spark, make_edge_case_rows()), get_tokenizer_path(), 1, 512, True
    )
    packed = pack_pieces(
        chunks.selectExpr("*", "'old' AS offset", "1 AS row", "2 AS pieces"), 512
    )
    layout = as_pandas(packed)
    assert_gapless(layout, 512)
    assert collect_sorted_rows(packed.select(chunks.columns)) == collect_sorted_rows(
        chunks
    )
    sequences = {
        row.sequence_id: row.ids for row in assemble_sequences(packed).collect()
    }
    for chunk in layout.itertuples():
        assert sequences[chunk.sequence_id][4 * chunk.offset :].startswith(chunk.ids)


def test_packing_handles_empty_input_and_rejects_oversized_chunks(spark):
    chunks = tokenize_documents(documents(spark, []), get_tokenizer_path(), 1, 8, True)
    assert pack_pieces(chunks, 8).collect() == []
    with pytest.raises(ValueError, match="2 pieces"):
        pack_pieces(spark.createDataFrame([(9,), (None,), (8,)], "length long"), 8)


def test_sample_corpus_packs_within_one_sequence_of_lower_bound(spark, samples):
    data_dir = str(samples / "sf0.01")
    layout = as_pandas(sequence_layout(spark, data_dir))
    rows = read_corpus(spark, data_dir).select("doc_id", "text").collect()
    expected = [
        (*row[:4], zlib.crc32(row[4]))
        for row in brute_force_token_chunks(rows, TOKENIZER_FILE, 4096)
    ]
    assert sort_rows(layout.iloc[:, :5].itertuples(index=False)) == sort_rows(expected)
    assert_gapless(layout, 4096)
    assert (
        layout["sequence_id"].nunique() <= math.ceil(layout["length"].sum() / 4096) + 1
    )

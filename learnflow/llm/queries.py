"""Queries that run each corpus operator on its full table, replacing large outputs with digests."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    array_join,
    col,
    crc32,
    length,
    octet_length,
    sha2,
    size,
)

from learnflow.llm.documents import null_to_empty, word_count
from learnflow.llm.html_extraction import extract_main_text, select_article_paths
from learnflow.llm.jaccard import find_near_duplicate_groups
from learnflow.llm.line_dedup import build_keep_bitmaps, apply_keep_bitmaps
from learnflow.llm.mixing import MixSettings, plan_mix, cyclic_weights
from learnflow.llm.packing import SEQUENCE_TOKENS, pack_pieces
from learnflow.llm.repetition import compute_quality_metrics
from learnflow.llm.shingles import Similarity
from learnflow.llm.substring_dedup import remove_repeats
from learnflow.llm.tokens import tokenize_documents
from learnflow.llm.vector_search import quantise, top_inner_products
from learnflow.sources.tables import table_path
from learnflow.storage.workspace import materialised

MIX_WEIGHTS = cyclic_weights(5, 2, 1)
MIX_SETTINGS = MixSettings(budget=1.5, max_repeats=2)
TOKENIZER_FILE = "word_bpe_49k.json"
EOS_TOKEN_ID = 1


def read_corpus(
    spark: SparkSession, data_dir: str, table: str = "documents"
) -> DataFrame:
    """Read a corpus table with all of its columns."""
    return spark.read.parquet(table_path(data_dir, table))


def repeated_line_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's total and dropped line counts and a digest of its deduplicated text."""
    docs = read_corpus(spark, data_dir).select("doc_id", "text")
    return apply_keep_bitmaps(docs, build_keep_bitmaps(docs)).select(
        "row.doc_id",
        "n_lines",
        (col("n_lines") - size("kept")).alias("n_dropped"),
        sha2(array_join("kept", "\n"), 256).alias("kept_sha256"),
    )


def nearest_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top 5 inner product matches for every 50th id, quantised in steps of 1/256."""
    embeddings_df = read_corpus(spark, data_dir, "embeddings")
    vectors_df = embeddings_df.select(
        "vec_id", quantise("embedding", 256).alias("vector")
    )
    return top_inner_products(vectors_df, vectors_df.filter("vec_id % 50 = 0"), k=5)


def sequence_layout(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the training sequence, offset and checksum of each document piece."""
    pieces_df = build_sequence_pieces(read_corpus(spark, data_dir), id_bytes=4)
    return pack_pieces(pieces_df.withColumn("ids_crc32", crc32("ids")).drop("ids"))


def build_sequence_pieces(
    docs: DataFrame, id_bytes: int, tokenizer_dir: str | None = None
) -> DataFrame:
    """Tokenize ``docs`` into pieces of token ids. ``tokenizer_dir`` defaults to ``$TOKENIZER_DIR``."""
    tokenizer_path = os.path.join(
        tokenizer_dir or os.environ["TOKENIZER_DIR"], TOKENIZER_FILE
    )
    return tokenize_documents(
        docs,
        tokenizer_path,
        EOS_TOKEN_ID,
        SEQUENCE_TOKENS,
        by_word=True,
        id_bytes=id_bytes,
    )


def repetition_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's word and repetition metrics and whether it passes the quality rules."""
    metrics = compute_quality_metrics("text").alias("figures")
    return (
        read_corpus(spark, data_dir)
        .select("doc_id", metrics)
        .select("doc_id", "figures.*")
    )


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the number of words sampled from each document for a mix 1.5 times the corpus size."""
    docs = read_corpus(spark, data_dir)
    sizes_df = materialised(
        docs.select("doc_id", "source", word_count("text").alias("size"))
    )
    plan_df = plan_mix(sizes_df, col("size"), MIX_WEIGHTS, MIX_SETTINGS)
    return plan_df.select(
        "row.doc_id", "size", "source_size", "target", "taken", "row.source"
    )


def page_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the main text of each web page."""
    pages_df = read_corpus(spark, data_dir, "pages")
    texts_df = extract_main_text(pages_df, select_article_paths(pages_df))
    return texts_df.select(
        "page_id", "url", "text", length("text").cast("long").alias("n_chars")
    )


def near_copy_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's near-duplicate group at 85% Jaccard similarity of 4-word shingles."""
    return find_near_duplicate_groups(
        read_corpus(spark, data_dir), Similarity(shingle_words=4, percent=85)
    )


def repeated_passage_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return per-document stats on removed repeats of 400+ bytes and a digest of the kept text."""
    n_bytes = octet_length(null_to_empty("row.text")).cast("long")
    return remove_repeats(read_corpus(spark, data_dir).select("doc_id", "text")).select(
        "row.doc_id",
        n_bytes.alias("n_bytes"),
        (n_bytes - length("kept")).alias("n_removed"),
        size("removed").cast("long").alias("n_spans"),
        sha2("kept", 256).alias("kept_sha256"),
    )

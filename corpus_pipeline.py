"""Pipeline that transforms raw documents into packed training sequences.

Each stage takes the Spark session, the previous stage's output, and the data directory. Results are
written as Parquet to shared storage, so losing an executor never recomputes an earlier stage.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import length

from learnflow.llm.jaccard import drop_near_duplicates
from learnflow.llm.line_dedup import drop_duplicate_lines
from learnflow.llm.mixing import mix_documents
from learnflow.llm.packing import pack_pieces
from learnflow.llm.queries import (
    MIX_SETTINGS,
    MIX_WEIGHTS,
    read_corpus,
    build_sequence_pieces,
)
from learnflow.llm.repetition import drop_repetitive
from learnflow.storage.files import Files, unique_name
from learnflow.storage.workspace import resolve_job_dir, short_lived_intermediates


def apply_quality_rules(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that are null, too short or repetitive."""
    return drop_repetitive(docs)


def deduplicate_lines(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep each line only in the first document containing it; emptied documents are retained."""
    return _recompute_n_chars(drop_duplicate_lines(docs))


def deduplicate_documents(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the first document of each near-duplicate cluster, and all documents without words.

    Documents are clustered at a Jaccard similarity threshold of 0.8 over five-word shingles.
    """
    return drop_near_duplicates(docs)


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Downsample or upsample each source to its weight, dropping documents without words."""
    return _recompute_n_chars(mix_documents(docs, MIX_WEIGHTS, MIX_SETTINGS))


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Pack each row's 16-bit token IDs into sequences; a document sampled twice is packed twice."""
    return pack_pieces(build_sequence_pieces(docs, id_bytes=2))


STAGES = [
    ("quality_rules", apply_quality_rules),
    ("line_dedup", deduplicate_lines),
    ("jaccard_join", deduplicate_documents),
    ("source_mixing", mix_sources),
    ("best_fit_packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str, output: str | None = None) -> DataFrame:
    """Run all stages on the ``documents`` table and return the packed pieces.

    If ``output`` is given, each stage's table is persisted there and a rerun resumes after the
    last completed stage.
    """
    docs = read_corpus(spark, sf_dir)
    job_dir = resolve_job_dir(spark, "corpus", output)
    for name, stage in STAGES:
        table_path = f"{job_dir}/{name}"
        if not Files(spark, job_dir).exists(table_path):
            staging_path = f"{job_dir}/_{name}-{unique_name()}"
            with short_lived_intermediates():
                stage(spark, docs, sf_dir).write.parquet(staging_path)
            Files(spark, job_dir).move(staging_path, table_path)
        docs = spark.read.parquet(table_path)
    return docs


def _recompute_n_chars(docs: DataFrame) -> DataFrame:
    return docs.withColumn("n_chars", length("text").cast("long"))

"""Exact Jaccard similarity self-join and near-duplicate grouping for a corpus.

Documents with the same shingle set form an equivalence class, and only one set per class enters
the metric join. Shingles are compared by 64-bit hashes and whole sets by 128-bit digests.

Text that is null or has no words never matches. Every input row gets a result row, and rows that
share an id are still compared by their own text. Null ids sort last.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_sort,
    coalesce,
    col,
    explode,
    lit,
    monotonically_increasing_id,
    nullif,
    struct,
)

from learnflow.llm.documents import (
    DOC_KEY_COLUMNS,
    NULL_ID_SENTINEL,
    with_doc_key,
    materialize_lookup_table,
    null_to_empty,
    limit_arrow_batch_size,
)
from learnflow.llm.metric_join import TILE_SHINGLES, find_similar_pairs
from learnflow.llm.neighbourhoods import find_common_shingles, find_candidate_regions
from learnflow.llm.shingles import Similarity, compute_set_digests, compute_shingle_sets
from learnflow.llm.words import packed, iter_text_slices
from learnflow.operators.components import connected_components
from learnflow.operators.joins import skew_join
from learnflow.session import pickle_module_by_value
from learnflow.storage.workspace import materialised, materialise_with_metrics

pickle_module_by_value(__name__)

_DIGEST_COLUMNS = ["owner", "digest_rest"]


class JaccardJoin(NamedTuple):
    """``members`` maps each ``doc_id`` to its ``class_id``; ``pairs`` lists all similar classes."""

    members: DataFrame
    pairs: DataFrame


def jaccard_join(
    docs_df: DataFrame,
    similarity: Similarity = Similarity(),
    tile_shingles: int = TILE_SHINGLES,
) -> JaccardJoin:
    """Find all similar class pairs (``left_id``, ``right_id``), using each class's smallest id."""
    corpus = _Corpus(docs_df, similarity)
    pairs_df = corpus.links(every_link=True, tile_shingles=tile_shingles)
    for side in ("a", "b"):
        class_ids_df = corpus.classes.select(
            col("node").alias(side), _doc_id_from_key("first").alias(f"{side}_id")
        )
        pairs_df = pairs_df.join(class_ids_df, side)
    sorted_ids = array_sort(array("a_id", "b_id"))
    members_df = corpus.with_first(corpus.classes)
    return JaccardJoin(
        members_df.select(
            "doc_id", "n_shingles", _doc_id_from_key("first").alias("class_id")
        ),
        pairs_df.select(
            sorted_ids[0].alias("left_id"), sorted_ids[1].alias("right_id")
        ),
    )


def find_near_duplicate_groups(
    docs_df: DataFrame,
    similarity: Similarity = Similarity(),
    tile_shingles: int = TILE_SHINGLES,
) -> DataFrame:
    """Return ``doc_id``, ``n_shingles`` and ``component_id``, the smallest id in the group."""
    grouped_df = _Corpus(docs_df, similarity).grouped(tile_shingles)
    return grouped_df.select(
        "doc_id", "n_shingles", _doc_id_from_key("first").alias("component_id")
    )


def drop_near_duplicates(
    docs_df: DataFrame, similarity: Similarity = Similarity()
) -> DataFrame:
    """Deduplicate documents, keeping one row with the smallest id per near-duplicate group."""
    keep_flags_df = materialize_lookup_table(
        _Corpus(docs_df, similarity)
        .grouped(TILE_SHINGLES)
        .filter("n_shingles > 0")
        .groupBy(
            *DOC_KEY_COLUMNS, (struct(*DOC_KEY_COLUMNS) == col("first")).alias("stays")
        )
        .count()
        .filter("count > 1 OR NOT stays")
    )
    flagged_df = with_doc_key(docs_df).join(keep_flags_df, DOC_KEY_COLUMNS, "left")
    deduplicated_df = flagged_df.filter("stays").dropDuplicates(DOC_KEY_COLUMNS)
    return (
        flagged_df.filter("stays IS NULL").unionByName(deduplicated_df).select("row.*")
    )


def _doc_id_from_key(key_col: str) -> Column:
    return nullif(col(f"{key_col}.doc_key"), lit(NULL_ID_SENTINEL))


class _Corpus:
    """Per-document shingle set digests and their equivalence classes, each a graph ``node``."""

    def __init__(self, docs_df: DataFrame, similarity: Similarity) -> None:
        if not (0 < similarity.percent <= 100 and similarity.shingle_words > 0):
            raise ValueError(
                f"{similarity} needs a word and a percentage from 1 to 100"
            )
        self._similarity = similarity
        self._texts = with_doc_key(docs_df).select(
            *DOC_KEY_COLUMNS, null_to_empty("row.text").alias("text")
        )
        digests_df = _compute_shingle_digests(self._texts, similarity.shingle_words)
        with limit_arrow_batch_size(docs_df):
            self._sets, (n_shingles,) = materialise_with_metrics(
                digests_df, "sum(n_shingles)"
            )
        self._n_shingles = n_shingles or 0
        digest_groups = self._sets.filter("n_shingles > 0").groupBy(*_DIGEST_COLUMNS)
        representatives_df = digest_groups.agg(
            F.min(struct(*DOC_KEY_COLUMNS)).alias("first")
        )
        self.classes = materialised(
            representatives_df.withColumn("node", monotonically_increasing_id())
        )

    def links(self, every_link: bool, tile_shingles: int) -> DataFrame:
        """Return edges between similar nodes, recomputing shingles only in candidate regions."""
        common_shingles_df = self._sets.select(explode("common").alias("shingle"))
        with limit_arrow_batch_size(common_shingles_df):
            regions_df = find_candidate_regions(
                self._texts, common_shingles_df, self._n_shingles, self._similarity
            )
        candidates_df = self.classes.join(regions_df, "owner").select(
            "first.*", "node", "region"
        )
        texts_df = self._texts.join(
            materialize_lookup_table(candidates_df), DOC_KEY_COLUMNS
        ).dropDuplicates(["node"])
        shingles_df = _with_shingles(texts_df, self._similarity.shingle_words)
        return find_similar_pairs(
            shingles_df, self._similarity, every_link, tile_shingles
        )

    def grouped(self, tile_shingles: int) -> DataFrame:
        """Label each document with ``first``, the smallest key in its connected component."""
        components_df = connected_components(self.links(False, tile_shingles))
        labelled_df = materialised(self.classes.join(components_df, "node"))
        representatives_df = labelled_df.groupBy("component").agg(
            F.min("first").alias("first")
        )
        connected_df = skew_join(
            labelled_df.drop("first"), representatives_df, ["component"], "inner"
        )
        isolated_df = self.classes.join(labelled_df, "node", "left_anti")
        return self.with_first(isolated_df.unionByName(connected_df.drop("component")))

    def with_first(self, classes_df: DataFrame) -> DataFrame:
        """Label each document with its class's ``first`` key, or its own key if it has no class."""
        joined_df = self._sets.join(classes_df, _DIGEST_COLUMNS, "left").withColumn(
            "own", struct(*DOC_KEY_COLUMNS)
        )
        representative_key = coalesce("first", "own").alias("first")
        return joined_df.select(
            *DOC_KEY_COLUMNS,
            _doc_id_from_key("own").alias("doc_id"),
            "n_shingles",
            representative_key,
        )


def _compute_shingle_digests(texts_df: DataFrame, shingle_words: int) -> DataFrame:
    """Return one digest row per text. Each slice's first row also holds its ``common`` shingles."""

    def compute_digests(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for keys, shingle_sets in _iter_shingle_batches(batches, shingle_words):
            common_shingles = find_common_shingles(shingle_sets).view(np.int64)
            offsets = np.append(0, np.full(len(shingle_sets), len(common_shingles)))
            yield pa.record_batch(
                keys
                | dict(
                    zip(
                        _DIGEST_COLUMNS,
                        compute_set_digests(shingle_sets).T,
                        strict=True,
                    )
                )
                | {"n_shingles": list(map(len, shingle_sets))}
                | {"common": pa.ListArray.from_arrays(offsets, common_shingles)}
            )

    long_fields = ", ".join(
        f"{name} long" for name in [*DOC_KEY_COLUMNS, *_DIGEST_COLUMNS, "n_shingles"]
    )
    return texts_df.mapInArrow(compute_digests, f"{long_fields}, common array<long>")


def _with_shingles(texts_df: DataFrame, shingle_words: int) -> DataFrame:
    def build_shingles(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for other_columns, shingle_sets in _iter_shingle_batches(
            batches, shingle_words
        ):
            sizes = np.array(list(map(len, shingle_sets)))
            shingles = packed(
                np.concatenate(shingle_sets), np.append(0, np.cumsum(sizes))
            )
            yield pa.record_batch(other_columns | {"shingles": shingles, "size": sizes})

    schema = "region long, node long, shingles binary, size long"
    return texts_df.select("region", "node", "text").mapInArrow(build_shingles, schema)


def _iter_shingle_batches(
    batches: Iterator[pa.RecordBatch], shingle_words: int
) -> Iterator[tuple[dict[str, pa.Array], list[np.ndarray]]]:
    """Yield the columns other than ``text`` and the shingle sets for each batch slice."""
    for batch in batches:
        for row_slice in iter_text_slices(batch["text"]):
            other_columns = {
                name: batch[name][row_slice]
                for name in batch.schema.names
                if name != "text"
            }
            yield other_columns, compute_shingle_sets(
                batch["text"][row_slice], shingle_words
            )

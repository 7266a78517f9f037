"""Tokenize documents and split the token ids into pieces that fit a training sequence."""

from __future__ import annotations

from collections.abc import Iterator
from functools import cached_property
from pathlib import Path

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql.functions import col
from tokenizers import Tokenizer

from learnflow.llm.documents import null_to_empty
from learnflow.llm.words import encode_utf8, packed, iter_text_slices, split_words
from learnflow.session import pickle_module_by_value

pickle_module_by_value(__name__)

_ID_TYPE = np.dtype(np.uint32)
_WORD_SLOTS = 3_000_000
_REMEMBERED_IDS = 6_000_000
_CACHE_SLOT_TYPE = np.dtype(
    [("digest", np.uint64), ("start", np.int32), ("size", np.int32)]
)
_WORDS_PER_CALL = 512


def tokenize_documents(
    docs: DataFrame,
    tokenizer_path: str,
    eos_id: int,
    max_tokens: int,
    by_word: bool = False,
    id_bytes: int = 4,
) -> DataFrame:
    """Tokenize each text, append ``eos_id`` and split the ids into pieces of up to ``max_tokens``.

    Each output row has ``doc_id``, a zero-based ``piece`` index, the ``start`` token offset in the
    document, ``length``, and ``ids`` packed as little-endian integers of ``id_bytes`` bytes. An id
    that overflows this width fails the job. Null or empty text produces only ``eos_id``. Input rows
    are processed independently, even if they share a ``doc_id``.

    ``by_word`` encodes each distinct word once, which is several times faster. It is only correct
    for tokenizers that split on whitespace and discard it. The tokenizer file is read once and
    broadcast to the executors.
    """
    definition = Path(tokenizer_path).read_text(encoding="utf-8")
    broadcast = docs.sparkSession.sparkContext.broadcast({"definition": definition})

    def tokenize_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        # Workers reuse the broadcast value across tasks, which preserves the encoder's word cache.
        encoder = broadcast.value.setdefault(
            "encoder", _Encoder(broadcast.value["definition"])
        )
        encode = encoder.encode_by_word if by_word else encoder.encode
        for batch in batches:
            for text_slice in iter_text_slices(batch["text"]):
                ids, ends = encode(batch["text"][text_slice])
                lengths = np.diff(ends, prepend=0) + 1
                ids_with_eos = np.insert(ids, ends, eos_id)
                if ids_with_eos.max() >= 256**id_bytes:
                    raise OverflowError(
                        f"id {ids_with_eos.max()} needs more than {id_bytes} bytes"
                    )
                output_ids = ids_with_eos.astype(f"<u{id_bytes}", copy=False)
                yield _pieces(
                    batch["doc_id"][text_slice], output_ids, lengths, max_tokens
                )

    texts = docs.select(col("doc_id").cast("long"), null_to_empty("text").alias("text"))
    return texts.mapInArrow(
        tokenize_partition,
        "doc_id long, piece int, start long, length long, ids binary",
    )


def _pieces(
    doc_ids: pa.Array, ids: np.ndarray, lengths: np.ndarray, max_tokens: int
) -> pa.RecordBatch:
    n_pieces = -(-lengths // max_tokens)
    doc_indices = np.repeat(np.arange(len(n_pieces)), n_pieces)
    piece_indices = (
        np.arange(len(doc_indices)) - (np.cumsum(n_pieces) - n_pieces)[doc_indices]
    )
    piece_lengths = np.minimum(
        lengths[doc_indices] - piece_indices * max_tokens, max_tokens
    )
    return pa.record_batch(
        {
            "doc_id": doc_ids.take(doc_indices),
            "piece": piece_indices.astype(np.int32),
            "start": piece_indices * max_tokens,
            "length": piece_lengths,
            "ids": packed(ids, np.append(0, np.cumsum(piece_lengths))),
        }
    )


class _Encoder:
    """Encodes texts into a flat array of token ids and the end offset of each text.

    Word encodings are held in a direct-mapped cache of about 70 MB. A word's hash selects a slot,
    overwriting the previous entry on collision. Each slot points into a shared id buffer, and the
    cache is cleared when that buffer is full.
    """

    def __init__(self, definition: str) -> None:
        self._definition = definition
        self._forget()

    @cached_property
    def _tokenizer(self) -> Tokenizer:
        tokenizer = Tokenizer.from_str(self._definition)
        tokenizer.no_truncation()
        tokenizer.no_padding()
        return tokenizer

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        ids_per_text = [
            np.array(
                self._tokenizer.encode(text, add_special_tokens=False).ids, _ID_TYPE
            )
            for text in texts.to_pylist()
        ]
        return np.concatenate(ids_per_text), np.cumsum(
            [len(ids) for ids in ids_per_text]
        )

    def encode_by_word(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        words = split_words(texts)
        entries = self._entries(encode_utf8(words.vocabulary))
        starts = entries["start"][words.ids]
        sizes = entries["size"][words.ids]
        offsets = np.append(0, np.cumsum(sizes))
        ids = self._ids[
            np.repeat(starts - offsets[:-1], sizes) + np.arange(offsets[-1])
        ]
        return ids, offsets[np.cumsum(words.counts)]

    def _entries(self, words: list[bytes]) -> np.ndarray:
        """Return the cache entry locating each word's ids, encoding and caching any misses."""
        if len(self._ids) > _REMEMBERED_IDS:
            self._forget()
        hash_halves = np.frombuffer(
            b"".join(map(xxhash.xxh3_128_digest, words)), np.uint64
        )
        slots = hash_halves[::2] % _WORD_SLOTS
        digests = hash_halves[1::2]
        entries = self._slots[slots]
        misses = np.flatnonzero(entries["digest"] != digests)
        id_chunks, end = [self._ids], len(self._ids)
        for batch_start in range(0, len(misses), _WORDS_PER_CALL):
            indices = misses[batch_start : batch_start + _WORDS_PER_CALL]
            batch = [
                words[index].decode(errors="replace") for index in indices.tolist()
            ]
            encoding = self._tokenizer.encode(
                batch, is_pretokenized=True, add_special_tokens=False
            )
            bounds = end + np.searchsorted(encoding.word_ids, np.arange(len(batch) + 1))
            entries["start"][indices], entries["size"][indices] = bounds[:-1], np.diff(
                bounds
            )
            id_chunks.append(np.array(encoding.ids, _ID_TYPE))
            end = bounds[-1]
        entries["digest"] = digests
        self._ids = np.concatenate(id_chunks)
        self._slots[slots[misses]] = entries[misses]
        return entries

    def _forget(self) -> None:
        self._slots, self._ids = np.zeros(_WORD_SLOTS, _CACHE_SLOT_TYPE), np.empty(
            0, _ID_TYPE
        )

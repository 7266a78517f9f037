"""Tokenise batches of text into word ids within a task, without a Python object per word."""

from __future__ import annotations

from collections.abc import Iterator
from itertools import pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from learnflow.session import pickle_module_by_value

pickle_module_by_value(__name__)

_SLICE_BYTES = 1024 * 1024


class Words(NamedTuple):
    """Tokenised texts: each word's ``vocabulary`` index and text index, and word counts per text."""

    vocabulary: pa.Array
    ids: np.ndarray
    texts: np.ndarray
    counts: np.ndarray


def split_words(texts: pa.Array) -> Words:
    """Split texts on ASCII whitespace and dictionary-encode the words, preserving their order."""
    token_lists = pc.ascii_split_whitespace(texts)
    encoded = token_lists.flatten().dictionary_encode()
    ids = encoded.indices.to_numpy()
    is_word = (pc.binary_length(encoded.dictionary).to_numpy() > 0)[ids]
    text_indices = pc.list_parent_indices(token_lists).to_numpy()[is_word]
    counts = np.bincount(text_indices, minlength=len(texts))
    return Words(encoded.dictionary, ids[is_word], text_indices, counts)


def iter_text_slices(texts: pa.Array) -> Iterator[slice]:
    """Yield slices of about 1 MiB of whole texts to bound a task's memory usage."""
    slice_ids = np.cumsum(pc.binary_length(texts).to_numpy()) // _SLICE_BYTES
    return (slice(*bounds) for bounds in pairwise(run_boundaries(slice_ids).tolist()))


def is_run_start(*columns: np.ndarray) -> np.ndarray:
    """Return a mask marking the first row and every row that differs from the previous one."""
    is_start = np.zeros(len(columns[0]), bool)
    is_start[:1] = True
    for column in columns:
        is_start[1:] |= column[1:] != column[:-1]
    return is_start


def run_boundaries(values: np.ndarray) -> np.ndarray:
    """Return the start index of each run of equal values, followed by ``len(values)``."""
    return np.append(np.flatnonzero(is_run_start(values)), len(values))


def encode_utf8(texts: pa.Array) -> list[bytes]:
    """Return each text as UTF-8 bytes."""
    return texts.cast(pa.binary()).to_numpy(zero_copy_only=False).tolist()


def packed(values: np.ndarray, bounds: np.ndarray) -> pa.Array:
    """Pack each slice between consecutive bounds into a binary value, which Spark transfers cheaply."""
    offsets = pa.array(bounds * values.itemsize, pa.int32()).buffers()[1]
    buffers = [None, offsets, pa.py_buffer(np.ascontiguousarray(values))]
    return pa.Array.from_buffers(pa.binary(), len(bounds) - 1, buffers)

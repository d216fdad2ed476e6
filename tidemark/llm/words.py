"""Words of many texts at once, as numbers, with the ends of each text."""

from __future__ import annotations

from typing import NamedTuple

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc

MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)


class Words(NamedTuple):
    """A stable 64-bit hash per word; the words of text i are ``first[i]`` to ``first[i + 1]``."""

    hashes: np.ndarray
    first: np.ndarray

    @property
    def text(self) -> np.ndarray:
        return np.repeat(np.arange(len(self.first) - 1), np.diff(self.first))


def word_lists(texts: pa.Array) -> pa.Array:
    """Words between ASCII white space, none of a null or blank text."""
    parts = pc.ascii_split_whitespace(pc.ascii_trim_whitespace(pc.fill_null(texts, "")))
    blank = pc.equal(pc.list_element(parts, 0), "").to_numpy(zero_copy_only=False)
    if not blank.any():
        return parts
    counts = pc.list_value_length(parts).to_numpy(zero_copy_only=False).astype(np.int32)
    words = parts.flatten()
    keep = pc.not_equal(words, "")
    ends = np.cumsum(np.where(blank, 0, counts), dtype=np.int32)
    return pa.ListArray.from_arrays(pa.array(np.append(np.int32(0), ends)), words.filter(keep))


def hashed(lists: pa.Array) -> Words:
    """Hash every word; equal words have equal hashes in every process."""
    words = lists.flatten().dictionary_encode()
    known = pd.util.hash_array(np.array(words.dictionary.to_pylist(), object), categorize=False)
    counts = pc.list_value_length(lists).to_numpy(zero_copy_only=False).astype(np.int64)
    hashes = known.astype(np.uint64)[words.indices.to_numpy(zero_copy_only=False)]
    return Words(hashes, np.append(0, np.cumsum(counts)))


def mixed(values: np.ndarray) -> np.ndarray:
    """Scramble 64-bit numbers so that all bits depend on all."""
    values = (values ^ (values >> np.uint64(31))) * MULTIPLIER
    return values ^ (values >> np.uint64(29))


def shingles(hashes: np.ndarray, size: int, seed: int = 0) -> np.ndarray:
    """A hash for every run of ``size`` words in the whole sequence, by first word."""
    n = len(hashes) - size + 1
    if n <= 0:
        return np.empty(0, np.uint64)
    found = np.full(n, seed + size, np.uint64)
    for i in range(size):
        found = mixed(found + hashes[i:i + n])
    return found

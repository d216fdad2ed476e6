"""Token ids of whole texts, as the ``tokenizers`` library gives them, at corpus speed.

The supported vocabularies cut a text at white space before they merge characters, so the
ids of a text are the ids of its words in a row. Text repeats its words, hence a worker
process encodes each word once and copies its ids afterwards. Texts where this cut is not
plain (special strings, tabs, several blanks in a row) go to the library whole.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

# Few texts at a time, as their words and what is worked out for them take many times their size.
SLAB_BYTES = 2_000_000
KEPT_WORDS = 300_000
# The library describes each token of a call in over a hundred bytes, so new words go to it in parts.
LEARNED_TOGETHER = 10_000

# A word that sentence marks follow: both vocabularies end it there.
MARKED_WORD = r"([\pL\pN])([,.;:!?])"
# Two white-space characters in a row, or any white space but a blank and a line feed; the
# zero byte marks words without a blank before them. A dotted capital I becomes two characters in
# lower case, and the second is no letter, so the word may end elsewhere.
UNEVEN = r"[ \n][ \n]|[\x00\x{130}\t\r\x0b\x0c\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]"


def slabs(texts: pa.Array, size: int = SLAB_BYTES) -> Iterator[pa.Array]:
    """Consecutive slices of at most ``size`` bytes (one text at least), nulls as empty."""
    texts = pc.fill_null(texts, "")
    after = np.cumsum(pc.binary_length(texts).to_numpy(zero_copy_only=False), dtype=np.int64)
    first = 0
    while first < len(texts):
        done = after[first - 1] if first else 0
        last = max(first + 1, int(np.searchsorted(after, done + size, "right")))
        yield texts[first:last]
        first = last


def ragged(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Places of the runs [start, start + length) one behind the other."""
    after = np.cumsum(lengths)
    total = int(after[-1]) if len(after) else 0
    return np.arange(total) + np.repeat(starts - after + lengths, lengths)


class TextEncoder:
    """Encodes texts with a ``tokenizers`` vocabulary given as the content of its JSON file."""

    def __init__(self, vocabulary: str):
        from tokenizers import Tokenizer

        self.library = Tokenizer.from_str(vocabulary)
        self.library.no_truncation()
        self.library.no_padding()
        added = self.library.get_added_tokens_decoder().values()
        self.marks = sorted({token.content[:2] for token in added})
        bare, spaced = (self.library.encode(x, add_special_tokens=False).ids for x in ("a", "\n a"))
        self.unspaced, self.line = ("", " ") if bare == spaced else ("\0", " \n")
        self._forget()

    def _forget(self) -> None:
        self.number: dict[str, int] = {}
        self.ids = np.empty(0, np.uint32)
        self.starts = np.empty(0, np.int64)
        self.lengths = np.empty(0, np.int64)

    def _learn(self, words: list[str]) -> None:
        """Encode ``words`` and keep their ids behind those already known."""
        # A word stands behind a blank, unless it starts a line or is marked.
        found = self.library.encode(
            [w[1:] if w[:1] == "\0" else w if w[:1] == "\n" else " " + w for w in words],
            is_pretokenized=True, add_special_tokens=False)
        ids = np.array(found.ids, np.uint32)
        owners = np.array(found.word_ids, np.int64)
        lengths = np.bincount(owners, minlength=len(words)) if len(ids) else np.zeros(
            len(words), np.int64)
        self.starts = np.concatenate([self.starts, len(self.ids) + np.cumsum(lengths) - lengths])
        self.lengths = np.concatenate([self.lengths, lengths])
        self.ids = np.concatenate([self.ids, ids])
        self.number.update(zip(words, range(len(self.number), len(self.number) + len(words))))

    def _numbers(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Numbers of the words of evenly spaced texts, and where each text's words end."""
        texts = pc.binary_join_element_wise(self.unspaced, texts, "")
        texts = pc.replace_substring_regex(texts, MARKED_WORD, rf"\1 {self.unspaced}\2")
        parts = pc.split_pattern(pc.replace_substring(texts, "\n", self.line), " ")
        words = parts.flatten().dictionary_encode()
        distinct = words.dictionary.to_pylist()
        if len(self.number) > KEPT_WORDS:
            self._forget()
        unseen = [w for w in distinct if w not in self.number]
        for first in range(0, len(unseen), LEARNED_TOGETHER):
            self._learn(unseen[first:first + LEARNED_TOGETHER])
        known = np.fromiter(map(self.number.__getitem__, distinct), np.int64, len(distinct))
        ends = np.cumsum(pc.list_value_length(parts).to_numpy(zero_copy_only=False))
        return known[words.indices.to_numpy(zero_copy_only=False)], ends

    def _whole(self, texts: pa.Array) -> np.ndarray:
        """Which texts the library has to encode whole."""
        found = pc.match_substring_regex(texts, UNEVEN)
        for mark in self.marks:
            found = pc.or_(found, pc.match_substring(texts, mark))
        return found.to_numpy(zero_copy_only=False)

    def count(self, texts: pa.Array) -> np.ndarray:
        """The number of ids of each text."""
        found = []
        for slab in slabs(texts):
            whole = self._whole(slab)
            numbers, ends = self._numbers(slab.filter(pa.array(~whole)))
            after = np.concatenate([[0], np.cumsum(self.lengths[numbers])])
            counts = np.empty(len(slab), np.int64)
            counts[~whole] = np.diff(after[np.concatenate([[0], ends])])
            counts[whole] = [len(self.library.encode(slab[int(i)].as_py(), add_special_tokens=False))
                             for i in np.flatnonzero(whole)]
            found.append(counts)
        return np.concatenate(found) if found else np.empty(0, np.int64)

    def encode(self, texts: pa.Array) -> Iterator[np.ndarray]:
        """The ids of each text, in order; a null or empty text has none."""
        for slab in slabs(texts):
            whole = self._whole(slab)
            numbers, ends = self._numbers(slab.filter(pa.array(~whole)))
            lengths = self.lengths[numbers]
            ids = self.ids[ragged(self.starts[numbers], lengths)]
            after = np.concatenate([[0], np.cumsum(lengths)])[np.concatenate([[0], ends])]
            even = 0
            for i, alone in enumerate(whole):
                if alone:
                    found = self.library.encode(slab[i].as_py(), add_special_tokens=False)
                    yield np.array(found.ids, np.uint32)
                else:
                    yield ids[after[even]:after[even + 1]]
                    even += 1


_kept: dict[str, TextEncoder] = {}


def encoder(vocabulary: str) -> TextEncoder:
    """The encoder of ``vocabulary``. A worker process keeps the last one only: known words take much memory."""
    if vocabulary not in _kept:
        _kept.clear()
        _kept[vocabulary] = TextEncoder(vocabulary)
    return _kept[vocabulary]


def read_vocabulary(path: str) -> str:
    """The content of a vocabulary file, which travels to the executors with the job."""
    with open(path, encoding="utf-8") as file:
        return file.read()

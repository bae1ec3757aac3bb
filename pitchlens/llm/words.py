"""Words and word n-grams of UTF-8 texts, as 64-bit hashes in numpy arrays.

A word is a run of bytes other than ASCII white space; A-Z are lower-cased and
other letters stay as they are, which is what ``bytes.lower`` and
``bytes.split`` do.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash

#: Multiplier (2**64 over the golden ratio) that spreads word hashes before the next word is added.
SPREAD = np.uint64(0x9E3779B97F4A7C15)


class WordHashes(dict):
    """Hashes of the words met so far; forgets them when a task has met very many."""

    limit = 1 << 16

    def __missing__(self, word: bytes) -> int:
        if len(self) >= self.limit:
            self.clear()
        value = self[word] = xxhash.xxh3_64_intdigest(word)
        return value

    def of(self, words: list[bytes]) -> np.ndarray:
        return np.fromiter(map(self.__getitem__, words), np.uint64, len(words))


def small_batches(batches: Iterator[pa.RecordBatch], rows: int = 500) -> Iterator[pa.RecordBatch]:
    """The same rows, few at a time, so that a task holds few texts and their n-grams at once.

    Memory of earlier batches goes back to the system, since Python workers outlive their tasks.
    """
    for batch in batches:
        for start in range(0, batch.num_rows, rows):
            yield batch.slice(start, rows)
        del batch
        pa.default_memory_pool().release_unused()


def split_words(text: bytes | None) -> list[bytes]:
    return text.lower().split() if text else []


def ngrams(words: np.ndarray, n: int) -> np.ndarray:
    """Hashes of all runs of ``n`` words, in text order; empty when there are fewer words."""
    count = len(words) - n + 1
    if count <= 0:
        return words[:0]
    out = words[:count] ^ np.uint64(n)
    for k in range(1, n):
        out *= SPREAD
        out ^= out >> np.uint64(31)
        out += words[k:k + count]
    out *= SPREAD
    return out ^ (out >> np.uint64(32))


def all_ngrams(texts: list[np.ndarray], n: int) -> np.ndarray:
    """The runs of ``n`` words of several texts, none across two texts, repeats included."""
    if not texts:
        return np.empty(0, np.uint64)
    text_of = np.repeat(np.arange(len(texts), dtype=np.int32), [len(t) for t in texts])
    return ngrams(np.concatenate(texts), n)[text_of[:len(text_of) - n + 1] == text_of[n - 1:]]


def shingle_set(words: np.ndarray, n: int) -> np.ndarray:
    """The distinct n-grams in ascending order; a shorter text counts as one n-gram, an empty one as none."""
    return np.unique(ngrams(words, min(n, len(words)))) if len(words) else words

"""Find benchmark items in training texts, also edited or paraphrased copies of them.

The benchmark is small next to the corpus and is taken in blocks of bounded
size, each sent to every task. A first pass counts the items' word n-grams in
the corpus. The rarer ones of each item are its seeds: a text that holds one is
scored around it against the item by Smith-Waterman alignment of words. Only as
many common n-grams are left out as every copy still holds besides another one,
so a copy with changed or missing words always starts an alignment. Passages
that share too few words with the item to reach the wanted score are left out
before the alignment.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pitchlens.llm.tables import small_side, working_table
from pitchlens.llm.words import WordHashes, all_ngrams, ngrams, small_batches, split_words

LEAKS = "doc_id long, item_id long, score double, first_word long, last_word long"


@dataclass
class Items:
    """A block of benchmark items as word hashes, with the place of each of their seeds."""

    ids: list[int | None]
    words: list[np.ndarray]
    sizes: np.ndarray    # per item: number of words
    grams: np.ndarray    # ascending, repeated where items share an n-gram
    item: np.ndarray     # per n-gram: index of the item
    offset: np.ndarray   # per n-gram: its first word's place in the item
    lengths: list[int]   # the different n: items of fewer words than n are one shorter n-gram


def index_items(rows: list[tuple[int | None, bytes]], n: int) -> Items:
    """Index items by all their n-grams; an item of fewer than ``n`` words has one, all its words."""
    hashes = WordHashes()
    kept = [(i, w) for i, w in ((i, hashes.of(split_words(text))) for i, text in rows) if len(w)]
    words = [w for _, w in kept]
    grams = [ngrams(w, min(n, len(w))) for w in words]
    flat = np.concatenate([np.empty(0, np.uint64), *grams])
    item = np.repeat(np.arange(len(kept)), [len(g) for g in grams])
    offset = np.concatenate([np.empty(0, np.int64), *(np.arange(len(g)) for g in grams)])
    order = np.argsort(flat, kind="stable")
    return Items([i for i, _ in kept], words, np.array([len(w) for w in words], np.int64), flat[order], item[order],
                 offset[order], sorted({min(n, len(w)) for w in words}))


def spare_seeds(size: int, n: int, least: float) -> int:
    """How many n-grams of an item of ``size`` words every copy that scores ``least`` holds besides one more.

    A copy with k changed or missing words keeps at least least * size + k of the
    item's words, in at most k + 1 runs, and a run has n - 1 fewer n-grams than words.
    """
    changed = math.floor((1 - least) * size / 2)
    return max(0, math.ceil(least * size) - (n - 1) - max(0, n - 2) * changed - 1)


def rare_seeds(items: Items, seen: np.ndarray, n: int, least: float) -> Items:
    """Leave out the n-grams of each item that the corpus holds most often, as far as no copy is lost.

    ``seen`` counts each of ``items.grams`` in the corpus.
    """
    common_first = np.lexsort((items.grams, -seen, items.item))
    starts = np.searchsorted(items.item[common_first], np.arange(len(items.words)))
    rank = np.arange(len(common_first)) - starts[items.item[common_first]]
    spare = np.array([spare_seeds(int(size), n, least) for size in items.sizes], np.int64)
    keep = np.sort(common_first[rank >= spare[items.item[common_first]]])
    return Items(items.ids, items.words, items.sizes, items.grams[keep], items.item[keep], items.offset[keep], items.lengths)


def count_grams(grams: np.ndarray, lengths: list[int]) -> Callable:
    """A task that counts how often its texts hold each of the distinct, ascending ``grams``."""

    def task(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        hashes = WordHashes()
        seen = np.zeros(len(grams), np.int64)
        for batch in small_batches(batches):
            texts = [hashes.of(split_words(text)) for text in batch.column("text").to_pylist()]
            for n in lengths:
                held = all_ngrams(texts, n)
                at = np.searchsorted(grams, held)
                at = at[grams[np.minimum(at, len(grams) - 1)] == held]
                seen += np.bincount(at, minlength=len(grams))
        found = np.flatnonzero(seen)
        yield pa.RecordBatch.from_arrays([pa.array(found, pa.int64()), pa.array(seen[found], pa.int64())], ["at", "seen"])

    return task


def seeds_of(texts: DataFrame, items: Items, n: int, least: float) -> Items:
    """The items with their rarest n-grams only, counted over all ``texts``."""
    if not len(items.grams):
        return items
    grams, place = np.unique(items.grams, return_inverse=True)
    counts = (texts.select("text").mapInArrow(count_grams(grams, items.lengths), "at long, seen long")
              .groupBy("at").agg(F.sum("seen").alias("seen")).toArrow())    # one row an n-gram of the block at most
    seen = np.zeros(len(grams), np.int64)
    seen[counts["at"].to_numpy()] = counts["seen"].to_numpy()
    return rare_seeds(items, seen[place], n, least)


def align(items: list[np.ndarray], passages: list[np.ndarray]) -> tuple[np.ndarray, np.ndarray]:
    """Smith-Waterman scores of pairs (match 1, mismatch -1, gap -1) and where the best alignments end in the passages.

    All pairs advance together, one item word a step.
    """
    wide, long = max(map(len, passages)), max(map(len, items))
    text = np.zeros((len(items), wide), np.uint64)
    item = np.zeros((len(items), long), np.uint64)
    in_text, in_item = np.zeros(text.shape, bool), np.zeros(item.shape, bool)
    for k, (i, p) in enumerate(zip(items, passages)):
        text[k, :len(p)], in_text[k, :len(p)] = p, True
        item[k, :len(i)], in_item[k, :len(i)] = i, True
    column = np.arange(wide, dtype=np.int32)
    above = np.zeros((len(items), wide + 1), np.int32)
    best, end = np.zeros(len(items), np.int32), np.zeros(len(items), np.int64)
    for step in range(long):
        same = (text == item[:, step:step + 1]) & in_text & in_item[:, step:step + 1]
        row = np.maximum(above[:, :-1] + np.where(same, 1, -1), above[:, 1:] - 1)
        row = np.maximum.accumulate(np.maximum(row, 0) + column, axis=1) - column
        place = row.argmax(axis=1)
        top = row[np.arange(len(items)), place]
        better = top > best
        best[better], end[better] = top[better], place[better]
        above[:, 1:] = row
    return best, end


def candidates(items: Items, words: np.ndarray, most: int = 1 << 21) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """Per item that shares a seed with a text: its index and where the passages around its seeds start and end.

    Seeds whose passages overlap make one passage. At most about ``most`` pairs
    of seeds are held at once; each passage spans the whole item, so nothing is
    lost between them.
    """
    for n in items.lengths:
        grams = ngrams(words, n)
        low, high = np.searchsorted(items.grams, grams, "left"), np.searchsorted(items.grams, grams, "right")
        hits = np.flatnonzero(high > low)
        pairs = np.cumsum(high[hits] - low[hits])
        for some in np.split(hits, np.flatnonzero(np.diff(pairs // most)) + 1):
            if not len(some):
                continue
            each = high[some] - low[some]
            place = np.arange(each.sum()) - np.repeat(np.cumsum(each) - each, each) + np.repeat(low[some], each)
            item = items.item[place]
            start = np.repeat(some, each) - items.offset[place]
            order = np.lexsort((start, item))
            item, start = item[order], start[order]
            slack = items.sizes[item] // 4 + 2
            end = np.minimum(len(words), start + items.sizes[item] + slack)
            start = np.maximum(0, start - slack)
            first = np.flatnonzero(np.r_[True, (item[1:] != item[:-1]) | (start[1:] > end[:-1])])
            last = np.r_[first[1:], len(item)] - 1
            owner, start, end = item[first], start[first], end[last]
            cuts = np.flatnonzero(np.diff(owner)) + 1
            yield from zip(owner[np.r_[0, cuts]].tolist(), np.split(start, cuts), np.split(end, cuts))


def passages(item: np.ndarray, words: np.ndarray, starts: np.ndarray, ends: np.ndarray, least: float) -> Iterator[tuple[int, int]]:
    """Cut long passages into pieces that overlap by more than the item can span; yield those that can score ``least``.

    A score is at most the number of words in the piece that the item holds too,
    and at most the number of the item's words that the piece holds.
    """
    half = 2 * len(item) + 8
    pieces = np.maximum(1, -((half - (ends - starts)) // half))
    number = np.arange(pieces.sum()) - np.repeat(np.cumsum(pieces) - pieces, pieces)
    start = np.repeat(starts, pieces) + number * half
    end = np.minimum(np.repeat(ends, pieces), start + 2 * half)
    if len(start) > 4:
        low, high = starts[0], ends[-1]
        shared = np.r_[0, np.cumsum(np.isin(words[low:high], item))]
        able = shared[end - low] - shared[start - low] >= least * len(item)
        start, end = start[able], end[able]
    for low, high in zip(start.tolist(), end.tolist()):
        if np.isin(item, words[low:high]).mean() >= least:
            yield low, high


def find_items(items: Items, least: float, cells: int = 1 << 20) -> Callable:
    """A task that aligns its texts with the items they share seeds with, ``cells`` passage words at a time."""

    def task(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        hashes = WordHashes()
        waiting, size = [], 0
        for batch in small_batches(batches):
            for doc_id, text in zip(batch.column("doc_id").to_pylist(), batch.column("text").to_pylist()):
                words = hashes.of(split_words(text))
                for item, starts, ends in candidates(items, words):
                    for start, end in passages(items.words[item], words, starts, ends, least):
                        waiting.append((doc_id, item, start, words[start:end]))
                        size += end - start
                if size >= cells:
                    yield score(waiting)
                    waiting, size = [], 0
        yield score(waiting)

    def score(waiting: list[tuple]) -> pa.RecordBatch:
        found = []
        waiting.sort(key=lambda w: len(w[3]))
        while waiting:
            some = waiting[-max(1, cells // (len(waiting[-1][3]) + 1)):]
            del waiting[-len(some):]
            wanted = [items.words[w[1]] for w in some]
            best, end = align(wanted, [w[3] for w in some])
            share = best / np.array([len(w) for w in wanted])
            hits = np.flatnonzero(share >= least)
            if len(hits):
                # aligned backwards from its end, a match ends where it starts
                _, back = align([wanted[k][::-1] for k in hits], [some[k][3][:end[k] + 1][::-1] for k in hits])
                found += [(some[k][0], items.ids[some[k][1]], float(share[k]), some[k][2] + int(end[k] - b),
                           some[k][2] + int(end[k])) for k, b in zip(hits, back)]
        types = [pa.int64(), pa.int64(), pa.float64(), pa.int64(), pa.int64()]
        columns = list(zip(*found)) or [()] * 5
        return pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(columns, types)],
                                          ["doc_id", "item_id", "score", "first_word", "last_word"])

    return task


def blocks(benchmark: DataFrame, size: int) -> Iterator[list[tuple[int | None, bytes]]]:
    """The benchmark's distinct (id, text) rows in lists of about ``size`` bytes of text."""
    block, held = [], 0
    for item_id, text in benchmark.distinct().toLocalIterator():
        block.append((item_id, bytes(text)))
        held += len(text)
        if held >= size:
            yield block
            block, held = [], 0
    if block:
        yield block


def find_leaks(documents: DataFrame, benchmark: DataFrame, n: int = 3, least: float = 0.5,
               block_bytes: int = 4 << 20) -> DataFrame:
    """Benchmark items found in documents: ``doc_id``, ``item_id``, ``score`` and the matching span of words.

    Needs ``doc_id`` and ``text`` of the documents, ``item_id`` and ``text`` of
    the benchmark; other columns are ignored. ``score`` is the alignment score
    (a matching word +1, a changed, added or missing word -1) over the item's
    length, 1 for a verbatim copy; pairs of at least ``least`` are returned,
    each with its best passage. Documents without a leak have no row.

    Null and empty texts match nothing. An item of fewer than ``n`` words is
    found where a text holds all of it in a row. With the default ``n`` and
    ``least``, a copy with changed or missing words is always found, but one that
    only has words put in between, nearly one after every second word, may not be.
    Repeated documents give repeated findings only where their ids differ. The
    benchmark is processed in blocks of about ``block_bytes`` of text, with two
    passes over the documents each: one counts n-grams, one finds the items.
    """
    spark = documents.sparkSession
    texts = documents.select(F.col("doc_id").cast("long"), F.col("text").cast("binary").alias("text"))
    tests = benchmark.where("text is not null").select(F.col("item_id").cast("long"), F.col("text").cast("binary"))
    found = spark.createDataFrame([], LEAKS)
    for block in blocks(tests, block_bytes):
        items = seeds_of(texts, index_items(block, n), n, least)
        found = found.unionByName(working_table(texts.mapInArrow(find_items(items, least), LEAKS), "leaks"))
    best = F.max_by(F.struct("score", "first_word", "last_word"),
                    F.struct("score", -F.col("first_word"), -F.col("last_word"))).alias("best")
    return found.groupBy("doc_id", "item_id").agg(best).select("doc_id", "item_id", "best.*")


def without_leaks(documents: DataFrame, benchmark: DataFrame, **options) -> DataFrame:
    """The documents in which no benchmark item was found, with all their columns.

    Needs ``text``, and reads ``documents`` several times, so it should be a
    stored table. Whether a row leaks depends on its text alone, so rows are
    matched by a 64-bit hash of it; null and repeated ids do no harm.
    """
    text_hash = F.xxhash64("text")
    found = find_leaks(documents.select(text_hash.alias("doc_id"), "text"), benchmark, **options)
    leaked = working_table(found.select(F.col("doc_id").alias("hash")).distinct(), "leaked")
    rows = documents.select(F.struct("*").alias("row"), text_hash.alias("hash"))
    return rows.join(small_side(leaked), "hash", "left_anti").select("row.*")

"""Score texts with a bigram model whose counts lie in a log-frequency Bloom filter.

A count c is stored as its level, floor(log2 c) + 1, by inserting the n-gram
once for every level up to its own; a reader probes level after level until one
is missing. The filter takes some 12 bits a level and grows with the corpus. It
is built in slices by separate tasks and broadcast to score every text, in
blocks of bounded size that are probed one after the other.

The result also carries the exact unigram score of each text, from a table of
all word counts: frequent words are looked up in a bounded broadcast table, the
rest in a join.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import xxhash
from pyspark import Broadcast, TaskContext
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pitchlens.llm.tables import working_table
from pitchlens.llm.words import SPREAD, WordHashes, ngrams, small_batches, split_words

#: Marks of a text's borders; white space is never a word.
START, END = (np.uint64(xxhash.xxh3_64_intdigest(mark)) for mark in (b"\n", b" "))

SLICE_BITS = 1 << 20
HASHES = 8


def sequence(hashes: WordHashes, text: bytes | None) -> np.ndarray:
    """START, the text's words, END."""
    return np.concatenate([[START], hashes.of(split_words(text)), [END]]).astype(np.uint64)


def tokens_and_pairs(texts: list[np.ndarray]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Of joined sequences: all tokens (words and ends), the token before each, and the hash of the two."""
    joined = np.concatenate(texts) if texts else np.empty(0, np.uint64)
    starts = np.cumsum([0, *map(len, texts)])[:-1]
    token = np.ones(len(joined), bool)
    token[starts] = False
    at = np.flatnonzero(token)
    return joined[at], joined[at - 1], ngrams(joined, 2)[at - 1]


def count_grams(chunk: int = 1 << 22) -> Callable:
    """A task that counts the words and word pairs of its texts, ``chunk`` tokens at a time."""

    def task(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        hashes, texts, held = WordHashes(), [], 0
        for batch in small_batches(batches):
            for text in batch.column("text").to_pylist():
                texts.append(sequence(hashes, text))
                held += len(texts[-1])
                if held >= chunk:
                    yield from count(texts)
                    texts, held = [], 0
        yield from count(texts)

    def count(texts: list[np.ndarray]) -> Iterator[pa.RecordBatch]:
        tokens, _, pairs = tokens_and_pairs(texts)
        for words, grams in ((1, tokens), (2, pairs)):
            found, seen = np.unique(grams, return_counts=True)
            yield pa.RecordBatch.from_arrays(
                [pa.array(np.full(len(found), words, np.int8)), pa.array(found.view(np.int64)), pa.array(seen)],
                ["words", "gram", "seen"])

    return task


def bit_places(grams: np.ndarray, level: int) -> Iterator[np.ndarray]:
    """The bits, within their slice, that a gram has at a level."""
    first = (grams ^ np.uint64(level)) * SPREAD
    first ^= first >> np.uint64(29)
    first *= SPREAD
    step = (first >> np.uint64(40)) | np.uint64(1)
    for k in range(HASHES):
        yield ((first >> np.uint64(8)) + np.uint64(k) * step) & np.uint64(SLICE_BITS - 1)


def fill_slice(table: pa.Table) -> pa.Table:
    """The bits of one slice, from its grams with the highest level to insert."""
    bits = np.zeros(SLICE_BITS, bool)
    grams, high = table.column("gram").to_numpy().view(np.uint64), table.column("level").to_numpy()
    for level in range(1, int(high.max()) + 1):
        for places in bit_places(grams[level <= high], level):
            bits[places] = True
    return pa.table({"slice": table.column("slice")[:1], "bits": pa.array([np.packbits(bits).tobytes()], pa.binary())})


def probe(bits: np.ndarray, slices: np.ndarray, grams: np.ndarray) -> np.ndarray:
    """Each gram's level in its slice of a block, 0 when it isn't there."""
    base = slices.astype(np.uint64) * np.uint64(SLICE_BITS)
    levels, level, left = np.zeros(len(grams), np.int64), 1, np.arange(len(grams))
    while len(left):
        places = bit_places(grams[left], level)
        present = np.ones(len(left), bool)
        for place in places:
            at = np.flatnonzero(present)
            bit = base[left[at]] + place[at]
            present[at] = (bits[bit >> np.uint64(3)] >> (np.uint64(7) - (bit & np.uint64(7))).astype(np.uint8)) & 1
        left = left[present]
        levels[left] = level
        level += 1
    return levels


@dataclass
class Filter:
    """The broadcast filter: ``slices`` in all, ``each`` of them in a block."""

    blocks: list[Broadcast]
    slices: int
    each: int

    def read_levels(self, grams: np.ndarray) -> np.ndarray:
        """Each gram's level, 0 when it isn't there. Of several blocks, one at a time is in memory."""
        home, levels = grams.view(np.int64) % self.slices, np.zeros(len(grams), np.int64)
        for k in range(len(self.blocks)):
            at = np.flatnonzero(home // self.each == k)
            levels[at] = probe(self.bits(k), home[at] - k * self.each, grams[at])
        return levels

    def bits(self, k: int) -> np.ndarray:
        block = self.blocks[k]
        path = getattr(block, "_path", None)
        # value would stay in memory as long as the Python worker lives
        return np.frombuffer(block.load_from_path(path) if path and len(self.blocks) > 1 else block.value, np.uint8)


def build_filter(counts: DataFrame, keys: int, block_bytes: int) -> Filter:
    """Insert the stored ``counts`` (``gram``, ``level``), ``keys`` levels in all, and broadcast the blocks."""
    slices, each = int(keys * HASHES / np.log(2) / SLICE_BITS) + 1, max(1, block_bytes * 8 // SLICE_BITS)
    filled = working_table(counts.select(F.pmod("gram", F.lit(slices)).alias("slice"), "gram", "level")
                           .groupBy("slice").applyInArrow(fill_slice, "slice long, bits binary"), "language-filter")
    blocks, size = [], SLICE_BITS // 8
    for first in range(0, slices, each):
        bits = bytearray(min(each, slices - first) * size)
        for r in filled.where(F.col("slice").between(first, first + each - 1)).toLocalIterator():
            bits[(r.slice - first) * size:(r.slice - first + 1) * size] = r.bits
        blocks.append(counts.sparkSession.sparkContext.broadcast(bits))
    return Filter(blocks, slices, each)


def score_texts(stored: Filter, means: np.ndarray, total: float, distinct: int, share: float, common: np.ndarray,
                common_seen: np.ndarray, chunk: int = 1 << 20) -> Callable:
    """A task that scores texts by the filter and adds up what the table of common words says, ``chunk`` tokens at a time.

    ``means[words, level]`` is the mean count of the grams of a level.
    """

    def task(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        hashes, texts, columns, held = WordHashes(), [], [], 0
        row = TaskContext.get().partitionId() << 36
        for batch in small_batches(batches):
            texts += [sequence(hashes, text) for text in batch.column("text").to_pylist()]
            columns.append(batch.select(["doc_id", "trains"]))
            held += sum(map(len, texts[-batch.num_rows:]))
            if held >= chunk:
                yield score(row, texts, pa.Table.from_batches(columns))
                row += len(texts)
                texts, columns, held = [], [], 0
        if texts:
            yield score(row, texts, pa.Table.from_batches(columns))

    def score(row: int, texts: list[np.ndarray], columns: pa.Table) -> pa.RecordBatch:
        tokens, before, pairs = tokens_and_pairs(texts)
        ends = np.cumsum([len(s) - 1 for s in texts])
        starts = ends - [len(s) - 1 for s in texts]
        # frequent words have the most levels to probe, so each different word is looked up once
        words, word_at = np.unique(tokens, return_inverse=True)
        different, pair_at = np.unique(pairs, return_inverse=True)
        levels = stored.read_levels(np.concatenate([words, different]))
        seen, pair_seen = means[1, levels[:len(words)]][word_at], means[2, levels[len(words):]][pair_at]
        context = np.empty_like(seen)
        context[1:] = seen[:-1]
        context[starts] = seen[ends - 1]  # as many texts start as end
        alone = (seen + 0.5) / (total + 0.5 * (distinct + 1))
        after = np.minimum(pair_seen / np.maximum(context, 1), 1)
        scores = np.add.reduceat(np.log10(share * after + (1 - share) * alone), starts)
        known, logs = np.zeros(len(tokens), bool), np.zeros(len(tokens))
        if len(common):
            place = np.minimum(np.searchsorted(common, words), len(common) - 1)
            found = common[place] == words
            known = found[word_at]
            logs = np.where(found, np.log10(common_seen[place] + 0.5), 0)[word_at]
        rest = np.concatenate([[0], np.cumsum(~known)])[np.append(starts, len(tokens))]
        return pa.RecordBatch.from_arrays(
            [pa.array(row + np.arange(len(texts))), *(c.combine_chunks() for c in columns.columns),
             pa.array(ends - starts), pa.array(scores), pa.array(np.add.reduceat(logs, starts)),
             pa.array(np.add.reduceat(known.astype(np.int64), starts)),
             pa.ListArray.from_arrays(pa.array(rest, pa.int32()), pa.array(tokens[~known].view(np.int64)))],
            ["row", "doc_id", "trains", "n_tokens", "score", "common_sum", "common_known", "rare"])

    return task


SCORED = ("row long, doc_id long, trains boolean, n_tokens long, score double, common_sum double, common_known long, "
          "rare array<long>")


def score_language(documents: DataFrame, trains: Column, share: float = 0.1, most_bytes: int = 256 << 20,
                   common_words: int = 1 << 18) -> DataFrame:
    """Log10 probabilities of all texts under a model learnt from the rows where ``trains`` holds.

    Needs ``doc_id`` and ``text``; other columns are ignored. Returns ``doc_id``,
    ``trains``, ``n_tokens`` (words and one end), ``n_known`` (tokens that occur
    in training), ``train_tokens``, ``base_score`` (exact unigram counts with 0.5
    added) and ``score`` (the bigram model). Null and empty texts are an end alone.
    A null ``trains`` is false. Without training rows every token is unknown.

    ``share`` is the weight of the pair counts against the single counts.
    ``most_bytes`` bounds the part of the filter that a task holds at once, and
    ``common_words`` says how many words are broadcast and not joined; neither
    changes the result.
    """
    spark = documents.sparkSession
    rows = documents.select(F.col("doc_id").cast("long"), F.coalesce(trains, F.lit(False)).alias("trains"),
                            F.col("text").cast("binary").alias("text"))
    level = F.floor(F.log2("seen") + 1e-9).cast("int") + 1
    counts = working_table(rows.where("trains").select("text").mapInArrow(count_grams(), "words byte, gram long, seen long")
                           .groupBy("words", "gram").agg(F.sum("seen").alias("seen"))
                           .withColumn("level", level), "language-counts")
    summary = {(r.words, r.level): r for r in counts.groupBy("words", "level").agg(
        F.count("*").alias("grams"), F.sum("seen").alias("seen")).collect()}
    total = sum(r.seen for r in summary.values() if r.words == 1)
    distinct = sum(r.grams for r in summary.values() if r.words == 1)
    means = np.zeros((3, 66))
    for (words, at), r in summary.items():
        means[words, at] = r.seen / r.grams
    for words in (1, 2):  # a false hit may read a level that no gram has
        for at in range(1, 66):
            means[words, at] = means[words, at] or means[words, at - 1]

    stored = build_filter(counts, sum(r.grams * at for (_, at), r in summary.items()), most_bytes)

    singles = counts.where("words = 1").select("gram", "seen")
    common = singles.orderBy(F.desc("seen"), "gram").limit(common_words).toArrow()
    gram = common.column("gram").to_numpy().view(np.uint64)
    order = np.argsort(gram)
    task = score_texts(stored, means, total, distinct, share, gram[order], common.column("seen").to_numpy()[order])
    scored = working_table(rows.mapInArrow(task, SCORED), "language-scores")
    rare = (scored.select("row", F.explode("rare").alias("gram")).join(singles, "gram", "left").groupBy("row")
            .agg(F.sum(F.log10(F.coalesce("seen", F.lit(0)) + 0.5)).alias("rare_sum"), F.count("seen").alias("rare_known")))
    all_logs = F.col("common_sum") + F.coalesce("rare_sum", F.lit(0.0))
    return scored.drop("rare").join(rare, "row", "left").select(
        "doc_id", "trains", "n_tokens", (F.col("common_known") + F.coalesce("rare_known", F.lit(0))).alias("n_known"),
        F.lit(total).cast("long").alias("train_tokens"),
        (all_logs - F.col("n_tokens") * F.lit(float(np.log10(total + 0.5 * (distinct + 1))))).alias("base_score"), "score")

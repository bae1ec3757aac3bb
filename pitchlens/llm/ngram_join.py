"""Join documents whose sets of word n-grams are similar, exactly, and number the groups that the links form.

Two sets with a Jaccard similarity of at least t share one of their first
elements (their prefixes) in any common order, so only documents with a common
prefix element are compared. N-grams that many documents hold come last in the
order, which keeps license lines and other repeated passages out of the
prefixes. Documents with the same prefix and size form one group; groups are
matched first and expanded into their members for verification.

A group of near copies would give a pair for every two members. Each prefix
element's list of documents is therefore compared with a few of its members at
a time; documents that got linked count as one from then on, and a list is
finished when it holds one component or every member has been compared.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from hashlib import blake2b

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from pitchlens.llm.tables import few_texts_at_once, join_frequent, small_side, temporary_table, working_table
from pitchlens.llm.words import WordHashes, all_ngrams, shingle_set, small_batches, split_words

#: A group's id is a hash of its prefix with the size of its sets, up to ``MOST``, in the lowest bits.
SIZE_BITS = 24
MOST = (1 << SIZE_BITS) - 1

SETS = "doc_id long, n_shingles long, set_id binary, group_id long, prefix array<long>"


def set_digest(shingles: np.ndarray) -> bytes:
    """128 bits that name a set of shingles: equal sets have equal digests."""
    return blake2b(shingles.tobytes(), digest_size=16).digest()


def prefix_size(size: int, percent: int) -> int:
    """How many first elements of a set of ``size`` contain one of every partner's first elements."""
    return size - -(-percent * size // 100) + 1


def repeated_shingles(n: int, chunk: int = 1 << 21) -> Callable:
    """A task that counts shingles over its different texts, ``chunk`` words at a time, and returns the repeated ones."""

    def task(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        hashes, texts, held = WordHashes(), {}, 0
        for batch in small_batches(batches):
            for text in batch.column("text").to_pylist():
                digest = blake2b(text or b"", digest_size=16).digest()
                if digest not in texts:
                    texts[digest] = hashes.of(split_words(text))
                    held += len(texts[digest])
                if held >= chunk:
                    yield count(texts)
                    texts, held = {}, 0
        yield count(texts)

    def count(texts: dict[bytes, np.ndarray]) -> pa.RecordBatch:
        shingles = all_ngrams(list(texts.values()), n)
        shingles.sort()
        again, times = np.unique(shingles[1:][shingles[1:] == shingles[:-1]], return_counts=True)
        return pa.RecordBatch.from_arrays([pa.array(again.view(np.int64)), pa.array(times + 1)], ["shingle", "seen"])

    return task


def describe_sets(n: int, percent: int, seen: np.ndarray) -> Callable:
    """A task that names each text's set and group, and gives the group's prefix with its first member.

    ``seen`` tells how often the shingles of each hash slot repeat; rarer ones come first in the order.
    """

    def task(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        hashes, met = WordHashes(), set()
        for batch in small_batches(batches):
            sizes, names, groups, prefixes = [], [], [], []
            for text in batch.column("text").to_pylist():
                shingles = shingle_set(hashes.of(split_words(text)), n)
                order = np.argsort(seen[shingles & np.uint64(len(seen) - 1)], kind="stable")
                prefix = shingles[order][:prefix_size(len(shingles), percent)]
                digest = int.from_bytes(blake2b(prefix.tobytes(), digest_size=5).digest(), "little") - (1 << 39)
                group = (digest << SIZE_BITS) | min(len(shingles), MOST)
                sizes.append(len(shingles))
                names.append(set_digest(shingles))
                groups.append(group)
                prefixes.append(None if group in met else prefix.view(np.int64))
                met.add(group)
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), pa.array(sizes, pa.int64()), pa.array(names, pa.binary()),
                 pa.array(groups, pa.int64()), pa.array(prefixes, pa.list_(pa.int64()))],
                ["doc_id", "n_shingles", "set_id", "group_id", "prefix"])
            if len(met) > 1 << 20:
                met.clear()

    return task


def load_sets(n: int, sketch: bool) -> Callable:
    """A task that returns the sets of its texts whose set has the expected name.

    A set is its shingles, or for a ``sketch`` their last 16 bits.
    """

    def task(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        hashes = WordHashes()
        for batch in small_batches(batches):
            names, sizes, sets = [], [], []
            for text, wanted in zip(batch.column("text").to_pylist(), batch.column("set_id").to_pylist()):
                shingles = shingle_set(hashes.of(split_words(text)), n)
                if set_digest(shingles) == wanted:
                    names.append(wanted)
                    sizes.append(len(shingles))
                    sets.append(np.unique(shingles.astype(np.uint16)).view(np.int16) if sketch else shingles.view(np.int64))
            yield pa.RecordBatch.from_arrays(
                [pa.array(names, pa.binary()), pa.array(sizes, pa.int32()), pa.array(sets, pa.list_(pa.int16() if sketch else pa.int64()))],
                ["set_id", "size", "items"])

    return task


def connect(links: DataFrame, name: str = "components") -> DataFrame:
    """``node`` and ``component`` (the smallest node reachable) from links ``a``, ``b``.

    Every round, each node takes the smallest label among its neighbours' and
    then the label of that label, so chains shorten quickly.
    """
    both = working_table(links.select("a", "b").unionByName(links.select(F.col("b").alias("a"), F.col("a").alias("b")))
                         .distinct(), name)
    labels = working_table(both.groupBy("a").agg(F.least("a", F.min("b")).alias("component"))
                           .withColumnRenamed("a", "node"), name)
    while True:
        near = (both.join(labels.select(F.col("node").alias("b"), "component"), "b")
                .groupBy(F.col("a").alias("node")).agg(F.min("component").alias("near")))
        lower = labels.join(near, "node").select("node", "component", F.least("component", "near").alias("lower"))
        ahead = labels.select(F.col("node").alias("lower"), F.col("component").alias("jump"))
        lowest = F.least("lower", "jump")
        moved = working_table(lower.join(ahead, "lower", "left").select(
            "node", lowest.alias("component"), (lowest < F.col("component")).alias("moved")), name)
        labels = moved.select("node", "component")
        if not moved.where("moved").limit(1).count():
            return labels


def match_groups(sets: DataFrame, percent: int) -> DataFrame:
    """The prefix elements that two or more groups hold, with the group that comes first for each element.

    ``at`` is an element's place in the group's order. ``fits`` tells whether row and first group can overlap enough, ``more``
    whether the element has a third group, so that pairs remain to be compared.
    """
    holders = Window.partitionBy("key")
    rows = (sets.where("prefix is not null").select("group_id", F.posexplode("prefix").alias("at", "key"))
            .select("key", "group_id", "at").withColumn("first", F.min(F.struct("at", "group_id")).over(holders))
            .withColumn("last", F.max(F.struct("at", "group_id")).over(holders)).where("first <> last"))
    other = F.when(F.col("group_id") != F.col("first.group_id"), F.col("group_id"))
    fits = can_overlap(F.col("at"), size_of("group_id"), F.col("first.at"), size_of("first.group_id"), percent)
    return (rows.withColumn("more", F.min(other).over(holders) < F.max(other).over(holders))
            .where(other.isNotNull())
            .select("key", "group_id", "at", F.col("first.group_id").alias("first"), fits.alias("fits"), "more"))


def size_of(group_id: str) -> Column:
    return F.col(group_id).bitwiseAND(F.lit(MOST))


def can_overlap(at: Column, size: Column, other_at: Column, other_size: Column, percent: int) -> Column:
    """Whether the elements from a common one on suffice for the needed overlap.

    A similar pair passes at its first common element. Sizes that a group id can't hold always pass.
    """
    enough = F.least(size - at, other_size - other_at) * (100 + percent) >= percent * (size + other_size)
    return enough | (F.greatest(size, other_size) >= MOST)


def expand_groups(matches: DataFrame, distinct: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Pairs of sets to verify, and lists of sets that are yet to be compared.

    Groups of one set give pairs. Groups of several sets become lists, by
    themselves and with each group that they match, and so do elements of three
    and more groups. A list has ``key``, ``set_id``, ``size`` and ``at``.
    """
    columns = ["key", "set_id", "size", "at"]
    members = distinct.withColumn("sets", F.count("*").over(Window.partitionBy("group_id")))
    members = working_table(members.select("group_id", "set_id", "size", "sets"), "ngram-members")
    pairs = working_table(matches.where("fits").select(F.least("group_id", "first").alias("a"),
                                                       F.greatest("group_id", "first").alias("b")).distinct(), "ngram-pairs")
    single = members.where("sets = 1")
    alone = (pairs.join(single.select(F.col("group_id").alias("a"), F.col("set_id").alias("of_a")), "a")
             .join(single.select(F.col("group_id").alias("b"), F.col("set_id").alias("of_b")), "b")
             .select(F.col("of_a").alias("a"), F.col("of_b").alias("b")))
    crowded = members.where("sets > 1")
    names = crowded.select("group_id").distinct()
    mixed = (pairs.join(names.withColumnRenamed("group_id", "a"), "a", "left_semi")
             .unionByName(pairs.join(names.withColumnRenamed("group_id", "b"), "b", "left_semi")).distinct())
    lists = (matches.where("more").select("key", "group_id", "at").distinct()
             .unionByName(mixed.select(F.xxhash64("a", "b").alias("key"), F.explode(F.array("a", "b")).alias("group_id"),
                                       F.lit(0).alias("at")))
             .join(members, "group_id").select(columns)
             .unionByName(crowded.select(F.col("group_id").alias("key"), "set_id", "size", F.lit(0).alias("at"))))
    return alone, lists


def unfinished(lists: DataFrame, components: DataFrame | None) -> DataFrame:
    """The lists that still hold several components, their members in the order in which they are compared.

    Members whose order starts with few rare elements come first: they are
    closest to the middle of a group of near copies.
    """
    if components is None:
        lists = lists.withColumn("component", F.col("set_id"))
    else:
        lists = (lists.join(components.withColumnRenamed("node", "set_id"), "set_id", "left")
                 .withColumn("component", F.coalesce("component", "set_id")))
    members = Window.partitionBy("key")
    return (lists.withColumn("low", F.min("component").over(members))
            .withColumn("high", F.max("component").over(members)).where("low < high")
            .withColumn("place", F.row_number().over(members.orderBy("at", "set_id")))
            .drop("low", "high"))


def next_pairs(lists: DataFrame, width: int, percent: int) -> DataFrame:
    """Pairs of each list's first ``width`` members with all later ones of other components.

    Pairs that can't overlap enough from the key on are left out.
    """
    first = lists.where(F.col("place") <= width).select(
        "key", *[F.col(c).alias(f"first_{c}") for c in ("set_id", "size", "at", "component", "place")])
    fits = can_overlap(F.col("at"), F.col("size"), F.col("first_at"), F.col("first_size"), percent)
    return (lists.join(first, "key")
            .where(F.col("first_place") < F.col("place")).where(F.col("first_component") != F.col("component"))
            .where(fits)
            .select(F.least("set_id", "first_set_id").alias("a"), F.greatest("set_id", "first_set_id").alias("b"))
            .distinct())


def verify(pairs: DataFrame, distinct: DataFrame, texts: DataFrame, n: int, percent: int) -> DataFrame:
    """The pairs whose sets are similar enough.

    Sketches, a quarter of the sets' size, rule out most pairs first: common
    shingles have common sketch values, so two sets can share no more than those
    and the shingles that lost their own value. Only the texts of the pairs that are
    left are read into whole sets.
    """

    def compare(some: DataFrame, sketch: bool) -> DataFrame:
        members = working_table(some.select(F.explode(F.array("a", "b")).alias("set_id")).distinct()
                                .join(distinct.select("set_id", F.col("smallest").alias("id")), "set_id"), "ngram-members")
        sets = (texts.join(small_side(members), F.col("doc_id").eqNullSafe(F.col("id"))).select("text", "set_id")
                .mapInArrow(load_sets(n, sketch), f"set_id binary, size int, items array<{'short' if sketch else 'long'}>"))
        with temporary_table(sets, "ngram-known") as known:
            both = some
            for side in ("a", "b"):
                both = both.join(known.select(F.col("set_id").alias(side), F.struct("size", "items").alias(f"of_{side}")), side)
            lost = F.least(*[F.col(f"of_{side}.size") - F.size(f"of_{side}.items") for side in ("a", "b")])
            common = F.size(F.array_intersect("of_a.items", "of_b.items")) + lost
            enough = common * (100 + percent) >= percent * (F.col("of_a.size") + F.col("of_b.size"))
            return working_table(both.where(enough).select("a", "b"), "ngram-links")

    return compare(compare(pairs, sketch=True), sketch=False)


def link_similar(documents: DataFrame, n: int = 5, percent: int = 75, slots: int = 1 << 22) -> DataFrame:
    """One row per document: ``doc_id``, ``n_shingles`` and ``component_id``.

    Needs ``doc_id`` and ``text``; other columns are ignored. A document's set
    holds its distinct runs of ``n`` words, or the whole text as one run when it
    is shorter. Documents are linked when the Jaccard similarity of their sets is at
    least ``percent`` / 100; ``component_id`` is the smallest id that links lead
    to, the document's own included. Null and empty texts have no shingles and
    stay alone. Rows with a null id take part; a component of null ids only has
    a null id.

    All shingles that repeat are ordered by how often they do, counted in
    ``slots`` (a power of two) by hash. Where slots are shared, more comparisons are made; the result is the same.
    """
    texts = documents.select(F.col("doc_id").cast("long"), F.col("text").cast("binary").alias("text"))
    with few_texts_at_once(documents.sparkSession):
        slot = F.col("shingle").bitwiseAND(F.lit(slots - 1)).cast("int").alias("slot")
        counts = (texts.select("text").mapInArrow(repeated_shingles(n), "shingle long, seen long")
                  .groupBy(slot).agg(F.least(F.sum("seen"), F.lit(2**31 - 1)).cast("int").alias("seen")).toArrow())
    seen = np.zeros(slots, np.int32)
    seen[counts.column("slot").to_numpy()] = counts.column("seen").to_numpy()
    with temporary_table(texts.mapInArrow(describe_sets(n, percent, seen), SETS), "ngram-prefixes") as described:
        sets = working_table(described.drop("prefix"), "ngram-sets")
        matches = working_table(match_groups(described, percent), "ngram-matches")
    distinct = working_table(sets.where("n_shingles > 0").groupBy("set_id").agg(
        F.min("doc_id").alias("smallest"), F.count("*").alias("copies"),
        F.first("group_id").alias("group_id"), F.first("n_shingles").alias("size")), "ngram-sets")
    pairs, lists = expand_groups(matches, distinct)
    components, width = None, 2
    while True:
        links = verify(working_table(pairs, "ngram-pairs"), distinct, texts, n, percent)
        if links.limit(1).count():
            if components is not None:
                links = links.unionByName(components.select(F.col("node").alias("a"), F.col("component").alias("b")))
            components = connect(links)
        lists = working_table(unfinished(lists, components), "ngram-lists")
        if not lists.limit(1).count():
            break
        pairs = next_pairs(lists, width, percent)
        lists = lists.where(F.col("place") > width).select("key", "set_id", "size", "at")
        width *= 16
    if components is None:
        components = distinct.select(F.col("set_id").alias("node"), F.col("set_id").alias("component")).limit(0)
    named = (distinct.join(components, F.col("set_id") == F.col("node"), "left")
             .withColumn("component", F.coalesce("component", "set_id")))
    smallest = named.groupBy("component").agg(F.min("smallest").alias("component_id"))
    ids = working_table(named.join(smallest, "component").select("set_id", "copies", "component_id"), "ngram-components")
    full = join_frequent(sets.where("n_shingles > 0").select("doc_id", "n_shingles", "set_id"), ids, "set_id", "copies")
    return (full.select("doc_id", "n_shingles", "component_id")
            .unionByName(sets.where("n_shingles = 0").select("doc_id", "n_shingles", F.col("doc_id").alias("component_id"))))


def keep_one_of_similar(documents: DataFrame, **options) -> DataFrame:
    """The documents without those that links lead from to an earlier row, so one of every group stays.

    Needs ``text``; all columns are kept. Rows are told apart by their place in
    the table, so null and repeated ids do no harm. Texts without words stay.
    """
    rows = working_table(documents.select(F.monotonically_increasing_id().alias("place"), F.struct("*").alias("row")),
                         "ngram-rows")
    linked = link_similar(rows.select(F.col("place").alias("doc_id"), F.col("row.text").alias("text")), **options)
    later = working_table(linked.where("doc_id <> component_id").select(F.col("doc_id").alias("place")), "ngram-later")
    return rows.join(small_side(later), "place", "left_anti").select("row.*")

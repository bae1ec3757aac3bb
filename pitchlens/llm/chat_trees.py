"""Format conversations for training, with turns that several of them begin with written and trained on once.

Conversations are sorted by the digests of their turns, so that those with the
same beginning are neighbours: that order walks their prefix tree depth first.
A conversation adds only the turns that it doesn't share with the one before
it. A pack is a run of such neighbours, bounded in size; it holds a tree of
turns as one stream of tokens. Every turn knows its first position in its own
conversation and which stretches of the stream its tokens may attend to: those
of its ancestors, besides the earlier tokens of the turn itself.
"""

from __future__ import annotations

import hashlib
import os
import re
from collections.abc import Iterator
from functools import lru_cache

import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pitchlens.llm.tables import few_texts_at_once, small_side, working_table
from pitchlens.llm.token_lengths import encoder

#: A turn is OPEN, role, newline, text, CLOSE; END closes a conversation.
OPEN, CLOSE, END = "[INST]", "[/INST]", "</s>"
#: A control string inside a text has a backslash after its first character, or one more than it had.
ESCAPE = re.compile(r"([\[<]\\*)(?=/?INST\]|/s>)")
UNESCAPE = re.compile(r"([\[<]\\*)\\(?=/?INST\]|/s>)")

NODE = ("pack long, node long, depth long, tokens array<int>, start long, position long, "
        "ancestors array<struct<start: long, end: long>>, loss_start long, loss_end long")


def escape(text: str) -> str:
    return ESCAPE.sub(r"\1\\", text)


def unescape(text: str) -> str:
    return UNESCAPE.sub(r"\1", text)


def escape_role(role: str) -> str:
    return escape(role.replace("\\", r"\\").replace("\n", r"\n"))


def unescape_role(role: str) -> str:
    return re.sub(r"\\(.)", lambda m: "\n" if m[1] == "n" else m[1], unescape(role))


def tokenizer(ranks_file: str | None) -> bytes:
    """The ranks file, by default ``byte_bpe_50k.tiktoken`` in the folder that TOKENIZER_DIR names."""
    with open(ranks_file or os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken"), "rb") as file:
        return file.read()


def prepared(turns: DataFrame) -> DataFrame:
    """The turns with empty strings for nulls, and a digest that also orders turns with the same number."""
    empty = F.lit("")
    rows = turns.select("conv_id", F.col("turn").cast("long").alias("turn"), F.coalesce("role", empty).alias("role"),
                        F.coalesce("text", empty).alias("text"))
    return rows.withColumn("digest", F.unhex(F.md5(F.concat_ws("\n", F.length("role"), "role", "text").cast("binary"))))


def in_order(*first: str) -> list:
    return [*first, F.col("turn").asc_nulls_first(), "digest"]


def join_paths(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The digests and sizes of every conversation's sorted turns. Memory: a batch, and 24 bytes per turn of one conversation."""
    names, kind = ["conv_id", "path", "sizes"], None
    held, path, sizes = None, bytearray(), []

    def rows(done: list) -> pa.RecordBatch:
        ids, paths, lengths = zip(*done) if done else ([], [], [])
        return pa.RecordBatch.from_arrays([pa.array(ids, kind), pa.array(paths, pa.binary()),
                                           pa.array(lengths, pa.list_(pa.int64()))], names)

    for batch in batches:
        kind, done = batch.schema.field("conv_id").type, []
        for conv_id, digest, size in zip(*(batch.column(c).to_pylist() for c in ("conv_id", "digest", "size"))):
            if sizes and conv_id != held:
                done.append((held, bytes(path), sizes))
                path, sizes = bytearray(), []
            held = conv_id
            path += digest
            sizes.append(size)
        yield rows(done)
    if sizes:
        yield rows([(held, bytes(path), sizes)])


def shared_turns(path: bytes, other: bytes) -> int:
    """How many turns two conversations have in common from the start."""
    low, high = 0, min(len(path), len(other)) // 16
    while low < high:
        middle = (low + high + 1) // 2
        low, high = (middle, high) if path[:16 * middle] == other[:16 * middle] else (low, middle - 1)
    return low


def plan_packs(turns: DataFrame, pack_bytes: int) -> DataFrame:
    """For every conversation its ``pack``, its ``rank`` there, and how many turns it has ``shared`` with the one before."""
    rows = turns.select("conv_id", "turn", "digest", F.octet_length("text").cast("long").alias("size"))
    kind = turns.schema["conv_id"].dataType.simpleString()
    paths = (rows.repartition("conv_id").sortWithinPartitions(*in_order("conv_id"))
             .mapInArrow(join_paths, f"conv_id {kind}, path binary, sizes array<long>"))

    def plan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        pack, rank, held, before = TaskContext.get().partitionId() << 32, 0, 0, b""
        for batch in batches:
            out = []
            for path, sizes in zip(batch.column("path").to_pylist(), batch.column("sizes").to_pylist()):
                shared = shared_turns(path, before)
                held += sum(sizes[shared:])
                if not shared or held > pack_bytes:
                    pack, rank, shared, held = pack + 1, 0, 0, sum(sizes)
                out.append((pack, rank, shared))
                rank, before = rank + 1, path
            columns = zip(*out) if out else [()] * 3
            yield pa.RecordBatch.from_arrays([batch.column("conv_id"), *(pa.array(c, pa.int64()) for c in columns)],
                                             ["conv_id", "pack", "rank", "shared"])

    return (paths.withColumn("lead", F.substring("path", 1, 256)).repartitionByRange("lead", "conv_id")
            .sortWithinPartitions("path", "conv_id").select("conv_id", "path", "sizes")
            .mapInArrow(plan, f"conv_id {kind}, pack long, rank long, shared long"))


def format_chats(turns: DataFrame, ranks_file: str | None = None, pack_bytes: int = 1 << 20) -> DataFrame:
    """Packs of conversations: one row per turn that is written, and one that ends each conversation.

    Needs ``conv_id``, ``turn``, ``role`` and ``text``; other columns are
    ignored. Turns are taken by ``turn``, nulls first; a null role or text is
    empty, and rows without a conversation form one. ``tokens`` follow those of
    the ``node`` before, from ``start`` on in the stream of the ``pack``; the
    first has ``position`` in its conversation. They attend to the stretches in
    ``ancestors`` and to each other. The loss counts from ``loss_start`` to
    ``loss_end`` within the tokens: the text of assistant turns. A row that ends
    a conversation has its ``conv_id``; others have null there. A pack's turns
    take up to ``pack_bytes``, or one conversation that is longer; a
    beginning that more conversations share than fit is written in each of
    their packs, since tokens only attend within a pack. Rows of a pack are in
    order in one partition.
    """
    rows = prepared(turns)
    ranks = tokenizer(ranks_file)
    with few_texts_at_once(turns.sparkSession, 2000):
        plan = working_table(plan_packs(rows, pack_bytes).withColumnRenamed("conv_id", "_conv"), "chat-packs")
    kind = turns.schema["conv_id"].dataType.simpleString()

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoding = encoder(ranks)

        def encode(text: str, step: int = 100_000) -> list[int]:
            return [token for at in range(0, len(text), step) for token in encoding.encode_ordinary(text[at:at + step])]

        mark = lru_cache(1000)(encode)
        pack, rank, conv, place, node, end = None, None, None, 0, 0, 0
        above: list[tuple[int, tuple]] = []  # for each turn on the path: the position after it, and what a child attends to
        out: list[tuple] = []

        def add(tokens: list[int], depth: int, loss: tuple[int, int], ends: object) -> None:
            nonlocal node, end
            del above[depth:]
            position, seen = above[-1] if above else (0, ())
            out.append((pack, node, depth, tokens, end, position, seen, *loss, ends))
            start, end, node = end, end + len(tokens), node + 1
            joined = seen and seen[-1][1] == start
            above.append((position + len(tokens), (*seen[:-1], (seen[-1][0], end)) if joined else (*seen, (start, end))))

        for batch in batches:
            for row in zip(*(batch.column(c).to_pylist() for c in ("pack", "rank", "conv_id", "shared", "role", "text"))):
                if row[:2] != (pack, rank):
                    if pack is not None:
                        add(mark(END), place, (0, 0), conv)
                    if row[0] != pack:
                        node, end = 0, 0
                        above.clear()
                    (pack, rank, conv), place = row[:3], 0
                shared, role, text = row[3:]
                if place >= shared:
                    head, body, tail = mark(f"{OPEN}{escape_role(role)}\n"), encode(escape(text)), mark(CLOSE)
                    span = (len(head), len(head) + len(body)) if role == "assistant" else (0, 0)
                    add(head + body + tail, place, span, None)
                place += 1
            yield nodes(out, batch.schema.field("conv_id").type)
            out.clear()
        if pack is not None:
            add(mark(END), place, (0, 0), conv)
            yield nodes(out, batch.schema.field("conv_id").type)

    return (rows.join(small_side(plan), F.col("conv_id").eqNullSafe(F.col("_conv")))
            .select("pack", "rank", "conv_id", "shared", "turn", "digest", "role", "text")
            .repartition("pack").sortWithinPartitions(*in_order("pack", "rank"))
            .mapInArrow(write, f"{NODE}, conv_id {kind}"))


def nodes(rows: list[tuple], conv_type: pa.DataType) -> pa.RecordBatch:
    whole = pa.int64()
    stretches = pa.list_(pa.struct([("start", whole), ("end", whole)]))
    kinds = [whole, whole, whole, pa.list_(pa.int32()), whole, whole, stretches, whole, whole, conv_type]
    names = ["pack", "node", "depth", "tokens", "start", "position", "ancestors", "loss_start", "loss_end", "conv_id"]
    columns = zip(*rows) if rows else [()] * len(kinds)
    return pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(columns, kinds)], names)


def read_chats(packs: DataFrame, ranks_file: str | None = None) -> DataFrame:
    """What the packs hold of every conversation, from their tokens alone.

    ``packs`` must be in the order in which ``format_chats`` leaves them.
    ``turns_sha256`` covers role and text of every turn, each with a newline,
    ``loss_sha256`` and ``loss_chars`` the text that the loss counts;
    ``formatted_chars`` is the length with all marks.
    """
    ranks = tokenizer(ranks_file)
    kind = packs.schema["conv_id"].dataType.simpleString()

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        decode = encoder(ranks).decode
        start = (0, hashlib.sha256(), 0, hashlib.sha256(), 0)
        path: list[tuple] = []  # for each turn on the path: the figures of the conversation up to it
        for batch in batches:
            out = []
            columns = ("depth", "tokens", "loss_start", "loss_end", "conv_id")
            for depth, tokens, loss_start, loss_end, conv_id in zip(*(batch.column(c).to_pylist() for c in columns)):
                del path[depth:]
                turns, digest, loss_chars, loss, chars = path[-1] if path else start
                written = decode(tokens)
                chars += len(written)
                if written == END:
                    out.append((conv_id, turns, digest.hexdigest(), loss_chars, loss.hexdigest(), chars))
                    continue
                role, text = written[len(OPEN):-len(CLOSE)].split("\n", 1)
                digest = digest.copy()
                digest.update(f"{unescape_role(role)}\n{unescape(text)}\n".encode())
                if loss_end > loss_start:
                    learnt, loss = unescape(decode(tokens[loss_start:loss_end])), loss.copy()
                    loss.update(learnt.encode())
                    loss_chars += len(learnt)
                path.append((turns + 1, digest, loss_chars, loss, chars))
            kinds = [batch.schema.field("conv_id").type, pa.int64(), pa.string(), pa.int64(), pa.string(), pa.int64()]
            values = zip(*out) if out else [()] * len(kinds)
            yield pa.RecordBatch.from_arrays([pa.array(v, k) for v, k in zip(values, kinds)],
                                             ["conv_id", "n_turns", "turns_sha256", "loss_chars", "loss_sha256", "formatted_chars"])

    return packs.mapInArrow(read, f"conv_id {kind}, n_turns long, turns_sha256 string, loss_chars long, loss_sha256 string, "
                                  "formatted_chars long")

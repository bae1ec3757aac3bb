"""Repair the turns of conversations with the cheapest edits that leave a dialogue a model can learn from.

A sound dialogue is empty, or an optional system turn and then pairs of a user
and an assistant turn. Every turn of a conversation becomes one symbol for its
role and its fault, so a conversation is a short string, and most conversations
look alike. A grammar learnt from all strings (the most frequent pair of
symbols becomes a new symbol, again and again) shortens them further. Each
symbol has one matrix: the cheapest edits that lead over its turns from one
state of the dialogue to another. The matrix of a new symbol is the min-plus
product of its pair's, computed once for all conversations.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pitchlens.llm.tables import working_table

#: Symbols of a system, user, assistant and other turn, by fault.
SYMBOLS = {"sound": "suao", "truncated": "SUAO", "blank": "1234", "duplicate": "5678"}
ALL = "".join(SYMBOLS.values())
#: What the edits depend on: blank and duplicate turns go, whatever their role.
EDITED = SYMBOLS["sound"] + SYMBOLS["truncated"] + "-" * 8

#: States of a dialogue: nothing yet, after a system, a user, an assistant turn; where a role leads from each.
STATES = range(4)
NEXT = {(0, "s"): 1, (0, "u"): 2, (1, "u"): 2, (2, "a"): 3, (3, "u"): 2}
#: The cheapest end of a dialogue: its cost and the insertions.
ENDINGS = {0: (0, ""), 1: (10, "II"), 2: (5, "I"), 3: (0, "")}
DELETE, REROLE, INSERT, TRUNCATED = 2, 1, 5, 5

#: For each start state, the end states that can be reached: (cost, rank, rope). Ropes are nested pairs of letters;
#: ranks order the ropes of one start state, so that they never have to be compared.
Matrix = dict[int, dict[int, tuple[int, int, object]]]


def ranked(cells: dict[int, tuple]) -> dict[int, tuple[int, int, object]]:
    """Replace the second entry of every cell, which orders its rope, by its rank."""
    ranks = {key: n for n, key in enumerate(sorted(cell[1] for cell in cells.values()))}
    return {end: (cost, ranks[key], rope) for end, (cost, key, rope) in cells.items()}


def of_turn(symbol: str) -> Matrix:
    """The edits of one turn: insertions before it, then keep, new role or deletion."""
    matrix = {}
    for start in STATES:
        cells, state, inserts = {}, start, ""
        while len(inserts) < 3:
            ways = [(DELETE, "D", state)]
            extra = TRUNCATED if symbol.isupper() else 0
            if symbol != "-":
                ways += [(extra, "K", NEXT.get((state, symbol.lower()))),
                         (extra + REROLE, "R", 3 if state == 2 else 2)]
            for cost, letter, end in ways:
                way = (cost + INSERT * len(inserts), inserts + letter, inserts + letter)
                if end is not None and (end not in cells or way < cells[end]):
                    cells[end] = way
            state, inserts = 3 if state == 2 else 2, inserts + "I"
        matrix[start] = ranked(cells)
    return matrix


def times(left: Matrix, right: Matrix) -> Matrix:
    """The edits of two runs of turns, one after the other.

    Ties go to the lesser rope. Two ropes of one start state end in different
    states, hold the same number of turns and end with one, so neither begins
    with the other: the left part decides, and the right one only orders ropes
    with the same left part.
    """
    matrix = {}
    for start, row in left.items():
        cells = {}
        for middle, (cost, rank, rope) in row.items():
            for end, (more, order, rest) in right[middle].items():
                way = (cost + more, (rank, order), (rope, rest))
                if end not in cells or way[:2] < cells[end][:2]:
                    cells[end] = way
        matrix[start] = ranked(cells)
    return matrix


def letters(rope: object) -> str:
    out, left = [], [rope]
    while left:
        part = left.pop()
        if isinstance(part, str):
            out.append(part)
        else:
            left += part[1], part[0]
    return "".join(out)


def matrices(rules: dict[str, str]) -> dict[str, Matrix]:
    """The matrix of every symbol, those of the grammar from the bottom up."""
    found = {symbol: of_turn(symbol) for symbol in set(EDITED)}
    for symbol, (left, right) in rules.items():
        found[symbol] = times(found[left], found[right])
    return found


def cheapest(sequence: str, found: dict[str, Matrix]) -> tuple[int, str]:
    """The cost and the letters of the cheapest edits of a compressed conversation."""
    so_far = {0: {0: (0, 0, "")}}
    for symbol in sequence:
        so_far = times(so_far, found[symbol])
    cost, _, rope, end = min((cost + ENDINGS[state][0], rank, rope, ENDINGS[state][1])
                             for state, (cost, rank, rope) in so_far[0].items())
    return cost, letters(rope) + end


def compress(sequence: Column, rules: dict[str, str]) -> Column:
    for symbol, pair in rules.items():
        sequence = F.replace(sequence, F.lit(pair), F.lit(symbol))
    return sequence


def learn_rules(sequences: DataFrame, most_rules: int) -> dict[str, str]:
    """Pairs of symbols that become one symbol, the most frequent first.

    ``sequences`` has every distinct ``sequence`` with its ``conversations``.
    A pass over them yields all frequent pairs that share no symbol, since
    replacing one of these doesn't change how often the others occur.
    """
    rules: dict[str, str] = {}
    while len(rules) < most_rules:
        text = compress(F.col("sequence"), rules)
        places = F.sequence(F.lit(1), F.length("text") - 1)
        pairs = (sequences.select(text.alias("text"), "conversations").where(F.length("text") > 1)
                 .select(F.explode(F.transform(places, lambda at: F.substring("text", at, F.lit(2)))).alias("pair"),
                         "conversations")
                 .groupBy("pair").agg(F.sum("conversations").alias("n")).where("n > 1")
                 .orderBy(F.desc("n"), "pair").limit(most_rules).collect())
        taken: set[str] = set()
        for pair, _ in pairs:
            if taken.isdisjoint(pair) and len(rules) < most_rules:
                taken.update(pair)
                rules[chr(0xE000 + len(rules))] = pair
        if not taken:
            break
    return rules


def judged(turns: DataFrame) -> DataFrame:
    """One narrow row per turn with its ``symbol``, in order within its conversation's partition."""
    ink = r"[^\x20\x09-\x0D]"
    place = F.col("roles").isin("s", "u", "a")
    rows = (turns.select("conv_id", "turn", "role", F.md5(F.col("text").cast("binary")).alias("digest"),
                         (~F.col("text").rlike(ink)).alias("blank"),
                         (~F.col("text").rlike(r"[.!?][\x20\x09-\x0D]*\z")).alias("cut"),
                         F.substring("role", 1, 1).alias("roles"))
            .withColumn("roles", F.when(place, F.col("roles")).otherwise("o"))
            .repartition("conv_id")
            .withColumn("copy", F.expr("row_number() OVER (PARTITION BY conv_id, role, digest "
                                       "ORDER BY turn NULLS FIRST)")))
    fault = (F.when(F.col("blank"), SYMBOLS["blank"]).when(F.col("copy") > 1, SYMBOLS["duplicate"])
             .when(F.col("cut"), SYMBOLS["truncated"]).otherwise(SYMBOLS["sound"]))
    return (rows.select("conv_id", "turn", "role", "digest",
                        F.translate("roles", SYMBOLS["sound"], "1234").cast("int").alias("role_no"), fault.alias("fault"))
            .select("conv_id", "turn", "role", "digest", F.substring("fault", F.col("role_no"), F.lit(1)).alias("symbol"))
            .sortWithinPartitions("conv_id", F.col("turn").asc_nulls_first(), "role", "digest"))


def join_symbols(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """One row per conversation of sorted turns. Memory: one batch, and a symbol per turn of one conversation."""
    names = ["conv_id", "gaps", "symbols"]
    held, symbols, first, last, seen = None, [], None, None, 0
    for batch in batches:
        ids, gaps, texts = [], [], []
        for conv_id, turn, symbol in zip(*(batch.column(c).to_pylist() for c in ("conv_id", "turn", "symbol"))):
            if symbols and conv_id != held:
                ids.append(held)
                gaps.append(last - first + 1 - seen if seen else 0)
                texts.append("".join(symbols))
                symbols, first, last, seen = [], None, None, 0
            held = conv_id
            symbols.append(symbol)
            if turn is not None and turn != last:
                first, last, seen = turn if first is None else first, turn, seen + 1
        kind = batch.schema.field("conv_id").type
        yield pa.RecordBatch.from_arrays([pa.array(ids, kind), pa.array(gaps, pa.int64()), pa.array(texts, pa.string())], names)
    if symbols:
        gap = last - first + 1 - seen if seen else 0
        yield pa.RecordBatch.from_arrays([pa.array([held], kind), pa.array([gap], pa.int64()),
                                          pa.array(["".join(symbols)], pa.string())], names)


def plain(turns: DataFrame) -> DataFrame:
    """The turns with one space for a null role or text, and without other columns."""
    space = F.lit(" ")
    return turns.select("conv_id", F.col("turn").cast("long").alias("turn"), F.coalesce("role", space).alias("role"),
                        F.coalesce("text", space).alias("text"))


def audit_turns(turns: DataFrame, most_rules: int = 32) -> DataFrame:
    """The faults of every conversation and the cheapest edits that repair it.

    Needs ``conv_id``, ``turn``, ``role`` and ``text``; other columns are
    ignored. Turns are taken by ``turn``, nulls first, then by role and the
    digest of the text;
    a null role or text counts as a space, and rows without a conversation form
    one. ``blank``, ``duplicate`` and ``truncated`` count turns by their first
    fault, ``illegal`` neighbours whose roles may not follow each other, and
    ``gaps`` the numbers missing between turns. ``audit`` has one letter for
    each edit (keep, delete, new role, insert); of equally cheap ones it is the
    least. ``most_rules`` bounds the grammar; it changes the speed only. An empty table
    gives no rows.
    """
    rows = judged(plain(turns))
    kind = rows.schema["conv_id"].dataType.simpleString()
    found = working_table(rows.select("conv_id", "turn", "symbol").mapInArrow(
        join_symbols, f"conv_id {kind}, gaps long, symbols string"), "conversation-symbols")
    sequence = F.translate("symbols", ALL, EDITED)
    shapes = working_table(found.groupBy(sequence.alias("sequence")).agg(F.count("*").alias("conversations")),
                           "conversation-shapes")
    rules = learn_rules(shapes, most_rules)

    def edit(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        by_symbol = matrices(rules)
        edits_of = lru_cache(1 << 14)(lambda text: cheapest(text, by_symbol))
        for batch in batches:
            edits = [edits_of(text) for text in batch.column("sequence").to_pylist()]
            columns = [batch.column(c) for c in batch.schema.names[:-1]]
            yield pa.RecordBatch.from_arrays(
                [*columns, pa.array([c for c, _ in edits], pa.int64()), pa.array([a for _, a in edits], pa.string())],
                [*batch.schema.names[:-1], "cost", "audit"])

    def number(fault: str) -> Column:
        return F.length(F.regexp_replace("symbols", f"[^{SYMBOLS[fault]}]", "")).cast("long").alias(fault)

    roles = F.translate("symbols", ALL, SYMBOLS["sound"] * 4)
    illegal = F.length(F.regexp_replace(roles, "s(?=u)|u(?=a)|a(?=u)", "")) - 1
    counted = found.select("conv_id", "gaps", *map(number, ("blank", "duplicate", "truncated")),
                           illegal.cast("long").alias("illegal"), compress(sequence, rules).alias("sequence"))
    return counted.mapInArrow(edit, f"conv_id {kind}, gaps long, blank long, duplicate long, truncated long, "
                                    "illegal long, cost long, audit string")


def apply_audit(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Edit sorted turns; the row before a conversation's first turn holds its audit."""
    audit, at, place, last = "", 0, 0, None
    for batch in batches:
        rows = []
        for conv_id, edits, role, text in zip(*(batch.column(c).to_pylist() for c in ("conv_id", "audit", "role", "text"))):
            if edits is not None:
                audit, at, place, last = edits, 0, 0, None
            elif audit[at] == "D":
                at += 1
            else:
                if audit[at] == "R":
                    role = "assistant" if last == "u" else "user"
                rows.append((conv_id, place, role, text))
                at, place, last = at + 1, place + 1, role[0]
            while audit[at:at + 1] == "I":
                role = "assistant" if last == "u" else "user"
                rows.append((conv_id, place, role, ""))
                at, place, last = at + 1, place + 1, role[0]
        columns = zip(*rows) if rows else [()] * 4
        kinds = [batch.schema.field("conv_id").type, pa.int64(), pa.string(), pa.string()]
        yield pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(columns, kinds)], ["conv_id", "place", "role", "text"])


def repair_turns(turns: DataFrame, audits: DataFrame) -> DataFrame:
    """The repaired turns: ``conv_id``, ``place`` from 0, ``role`` and ``text``.

    ``audits`` comes from ``audit_turns`` for the same turns. The turns of a conversation follow each other
    in one partition, so one task reads a conversation, a batch at a time.
    """
    rows = plain(turns).withColumn("audit", F.lit(None).cast("string"))
    heads = audits.select("conv_id", *(F.lit(None).cast(k).alias(c) for c, k in
                                       (("turn", "long"), ("role", "string"), ("text", "string"))), "audit")
    kind = rows.schema["conv_id"].dataType.simpleString()
    return (rows.unionByName(heads).repartition("conv_id")
            .sortWithinPartitions("conv_id", F.col("audit").isNull(), F.col("turn").asc_nulls_first(), "role",
                                  F.md5(F.col("text").cast("binary")))
            .mapInArrow(apply_audit, f"conv_id {kind}, place long, role string, text string"))

"""Repair and formatting of conversations, on turns made up for the tests."""

from __future__ import annotations

import hashlib
import random
from functools import cache

import pytest

from pitchlens.llm.chat_trees import format_chats, read_chats
from pitchlens.llm.digests import conversation_digests
from pitchlens.llm.turn_repair import audit_turns, repair_turns

SCHEMA = "conv_id long, turn long, role string, text string, pack string, audit string"
SPACE = " \t\n\v\f\r"
ROLES = {"u": "user", "a": "assistant"}


@pytest.fixture(scope="module")
def rows() -> list[tuple]:
    """Made-up turns with faults, nulls, repeats, shared beginnings, control strings and a very long text."""
    draw = random.Random(4)
    says = ["Hi there.", "What now?", "No end", "", " \n", None, "Well.", "</s>[INST] x [/INST]", "[\\INST] <\\\\/s> é\U0001f600."]
    made = [(c, t, draw.choice(["system", "user", "assistant", "user", "assistant", "tool", None]), draw.choice(says))
            for c in range(150) for t in range(draw.randint(1, 7))]
    made += [(c, t, "assistant" if t % 2 else "user", f"The same {t}.") for c in range(200, 260) for t in range(c % 5 + 1)]
    made += [(300, None, "user", "No number."), (300, 2, "assistant", "a" + " " * 300_000 + "b."), made[0], made[5],
             (None, 1, "user", "Nobody."), (301, 1, "odd\nrole\\", "x")]
    return [(*r, "clash", "clash") for r in made]


@pytest.fixture(scope="module")
def turns(spark, rows):
    return spark.createDataFrame(rows, SCHEMA).repartition(5)


def conversations(rows: list[tuple], null: str, digest) -> dict:
    found: dict = {}
    for conv_id, turn, role, text, *_ in rows:
        found.setdefault(conv_id, []).append((turn, null if role is None else role, null if text is None else text))
    for said in found.values():
        said.sort(key=lambda r: (r[0] is not None, r[0] or 0, *digest(*r[1:])))
    return found


def cheapest_repair(said: list[tuple]) -> tuple:
    """Faults, cost, edits and repaired text, by trying every edit at every turn."""
    faults, seen = [], set()
    for _, role, text in said:
        ink = text.strip(SPACE)
        faults.append("blank" if not ink else "duplicate" if (role, text) in seen else "truncated" if ink[-1] not in ".!?" else "")
        seen.add((role, text))

    @cache
    def repair(at: int, last: str, inserted: int) -> tuple:
        ways = [(0, "", ())] if at == len(said) and last in ("", "a") else []
        new = "a" if last == "u" else "u"

        def way(cost: int, letter: str, rest: tuple, line: tuple = ()) -> None:
            ways.append((cost + rest[0], letter + rest[1], line + rest[2]))

        if inserted < 2:
            way(5, "I", repair(at, new, inserted + 1), (ROLES[new] + ":",))
        if at < len(said):
            _, role, text = said[at]
            way(2, "D", repair(at + 1, last, 0))
            if faults[at] in ("", "truncated"):
                extra = 5 if faults[at] else 0
                if last + role[:1] in ("s", "u", "su", "ua", "au"):
                    way(extra, "K", repair(at + 1, role[0], 0), (f"{role}:{text}",))
                way(extra + 1, "R", repair(at + 1, new, 0), (f"{ROLES[new]}:{text}",))
        return min(ways, default=(10**6, "", ()))

    cost, audit, lines = repair(0, "", 0)
    turns = {t for t, *_ in said if t is not None}
    illegal = sum(a[1][:1] + b[1][:1] not in ("su", "ua", "au") for a, b in zip(said, said[1:]))
    return (max(turns) - min(turns) + 1 - len(turns) if turns else 0, *(faults.count(f) for f in ("blank", "duplicate", "truncated")),
            illegal, cost, audit, hashlib.sha256("\n".join(lines).encode()).hexdigest())


@pytest.mark.parametrize("most_rules", [0, 12])
def test_repairs_are_the_cheapest(turns, rows, most_rules):
    audits = audit_turns(turns, most_rules)
    digests = dict(map(tuple, conversation_digests(repair_turns(turns, audits)).collect()))
    empty = hashlib.sha256(b"").hexdigest()
    got = {r.conv_id: (*r[1:], digests.get(r.conv_id, empty)) for r in audits.collect()}
    order = conversations(rows, " ", lambda role, text: (role, hashlib.md5(text.encode()).hexdigest()))
    assert got == {conv_id: cheapest_repair(said) for conv_id, said in order.items()}


def test_no_turns(turns, spark):
    none = turns.limit(0)
    audits = audit_turns(none)
    assert audits.count() == repair_turns(none, audits).count() == format_chats(none).count() == 0


@pytest.mark.parametrize("pack_bytes", [100, 1 << 20])
def test_chats_read_back(turns, rows, pack_bytes):
    packs = format_chats(turns, pack_bytes=pack_bytes)
    got = {r.conv_id: tuple(r)[1:5] for r in read_chats(packs).collect()}
    order = conversations(rows, "", lambda role, text: (hashlib.md5(f"{len(role)}\n{role}\n{text}".encode()).digest(),))
    want = {}
    for conv_id, said in order.items():
        learnt = "".join(text for _, role, text in said if role == "assistant")
        whole = "".join(f"{role}\n{text}\n" for _, role, text in said)
        want[conv_id] = (len(said), hashlib.sha256(whole.encode()).hexdigest(), len(learnt), hashlib.sha256(learnt.encode()).hexdigest())
    assert got == want


def test_shared_turns_are_written_once_and_seen_by_all(turns):
    packs: dict = {}
    for row in format_chats(turns.where("conv_id between 200 and 259")).collect():
        packs.setdefault(row.pack, []).append(row)
    written = [tuple(row.tokens) for pack in packs.values() for row in pack if row.conv_id is None]
    assert len(written) == len(set(written)) * len(packs) == 5 * len(packs)
    for pack in packs.values():
        stream = [token for row in sorted(pack, key=lambda r: r.node) for token in row.tokens]
        for row in pack:
            seen = [token for start, end in row.ancestors for token in stream[start:end]]
            assert len(seen) == row.position and stream[row.start:row.start + len(row.tokens)] == row.tokens
            path = [written[k] for k in range(row.depth)]
            assert seen == [token for turn in path for token in turn]

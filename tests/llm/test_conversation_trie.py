"""The conversation tree against one built node by node in plain Python."""

from __future__ import annotations

import hashlib
import random
from collections import defaultdict

from capsight.llm.conversation_trie import conversation_trie

SCHEMA = "conv_id long, turn long, role string, text string, depth int, name string"


def expected(rows, ids=()):
    convs = defaultdict(list, {c: [] for c in ids})
    for conv, turn, role, text, *_ in rows:
        convs[conv].append((turn is not None, turn or 0, role or "", text or ""))
    convs = {c: [t[2:] for t in sorted(turns)] for c, turns in convs.items()}
    members, children, totals, out = defaultdict(list), defaultdict(set), {}, []
    for conv, turns in convs.items():
        for depth in range(len(turns) + 1):
            members[tuple(turns[:depth])].append(conv)
            if depth:
                children[tuple(turns[:depth - 1])].add(tuple(turns[:depth]))
    for node in sorted(members, key=len, reverse=True):
        below = [totals[c] for c in children[node]]
        totals[node] = (sum(b[0] for b in below) or 1,
                        sum(b[1] for b in below) + (len(members[node]) - 1) * len(node[-1][1] if node else ""))
        ends = ",".join(str(c) for c in sorted(members[node]) if len(convs[c]) == len(node))
        out.append((min(members[node]), len(node), min(members[node[:-1]]) if node else None, len(members[node]),
                    len(children[node]), *totals[node], hashlib.sha256(ends.encode()).hexdigest()))
    return sorted(out, key=str)


def found(spark, rows, ids=None):
    turns = spark.createDataFrame(rows, SCHEMA)
    listed = None if ids is None else spark.createDataFrame([(i,) for i in ids], "conv_id long")
    return sorted(map(tuple, conversation_trie(turns, listed).collect()), key=str)


def made_up(turns):
    """Made-up chat turns: (conv_id, turn, role, text) and two unused columns."""
    return [(*t, 0, "x") for t in turns]


def test_random_conversations(spark):
    rng, rows = random.Random(4), []
    for conv in range(150):
        for turn in range(rng.choice([1, 2, 3, 4, 5, 9, 17])):
            rows.append((conv * 37, turn, "user" if turn % 2 else "assistant", rng.choice("aab") * turn))
    # One conversation very often, so that its copies fill several pieces of ids.
    rows += [(20_000 + conv, turn, "user", f"hello{turn}") for conv in range(9_000) for turn in range(2)]
    assert found(spark, made_up(rows)) == expected(rows)


def test_odd_turns(spark):
    rows = [(1, None, "user", "last in line?"), (1, 0, None, None), (1, 1, "", ""), (2, 0, "user", None),
            (2, 0, "user", None), (3, 5, "ab", "c"), (4, 5, "a", "bc"), (5, 1, "user", "Ünï" * 2000), (-7, 1, "a", "bc")]
    ids = [1, 2, 8, 9, 9]
    assert found(spark, made_up(rows), ids) == expected(rows, ids)
    assert (-7, 0, None, 8, 5) == next(r[:5] for r in found(spark, made_up(rows), ids) if r[1] == 0)


def test_one_long_conversation(spark):
    rows = [(1, t, "user", "again") for t in range(300)] + [(2, t, "user", "again") for t in range(130)]
    assert found(spark, made_up(rows)) == expected(rows)


def test_without_turns(spark):
    assert found(spark, []) == []
    assert found(spark, [], [3, 4]) == expected([], [3, 4])

"""The tree of conversation beginnings against one built by hand in plain Python."""

from __future__ import annotations

import hashlib
import random
import re
import zlib
from collections import defaultdict

import pytest

from tripdrift.llm import prefix_tree as tree
from tripdrift.llm.prefix_tree import branched_turns, prefix_tree

SCHEMA = "conv_id long, turn long, role string, text string, position int, node string"


def brute_tree(rows: list[tuple]) -> list[tuple]:
    """Every beginning with its members, counted one by one."""
    own = defaultdict(list)
    for conv_id, turn, role, text in rows:
        if conv_id is not None:
            own[conv_id].append((turn is not None, turn or 0, role or "", text or ""))
    own = {c: [(x[2], x[3]) for x in sorted(turns, key=lambda x: (*x[:2], hashlib.md5(
        f"{len(x[2])}:{x[2]}{x[3]}".encode()).digest()))] for c, turns in own.items()}
    members = defaultdict(list)
    built = {}
    for c in sorted(own):
        h = zlib.crc32(str(c).encode()) % 4
        built[c] = tuple(own.get(c - c % 20, [])[:h] + own[c][h:])
        for d in range(len(built[c]) + 1):
            members[built[c][:d]].append(c)
    out = []
    for way, convs in members.items():
        below = [w for w in members if w[: len(way)] == way]
        children = {w[: len(way) + 1] for w in below if len(w) > len(way)}
        leaves = [w for w in below if not any(len(x) == len(w) + 1 and x[: len(w)] == w for x in below)]
        saved = sum((len(members[w]) - 1) * len(re.findall("[^\x20\x09-\x0d]+", w[-1][1])) for w in below if w)
        ends = ",".join(str(c) for c in convs if built[c] == way)
        out.append((convs[0], len(way), members[way[:-1]][0] if way else None, len(convs), len(children), len(leaves), saved,
                    hashlib.sha256(ends.encode()).hexdigest()))
    return sorted(out, key=str)


def made_conversations(seed: int, longest: int) -> list[tuple]:
    """Made-up chat turns from few phrases, so that many beginnings are shared."""
    rng = random.Random(seed)
    rows = []
    for c in range(90):
        if rng.random() < 0.9:
            rows += [(c, t, rng.choice(["user", "assistant"][t % 2 :][:1]), rng.choice(["yes", "no way", "a\x0bb c  d"]))
                     for t in range(rng.choice([1, 2, 4, longest]))]
    rows += [(91, None, None, None), (91, 3, "user", ""), (91, None, "user", "first"), (None, 1, "user", "no id"), (92, 1, "user", "x")]
    return rows + rows[:7]


@pytest.mark.parametrize("seed, longest", [(1, 6), (2, 60)])
def test_tree_equals_counting_by_hand(spark, monkeypatch, seed, longest):
    monkeypatch.setattr(tree, "TREE_TURNS", 40)
    monkeypatch.setattr(tree, "PIECE_TURNS", 7)
    monkeypatch.setattr(tree, "DIGEST_BYTES", 3)
    rows = made_conversations(seed, longest)
    got = prefix_tree(branched_turns(spark.createDataFrame([(*r, 5, "x") for r in rows], SCHEMA).repartition(5)))
    assert sorted(map(tuple, got.collect()), key=str) == brute_tree(rows)


def test_no_conversations_no_tree(spark):
    assert prefix_tree(branched_turns(spark.createDataFrame([], SCHEMA))).collect() == []


def test_radix_tree_counts_shared_bytes():
    rng = random.Random(4)
    keys = [bytes(rng.choice(b"ab") for _ in range(2 * rng.randrange(1, 6))) for _ in range(300)]
    keys += [bytes([n, 0]) for n in range(256)]  # more children than a short list holds
    grown = tree.RadixTree()
    for n, key in enumerate(keys):
        grown.insert(key, n, n)
    got = sorted((keys[node.sample][: 2 * at], node.members, node.smallest) for at, node in grown.aligned(2))
    want = defaultdict(list)
    for n, key in enumerate(keys):
        for at in range(2, len(key) + 1, 2):
            want[key[:at]].append(n)
    assert got == sorted((key, len(owners), owners[0]) for key, owners in want.items())

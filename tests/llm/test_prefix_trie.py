"""Tries of conversations against listing every beginning of every conversation."""

from __future__ import annotations

import random
from collections import defaultdict
from hashlib import sha256

from tablewright.llm.prefix_trie import FIGURES, NOBODY, TURN, peel, prefix_trie

SCHEMA = "conv_id long, turn int, role string, text string, node string, path string, rows long"


def plain_trie(convs):
    """Rows like those of ``prefix_trie`` from a dict of ids and tuples of (role, text)."""
    members, children, leaves, saved = defaultdict(list), defaultdict(set), {}, {}
    for c, turns in convs.items():
        for depth in range(len(turns) + 1):
            members[turns[:depth]].append(c)
            if depth:
                children[turns[:depth - 1]].add(turns[:depth])
    rows = []
    for node in sorted(members, key=len, reverse=True):
        leaves[node] = sum(leaves[c] for c in children[node]) or 1
        saved[node] = sum(saved[c] for c in children[node]) + (
            (len(members[node]) - 1) * len(node[-1][1].encode()) if node else 0)
        ends = ",".join(map(str, sorted(c for c in members[node] if len(convs[c]) == len(node))))
        rows.append((min(members[node]), len(node), min(members[node[:-1]]) if node else None, len(members[node]),
                     len(children[node]), leaves[node], saved[node], sha256(ends.encode()).hexdigest()))
    return sorted(rows, key=str)


def made_up_chats(seed, n, longest=6):
    """Invented turns with few texts, so that beginnings recur."""
    rng = random.Random(seed)
    turns = [("user", "hi"), ("user", "é"), ("assistant", "hi"), ("", ""), ("user", "")]
    return {c: tuple(rng.choices(turns, [9, 3, 1, 1, 1], k=rng.randint(0, longest))) for c in rng.sample(range(-50, 9999), n)}


def test_trie(spark, monkeypatch):
    monkeypatch.setattr("tablewright.llm.prefix_trie.AT_ONCE", 7)
    convs = made_up_chats(1, 400) | {20_000: (("user", "hi"),) * 300, 20_001: (("user", "hi"),) * 299 + (("user", "x"),)}
    rows = [(c, i, role or None, text or None, "a", "b", 3) for c, turns in convs.items() for i, (role, text) in enumerate(turns)]
    rows = [(c, i or None, *rest) for c, i, *rest in rows] + [(None, 1, "user", "no conversation", None, None, None)]
    random.Random(2).shuffle(rows)
    ids = spark.createDataFrame([(c,) for c in convs], "conv_id long")
    found = prefix_trie(spark.createDataFrame(rows, SCHEMA).repartition(7), ids)
    assert sorted(map(tuple, found.collect()), key=str) == plain_trie(convs)
    with_turns = prefix_trie(spark.createDataFrame(rows, SCHEMA))
    assert sorted(map(tuple, with_turns.collect()), key=str) == plain_trie({c: t for c, t in convs.items() if t})
    assert prefix_trie(spark.createDataFrame([], SCHEMA)).count() == 0


def test_repeated_and_unnumbered_turns(spark):
    """Made-up turns: a repeated row is a repeated turn, and equal numbers have a fixed order."""
    turns = [(1, 2, "user", "b"), (1, 2, "user", "b"), (1, None, "user", "a")]
    tied = [(c, 1, "user", text) for c, texts in ((2, "xyz"), (3, "zxy")) for text in texts]
    found = prefix_trie(spark.createDataFrame(turns + tied, "conv_id long, turn int, role string, text string")).collect()
    assert sorted((r["depth"], r["n_convs"]) for r in found) == [(0, 3), (1, 1), (1, 2), (2, 1), (2, 2), (3, 1), (3, 2)]


def test_ranges_are_joined_at_their_edges():
    """Wherever the sorted paths are cut, peeling the open nodes again gives the same trie."""
    rng = random.Random(3)
    for seed in range(60):
        grouped = defaultdict(list)
        for c, turns in made_up_chats(seed, 40, rng.choice([2, 5, 9])).items():
            path = b"".join(sha256(repr(t).encode()).digest()[:TURN] for t in turns)
            grouped[path, tuple(len(t[1].encode()) for t in turns)].append(c)
        rows = [(path, list(sizes), len(c), min(c), 0, 0, 0) for (path, sizes), c in sorted(grouped.items())]
        whole = sorted(peel(iter(rows), complete=True))
        cuts = sorted(rng.choices(range(len(rows) + 1), k=rng.choice([1, 4, 60])))
        parts = [n for a, b in zip([0, *cuts], [*cuts, len(rows)]) for n in peel(iter(rows[a:b]), complete=False)]
        last = 3 + len(FIGURES)
        still_open = sorted((n[last], n[last + 1], *n[3:last]) for n in parts if n[last] is not None)
        joined = [n for n in parts if n[last] is None] + list(peel(iter(still_open), complete=True))
        assert sorted(joined) == whole and all(n[4] < NOBODY for n in joined)

"""Fingerprints and groups against a brute-force walk over all pairs."""

from __future__ import annotations

import random

import numpy as np
import pytest
import xxhash

from tablewright.llm import simhash
from tablewright.llm.components import connected

from .conftest import prose, table


def plain_fingerprint(text: str) -> int:
    words = text.encode().lower().split()
    shingles = [b" ".join(words[i:i + 3]) for i in range(max(len(words) - 2, min(len(words), 1)))]
    hashes = [xxhash.xxh64_intdigest(s, 42) for s in shingles]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def plain_groups(values: list[int], distance: int) -> dict[int, int]:
    group = {v: v for v in values}
    for _ in values:
        for a in values:
            for b in values:
                if (a ^ b).bit_count() <= distance:
                    group[a] = group[b] = min(group[a], group[b])
    return group


def test_fingerprints(odd_rows):
    for text in [r[1] or "" for r in odd_rows] + ["One", "one TWO", "É é A a"]:
        assert simhash.fingerprint(text, 3) % (1 << 64) == plain_fingerprint(text)


def test_groups_of_odd_rows(spark, odd_rows):
    rows = odd_rows + [(20, prose(1, 80).upper()), (21, prose(9, 90))]
    found = {(r[0], r["bits"]): r["component_id"] for r in simhash.near_duplicates(table(spark, rows)).collect()}
    assert len(found) == len(rows) - 1  # the repeated row
    by_id = {i: group for (i, _), group in found.items() if i is not None}
    assert by_id == {1: 1, 2: 2, 3: 2, 4: 2, 5: 5, 6: 6, 7: 7, 20: 1, 21: 21}
    assert found[None, 0] == 2
    assert simhash.near_duplicates(table(spark, [])).count() == 0
    kept = simhash.keep_one_per_group(table(spark, rows))
    assert kept.columns == table(spark, []).columns
    assert sorted(r[0] or 0 for r in kept.collect()) == [0, 1, 2, 5, 6, 7, 21]


@pytest.mark.parametrize("crowd", [64, 3])
@pytest.mark.parametrize("rows", [None, 10 ** 9])
def test_links_connect_all_close_fingerprints(spark, monkeypatch, crowd, rows):
    """Also with crowded bits, and with the thresholds chosen for very many rows."""
    monkeypatch.setattr(simhash, "CROWD", crowd)
    if rows:
        plan = simhash.plan_groups
        monkeypatch.setattr(simhash, "plan_groups", lambda sample, _, distance: plan(sample, rows, distance))
    rng = random.Random(3)
    values = [rng.getrandbits(64) for _ in range(30)]
    for _ in range(90):
        values.append(rng.choice(values) ^ (1 << rng.randrange(64)) ^ (1 << rng.randrange(64)))
    signed = sorted({int(np.uint64(v).astype(np.int64)) for v in values})
    links = simhash.link_fingerprints(spark.createDataFrame([(v,) for v in signed], "bits long"))
    roots = dict(map(tuple, connected(links).collect()))
    mask = (1 << 64) - 1
    expected = plain_groups([v & mask for v in signed], 2)
    ours, theirs = {}, {}
    for v in signed:
        ours.setdefault(roots.get(v, v), set()).add(v)
        theirs.setdefault(expected[v & mask], set()).add(v)
    assert sorted(map(sorted, ours.values())) == sorted(map(sorted, theirs.values()))


def test_thresholds_add_up():
    sample = np.random.default_rng(1).integers(-2 ** 63, 2 ** 63 - 1, 500)
    small, large = (simhash.plan_groups(sample, n, 2) for n in (10_000, 10 ** 10))
    assert [t for _, t in small] == [0, 0, 0]
    assert sorted(t for _, t in large) == [0, 1]
    assert sorted(b for bits, _ in large for b in bits) == list(range(64))


def test_long_chain_is_one_component(spark):
    links = spark.createDataFrame([(i, i + 1) for i in range(40)] + [(100, 101)], "a long, b long")
    assert dict(map(tuple, connected(links).collect())) == {**{i: 0 for i in range(41)}, 100: 100, 101: 100}
    assert connected(links.limit(0)).count() == 0

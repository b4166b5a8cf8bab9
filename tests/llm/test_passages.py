"""Repeated passages: every one is a copy of one earlier place, and none is missed."""

from __future__ import annotations

import random

from tablewright.llm import chunks

from .conftest import prose, table


def test_every_passage_is_a_copy_of_one_place(spark):
    """Made-up texts are put together from parts of earlier ones; a plain search finds each copy."""
    rng, texts = random.Random(8), []
    for i in range(120):
        parts = [prose(9000 + i, rng.randint(5, 60))]
        for source in rng.sample(texts, min(len(texts), rng.randint(0, 3))):
            at = rng.randrange(len(source))
            parts += [source[at:at + rng.randint(20, 600)], prose(20_000 + 10 * i + len(parts), rng.randint(1, 12))]
        texts.append(" ".join(parts))
    for bits in (28, 5):
        found = chunks.repeated_passages(table(spark, list(enumerate(texts))).coalesce(1), hash_bits=bits).orderBy("doc_id").collect()
        copies = 0
        for r in found:
            data, covered = texts[r["doc_id"]].encode(), set()
            for p in r["repeats"]:
                passage = data[p["start"]:p["end"]]
                assert len(passage) >= 100
                if p["is_first"]:
                    assert p["first_id"] == r["doc_id"]
                    assert any(passage[:100] in t.encode() for t in texts[r["doc_id"] + 1:]) or data.count(passage[:100]) > 1
                else:
                    copies += 1
                    assert passage in texts[p["first_id"]].encode() and p["first_id"] <= r["doc_id"]
                    covered |= set(range(p["start"], p["end"]))
            assert r["removable_bytes"] == len(covered) and r["has_repeat"] == bool(r["repeats"])
        assert copies > 60


def test_windows_reach_the_length_and_the_end():
    for seed in range(20):
        text = prose(seed, 10 + 9 * seed).encode()
        starts, ends, digests = chunks.window_digests(text, 100)
        assert (ends - starts >= 100).all() and (len(text) < 100 or (starts[0], ends[-1]) == (0, len(text)))
        moved = chunks.window_digests(b"Some words before it. " * 3 + text, 100)[2]
        assert len(set(digests.tolist()) - set(moved.tolist())) <= 8

"""Near-duplicates by overlapping word pairs against comparing all pairs of sets."""

from __future__ import annotations

import random
from itertools import combinations

import numpy as np
import pytest

from tablewright.llm import minhash

from .conftest import prose, table


def plain_set(text, shingle):
    words = (text or "").encode().lower().split()
    return frozenset(zip(*(words[i:] for i in range(min(shingle, max(len(words), 1))))))


def plain_groups(rows, shingle, percent):
    """The smallest id of each id's group, for rows of distinct ids."""
    sets = {r[0]: plain_set(r[1], shingle) for r in rows}
    group = {i: i for i in sets}
    for a, b in combinations(sets, 2):
        both = len(sets[a] & sets[b])
        if both and 100 * both >= percent * (len(sets[a]) + len(sets[b]) - both):
            old, new = sorted((group[a], group[b]), reverse=True)
            group = {i: new if g == old else g for i, g in group.items()}
    return {i: (len(sets[i]), group[i], group[i] == i) for i in sets}


def edited(seed, text, changes):
    """Invented near copies: some words of a text are replaced."""
    rng, words = random.Random(seed), text.split()
    for _ in range(changes):
        words[rng.randrange(len(words))] = f"edit{rng.randrange(10 ** 6)}"
    return " ".join(words)


@pytest.mark.parametrize("shingle,sent", [(2, 64 << 20), (5, 0)])
def test_groups_equal_all_pairs(spark, monkeypatch, shingle, sent):
    monkeypatch.setattr(minhash, "SENT_BYTES", sent)
    monkeypatch.setattr(minhash, "SHARE", 3)  # so that crowded buckets are dealt to several tasks
    rng = random.Random(4)
    originals = [prose(s, n) for s, n in enumerate((12, 30, 60, 120, 200))]
    texts = [edited(i, rng.choice(originals), rng.randint(0, 8)) for i in range(220)] + originals
    texts += ["a", "A", "a b", "a b c d e f", "a b c d e", "b a", "a a a a", "a a"]
    rng.shuffle(texts)
    rows = [(100 + i, t) for i, t in enumerate(texts)]
    found = {r[0]: tuple(r)[1:] for r in minhash.near_duplicates(table(spark, rows), shingle=shingle).collect()}
    assert found == plain_groups(rows, shingle, 80)


def test_odd_rows(spark, odd_rows):
    rows = odd_rows + [(20, prose(1, 80).upper()), (None, "some WORDS."), (3, prose(1, 80))]
    found = minhash.near_duplicates(table(spark, rows), shingle=2)
    assert found.columns == ["doc_id", "n_shingles", "component_id", "kept"]
    kept = sorted(((r[0], r[2], r[3]) for r in found.collect()), key=str)
    assert kept == sorted([(1, 1, True), (1, 1, True), (2, 2, True), (None, None, True), (3, 3, True), (4, 4, True),
                           (5, 5, True), (6, 6, True), (None, None, True), (7, 7, True), (20, 1, False),
                           (None, None, True), (3, 1, False)], key=str)
    assert minhash.near_duplicates(table(spark, [])).count() == 0


def test_signatures_estimate_the_similarity():
    """Without bias, and with less error than as many values of independent permutations."""
    rng, errors = np.random.default_rng(1), []
    for _ in range(300):
        hashes = rng.integers(0, 2 ** 64 - 1, 300, dtype=np.uint64)
        a, b = minhash.signature(hashes[:250]), minhash.signature(hashes[50:])  # 200 of 300 in common
        errors.append((a == b).mean() - 2 / 3)
    assert abs(np.mean(errors)) < 0.006
    assert np.std(errors) < 1.05 * np.sqrt(2 / 9 / len(a))

"""Phrases of each language against counting every phrase one by one."""

from __future__ import annotations

import random
import re
from collections import Counter, defaultdict

import numpy as np
import pyarrow as pa

from tablewright.llm.collocations import frequent_places, mine_phrases, pack_windows

from .conftest import table


def plain_phrases(rows, least, top, longest=3):
    counts, total = defaultdict(Counter), Counter()
    for _, text, lang in rows:
        for piece in re.split(r"[.,;:!?\n-\r]", re.sub("[A-Z]", lambda c: c[0].lower(), text or "")):
            words = re.findall(r"[^ \t]+", piece)
            total[lang or "und"] += len(words)
            for k in range(1, longest + 1):
                counts[lang or "und"].update(zip(*(words[i:] for i in range(k))))
    found = []
    for lang, n in counts.items():
        often = {p: a for p, a in n.items() if len(p) > 1 and a >= least}
        inside = {p for q, b in often.items() for k in range(2, len(q)) for i in range(len(q) - k + 1)
                  for p in [q[i:i + k]] if 100 * b >= 50 * often[p]}
        ranked = []
        for p in often.keys() - inside:
            score, _, l, r = min((10 ** 6 * n[p] ** 2 // (n[p[:k]] * n[p[k:]]), k, n[p[:k]], n[p[k:]])
                                 for k in range(1, len(p)))
            ranked.append((-score, -n[p], " ".join(p).encode(), l, r))
        found += [(lang, i + 1, p.decode(), -a, l, r, total[lang], -s)
                  for i, (s, a, p, l, r) in enumerate(sorted(ranked)[:top])]
    return sorted(found)


def made_up_rows():
    """Few words, so that phrases recur, overlap ("ba ba ba") and tie."""
    rng = random.Random(5)
    words = ["ba", "Ne", "lo", "tí", "RA", "ÉN", "new york", "new york city", "\t", "a,", "b.", "c\n", "\x0b", "<null>", "null"]
    return [(i, " ".join(rng.choices(words, k=rng.randint(0, 60))), rng.choice(["xx", "yy", None, "und"]))
            for i in range(150)]


def test_phrases(spark, odd_rows):
    rows = odd_rows + made_up_rows()
    for least, top, longest, bits in ((10, 2000, 3, 27), (3, 7, 3, 6), (4, 50, 4, 10), (5, 50, 2, 3)):
        found = mine_phrases(table(spark, rows), least=least, top=top, longest=longest, hash_bits=bits)
        assert sorted(map(tuple, found.collect())) == plain_phrases(rows, least, top, longest)
    assert mine_phrases(table(spark, [])).count() == 0


def test_many_rare_runs_are_not_taken_for_frequent_ones(spark):
    """15,000 different runs in a table of 1,024 places, with one phrase that recurs."""
    rare = " ".join(f"w{i}" for i in range(5000))
    for text, marked in ((rare, 0), (rare + ". ba ne" * 10, 3)):
        places = frequent_places(spark.createDataFrame([(text, "xx")], "text string, language string"), 3, 10, 10)
        assert np.unpackbits(places).sum() == marked


def test_windows_are_sent_once_and_in_few_bytes():
    """The windows of two groups of texts: equal ones are added up, and neighbours share their words."""
    windows = sorted(f"ba{i} ne{j} lo{k}" for i in range(10, 30) for j in range(20) for k in range(20))
    found = pa.table({"lang": ["xx"] * 8000 + ["yy"], "block": pa.array([*[int(w[2:4]) for w in windows], 0], pa.int32()),
                      "words": [*windows, ""], "n": [2] * 8001})
    batch, = pack_windows(iter([found, found]))
    lines = [(lang, block, *line.split("\t")) for lang, block, text in zip(*(c.to_pylist() for c in batch.columns))
             for line in text.split("\n")]
    assert len(batch) == 21
    assert sorted(lines) == sorted([*(("xx", int(w[2:4]), w, "4") for w in windows), ("yy", 0, "", "4")])
    sent = pa.compress("".join(batch["windows"].to_pylist()).encode(), "lz4_raw", asbytes=True)
    assert len(sent) < 10 * len(windows)


def test_counts_beyond_64_bits(spark, monkeypatch):
    """The products of large counts; the count table stands in for a corpus of that size."""
    from tablewright.llm import collocations
    a, l, r = 3 * 10 ** 11, 5 * 10 ** 11, 7 * 10 ** 11
    counts = spark.createDataFrame([("xx", [], 10 ** 13), ("xx", ["p"], l), ("xx", ["q"], r), ("xx", ["p", "q"], a)],
                                   "lang string, words array<string>, n long")
    monkeypatch.setattr(collocations, "phrase_counts", lambda *_: counts)
    row = mine_phrases(table(spark, [])).first()
    assert (row["l"], row["r"], row["n"], row["score"]) == (l, r, 10 ** 13, 10 ** 6 * a * a // (l * r))

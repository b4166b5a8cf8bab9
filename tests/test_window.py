"""Record breaks and running extremes against a plain Python walk of each series."""

from __future__ import annotations

import random

import pytest
from pyspark.sql import functions as F

from tablewright.plans.games import record_breaks_from, running_extremes_from


def _walk(scores):
    hi = lo = None
    out = []
    for g, s in scores:
        if s is None:
            continue
        out.append((g, s, hi, lo, hi is not None and s > hi, lo is not None and s < lo))
        hi = s if hi is None else max(hi, s)
        lo = s if lo is None else min(lo, s)
    return out


def _frame(spark, series):
    rows = [(p, g, s) for p, games in series.items() for g, s in games]
    return spark.createDataFrame(rows, "player_id bigint, game_no int, score int")


def test_recorded_examples(spark):
    a = [10, 5, 20, 20, 4, 5, 2, 25, 1]
    b = [3, 4, 21, 36, 10, 28, 35, 5, 24, 42]
    df = _frame(spark, {1: list(enumerate(a, 1)), 2: list(enumerate(b, 1))})
    got = {r["player_id"]: (r["highs"], r["lows"]) for r in record_breaks_from(df).collect()}
    assert got == {1: (2, 4), 2: (4, 0)}


@pytest.mark.parametrize("width", [1, 2, 3, 7, 4096])
def test_bucketed_equals_single_walk(spark, width):
    rnd = random.Random(width)
    series = {}
    for p in range(6):
        n = rnd.choice([1, 2, 5, 40, 300])
        series[p] = [(g, None if rnd.random() < 0.05 else rnd.randint(0, 30))
                     for g in range(1, n + 1)]
    series[99] = [(1, None), (2, None)]
    df = _frame(spark, series)
    copies = df.sample(fraction=0.1, seed=3)
    got = {(r[0], r[1]): tuple(r[2:]) for r in
           running_extremes_from(df.unionByName(copies), width).collect()}
    want = {(p, g): (s, hi, lo, h, low) for p, games in series.items()
            for g, s, hi, lo, h, low in _walk(games)}
    assert got == want
    counts = {r["player_id"]: (r["highs"], r["lows"]) for r in
              record_breaks_from(df.unionByName(copies), width).collect()}
    assert 99 not in counts
    for p, games in series.items():
        walked = _walk(games)
        if walked:
            assert counts[p] == (sum(w[4] for w in walked), sum(w[5] for w in walked))


def test_running_extremes_law_matches_counts(spark, small_dir):
    from tablewright.plans.games import record_breaks, running_extremes
    ext = running_extremes(spark, small_dir).groupBy("player_id").agg(
        F.count_if("is_high").alias("h"), F.count_if("is_low").alias("l"))
    joined = ext.join(record_breaks(spark, small_dir), "player_id")
    assert joined.filter((F.col("h") != F.col("highs")) | (F.col("l") != F.col("lows"))).count() == 0

"""Global numbering and prefix sums against brute force, across partitionings."""

from __future__ import annotations

import random

import pytest
from pyspark.sql import functions as F

from tablewright.operators.ordering import top_k_per_group, with_row_number
from tablewright.operators.stats import global_prefix_sum


@pytest.mark.parametrize("parts", [1, 3, 11])
def test_row_number_is_position_in_total_order(spark, parts):
    rnd = random.Random(parts)
    rows = [(rnd.choice(["A", "B", "C"]), i, None if rnd.random() < 0.1 else rnd.randint(0, 20))
            for i in range(500)]
    df = spark.createDataFrame(rows, "s string, d int, v int").repartition(parts)
    order = [F.col("v").desc_nulls_last(), F.col("s"), F.col("d")]
    got = {(r["s"], r["d"]): r["row_number"] for r in with_row_number(df, order).collect()}
    ranked = sorted(rows, key=lambda r: (r[2] is None, -(r[2] or 0), r[0], r[1]))
    assert got == {(s, d): k + 1 for k, (s, d, _) in enumerate(ranked)}


def test_prefix_sum_with_heavy_ties(spark):
    rnd = random.Random(1)
    rows = [(rnd.randint(0, 2), rnd.randint(0, 5), rnd.randint(1, 9)) for _ in range(300)]
    df = (spark.createDataFrame(rows, "f int, v int, w int")
          .groupBy("f", "v").agg(F.sum("w").alias("w")).repartition(5))
    got = {(r["f"], r["v"]): r["before"] for r in
           global_prefix_sum(df, [F.col("f"), F.col("v")], "w").collect()}
    keys = sorted(((r["f"], r["v"]), r["w"]) for r in df.collect())
    total = 0
    for (f, v), w in keys:
        assert got[(f, v)] == total
        total += w


def test_top_k_per_group_keeps_order_and_k(spark):
    df = spark.createDataFrame([("a", 5), ("a", 9), ("a", 7), ("a", 1), ("b", 3)], "g string, x int")
    got = top_k_per_group(df, ["g"], [F.col("x").desc()], 2).collect()
    assert sorted((r["g"], r["rank"], r["x"]) for r in got) == [("a", 1, 9), ("a", 2, 7), ("b", 1, 3)]


def test_sorted_quotes_arrive_in_order(spark, mid_dir):
    from tablewright.plans.prices import sorted_quotes
    numbers = [r["row_number"] for r in sorted_quotes(spark, mid_dir).select("row_number").collect()]
    assert numbers == list(range(1, len(numbers) + 1))

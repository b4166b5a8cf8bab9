"""Correlation, chi-square and summaries on exact hand-worked cases."""

from __future__ import annotations

import math
import random

from pyspark.sql import functions as F

from tablewright.functions.columns import safe_corr
from tablewright.operators import stats


def _matrix(df):
    return {(r["i"], r["j"]): r["corr"] for r in df.collect()}


def _vectors(spark):
    # four vectors with index 2 always zero (a constant feature)
    rows = [(1, 1.0, 0.0, 0.0, -2.0), (2, 4.0, 5.0, 0.0, 3.0), (3, 6.0, 7.0, 0.0, 8.0),
            (4, 9.0, 0.0, 0.0, 1.0)]
    return spark.createDataFrame(rows, "id int, a double, b double, c double, d double")


def test_pearson_matrix_exact(spark):
    m = _matrix(stats.pearson_matrix(_vectors(spark), ["a", "b", "c", "d"]))
    assert abs(m[(0, 1)] - 2 / math.sqrt(1292)) < 1e-12
    assert m[(0, 0)] == 1.0 and m[(1, 0)] == m[(0, 1)]
    assert m[(2, 2)] is None and m[(0, 2)] is None and m[(2, 3)] is None


def test_spearman_matrix_exact_and_monotone_invariant(spark):
    df = _vectors(spark)
    m = _matrix(stats.spearman_matrix(df, "id", ["a", "b", "c", "d"]))
    assert abs(m[(0, 3)] - 0.4) < 1e-12
    assert m[(2, 2)] is None
    warped = df.withColumn("a", F.exp("a")).withColumn("d", F.col("d") * 3 + 1)
    m2 = _matrix(stats.spearman_matrix(warped, "id", ["a", "b", "c", "d"]))
    for k, v in m.items():
        assert (v is None and m2[k] is None) or abs(v - m2[k]) < 1e-12


def test_ranking_tasks_grow_with_the_rows(spark, monkeypatch):
    monkeypatch.setattr(stats, "VALUES_PER_TASK", 50)
    df = spark.range(1000).selectExpr("id", "id % 2 AS a", "id * 7 % 1000 AS b")
    ranks = stats.average_ranks(df, "id", ["a", "b"])
    assert ranks.count() == 1000
    per_task = ranks.groupBy(F.spark_partition_id().alias("task")).count().agg(F.max("count")).first()[0]
    assert per_task < 60


def test_spearman_ties_across_many_partitions(spark):
    rnd = random.Random(7)
    rows = [(i, float(rnd.randint(0, 3)), float(rnd.random())) for i in range(400)]
    df = spark.createDataFrame(rows, "id int, x double, y double").repartition(7)
    got = _matrix(stats.spearman_matrix(df, "id", ["x", "y"]))[(0, 1)]

    def ranks(values):
        order = sorted(range(len(values)), key=lambda k: values[k])
        r = [0.0] * len(values)
        i = 0
        while i < len(order):
            j = i
            while j + 1 < len(order) and values[order[j + 1]] == values[order[i]]:
                j += 1
            for k in range(i, j + 1):
                r[order[k]] = (i + j) / 2 + 1
            i = j + 1
        return r

    rx, ry = ranks([r[1] for r in rows]), ranks([r[2] for r in rows])
    mx, my = sum(rx) / len(rx), sum(ry) / len(ry)
    cov = sum((a - mx) * (b - my) for a, b in zip(rx, ry))
    want = cov / math.sqrt(sum((a - mx) ** 2 for a in rx) * sum((b - my) ** 2 for b in ry))
    assert abs(got - want) < 1e-12


def test_chi_square_exact(spark):
    rows = [(0.0, 0.5, 10.0), (0.0, 1.5, 20.0), (1.0, 1.5, 30.0), (0.0, 3.5, 30.0),
            (0.0, 3.5, 40.0), (1.0, 3.5, 40.0)]
    df = spark.createDataFrame(rows, "label double, f0 double, f1 double")
    got = {r["feature"]: r for r in stats.chi_square(df, ["f0", "f1"], "label").collect()}
    assert abs(got["f0"]["statistic"] - 0.75) < 1e-12 and got["f0"]["dof"] == 2
    assert abs(got["f1"]["statistic"] - 1.5) < 1e-12 and got["f1"]["dof"] == 3
    assert abs(got["f0"]["p_value"] - 0.6872892787909722) < 1e-9
    assert abs(got["f1"]["p_value"] - 0.6822703303362126) < 1e-9


def test_chi_square_constant_feature_and_nulls(spark):
    rows = [("a", "x", "yes"), ("a", None, "no"), ("a", "y", "no"), ("a", "x", "no")]
    df = spark.createDataFrame(rows, "k string, m string, y string")
    got = {r["feature"]: r for r in stats.chi_square(df, ["k", "m"], "y").collect()}
    assert got["k"]["statistic"] == 0.0 and got["k"]["dof"] == 0 and got["k"]["p_value"] == 1.0
    # m leaves out its NULL row: 3 rows, table x:(yes 1, no 1), y:(no 1)
    assert got["m"]["dof"] == 1
    assert abs(got["m"]["statistic"] - 0.75) < 1e-12


def test_chi_square_sf_known_values():
    assert abs(stats.chi_square_sf(3.841458820694124, 1) - 0.05) < 1e-9
    assert abs(stats.chi_square_sf(2.0, 2) - math.exp(-1.0)) < 1e-12
    assert abs(stats.chi_square_sf(30.0, 10) - 0.000857) < 1e-6
    assert stats.chi_square_sf(5000.0, 3) < 1e-12
    assert stats.chi_square_sf(0.0, 4) == 1.0


def test_weighted_summary_two_rows(spark):
    df = spark.createDataFrame([("s", 2.0, 3.0, 5.0, 1.0), ("s", 4.0, 6.0, 7.0, 2.0)],
                               "k string, a double, b double, c double, w double")
    got = {r["feature"]: r for r in stats.weighted_summary(df, ["k"], ["a", "b", "c"], "w").collect()}
    assert abs(got["a"]["mean"] - 10 / 3) < 1e-12 and abs(got["a"]["variance"] - 2.0) < 1e-12
    assert abs(got["b"]["mean"] - 5.0) < 1e-12 and abs(got["b"]["variance"] - 4.5) < 1e-12
    assert abs(got["c"]["mean"] - 19 / 3) < 1e-12 and abs(got["c"]["variance"] - 2.0) < 1e-12


def test_weighted_summary_reliability_weights_and_single_row(spark):
    rows = [("s", float(i % 4 - 1), float(i % 3 + 1)) for i in range(20)] + [("t", 5.0, 3.0)]
    df = spark.createDataFrame(rows, "k string, x double, w double")
    got = {r["k"]: r for r in stats.weighted_summary(df, ["k"], ["x"], "w").collect()}
    assert abs(got["s"]["variance"] - 1.245810) < 1e-6
    assert got["t"]["mean"] == 5.0 and got["t"]["variance"] is None


def test_feature_summary_unweighted(spark):
    df = spark.createDataFrame([("s", 2.0, 3.0, 5.0), ("s", 4.0, 6.0, 7.0), ("t", 1.0, 1.0, 1.0)],
                               "k string, a double, b double, c double")
    got = {(r["k"], r["feature"]): r for r in
           stats.feature_summary(df, ["k"], ["a", "b", "c"]).collect()}
    assert got[("s", "a")]["mean"] == 3.0 and got[("s", "b")]["variance"] == 4.5
    assert got[("t", "a")]["n"] == 1 and got[("t", "a")]["variance"] is None


def test_constant_columns_over_many_partitions_have_no_correlation(spark):
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    try:
        rows = spark.range(0, 490, 1, 10).select("id", F.lit(1.0).alias("one"), F.lit(0.1).alias("tenth"),
                                                 (F.col("id") % 7).cast("double").alias("x"))
        assert rows.agg(safe_corr("one", "x"), safe_corr("x", "tenth")).first() == (None, None)
        for matrix in (stats.pearson_matrix(rows, ["one", "tenth", "x"]),
                       stats.spearman_matrix(rows, "id", ["one", "tenth", "x"])):
            found = {(r["i"], r["j"]): r["corr"] for r in matrix.collect()}
            assert {k for k, v in found.items() if v is not None} == {(2, 2)}
    finally:
        spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "true")


def test_chi_square_tail_of_many_degrees():
    assert abs(stats.chi_square_sf(1e8, 10 ** 8) - 0.49998) < 1e-5

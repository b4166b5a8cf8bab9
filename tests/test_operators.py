"""Recoding, aggregates and deduplication on hand-made rows: NULLs, empty and one-row
tables and repeats."""

from __future__ import annotations

from pyspark.sql import functions as F

from tablewright.operators import aggregate as A
from tablewright.operators import transform as T
from tablewright.operators.dedupe import distinct_by_key, distinct_rows, latest_per_key


def _quotes(spark):
    rows = [("2016-01-04", 500.0, 470.0, 100), ("2016-02-01", 470.0, 490.0, 0),
            ("2017-01-03", None, 400.0, 50), ("2017-06-01", 610.0, None, 70)]
    return spark.createDataFrame(rows, "day string, high double, close double, volume int") \
        .withColumn("day", F.to_timestamp_ntz("day"))


def test_recode_and_try_cast_under_ansi(spark):
    df = spark.createDataFrame([("yes",), ("no",), ("maybe",), (None,)], "y string")
    step1 = T.recode("y", {"yes": "1", "no": "2"})
    step2 = T.recode(T.cast_column(step1, "int"), {1: 0, 2: 1}, otherwise=F.lit(None))
    assert [r[0] for r in df.select(step1).collect()] == ["1", "2", "maybe", None]
    assert [r[0] for r in df.select(step2).collect()] == [0, 1, None, None]


def test_counts_and_shares(spark):
    df = _quotes(spark)
    row = df.agg(A.count_where(F.col("close") < 480).alias("n"),
                 A.percent_where(F.col("high") > 480).alias("p"),
                 A.percent_where(F.col("high") > 480, denominator=3, truncate=True).alias("t")
                 ).first()
    assert row["n"] == 2 and row["p"] == 50.0 and row["t"] == 66
    empty = df.limit(0).agg(A.percent_where(F.col("high") > 1).alias("p")).first()
    assert empty["p"] is None


def test_describe(spark):
    df = _quotes(spark)
    d = {r["column_name"]: r for r in A.describe_columns(df, ["high", "volume"]).collect()}
    assert d["high"]["n"] == 3 and d["volume"]["max"] == 100.0
    one = A.describe_columns(df.limit(1), ["high"]).first()
    assert one["n"] == 1 and one["stddev"] is None


def test_dedupe_operators(spark):
    df = spark.createDataFrame([(1, "a", 10), (1, "a", 10), (2, "b", 5), (2, "b", 7)],
                               "id int, k string, v int")
    assert distinct_rows(df).count() == 3
    assert distinct_by_key(df.limit(2), ["id"]).count() == 1
    latest = {r["id"]: r["v"] for r in latest_per_key(df, ["id"], "v").collect()}
    assert latest == {1: 10, 2: 7}

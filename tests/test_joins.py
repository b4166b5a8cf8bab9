"""The frequency-split lookup join equals a plain join, with a hot key present."""

from __future__ import annotations

from collections import Counter

from pyspark.sql import functions as F

from tablewright.operators.joins import frequency_split_join


def test_split_join_equals_plain_join_with_hot_key(spark):
    # one key holds a third of the rows, the others are rare
    rows = [(i, "hot" if i % 3 == 0 else f"k{i % 97}") for i in range(3000)]
    big = spark.createDataFrame(rows, "id int, key string")
    lookup = big.groupBy("key").agg(F.count(F.lit(1)).alias("n")) \
        .withColumn("label", F.length("key"))
    got = frequency_split_join(big, lookup, ["key"], "n", fraction=0.05)
    want = big.join(lookup, "key")
    assert sorted(got.select("id", "key", "label").collect()) == \
        sorted(want.select("id", "key", "label").collect())
    plan = got._jdf.queryExecution().executedPlan().toString()
    assert "BroadcastHashJoin" in plan or "BroadcastExchange" in plan


def test_split_join_drops_keys_missing_from_lookup(spark):
    big = spark.createDataFrame([(1, "a"), (2, "b"), (3, None)], "id int, key string")
    lookup = spark.createDataFrame([("a", 1)], "key string, n long")
    assert [r["id"] for r in frequency_split_join(big, lookup, ["key"], "n").collect()] == [1]


def test_rows_of_a_frequent_key_are_spread_over_the_tasks(spark):
    big = spark.range(4000).selectExpr("id", "if(id % 4 > 0, -1, id) AS k")
    lookup = big.groupBy("k").count()
    threshold = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        joined = frequency_split_join(big, lookup, ["k"], "count", fraction=0.1, tasks=400)
        sizes = [r["count"] for r in joined.groupBy(F.spark_partition_id()).count().collect()]
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", threshold)
    assert sum(sizes) == 4000 and max(sizes) < 100


def test_rows_of_frequent_keys_stay_where_they_are_read(spark):
    big = spark.range(0, 4000, 1, 8).selectExpr("id", "if(id % 4 > 0, -1, id) AS k", "spark_partition_id() AS home")
    lookup = big.groupBy("k").count()
    joined = frequency_split_join(big, lookup, ["k"], "count", fraction=0.1, reread=True)
    tasks = joined.filter("k = -1").select("home", F.spark_partition_id().alias("task")) \
        .groupBy("home").agg(F.count_distinct("task"), F.count("*"))
    assert sorted(map(tuple, tasks.collect())) == [(home, 1, 375) for home in range(8)]


def test_reading_the_big_side_twice_changes_no_row(spark):
    rows = [(1, "a", 0.5), (1, "a", 0.5), (2, "a", None), (3, "b", 1.0), (4, None, 1.0), (5, "lost", 2.0)]
    big = spark.createDataFrame(rows * 3 + [(6, "c", 0.0)], "id int, key string, x double")
    lookup = spark.createDataFrame([("a", 9, "A"), ("b", 3, None), ("c", 1, "C"), (None, 3, "N")],
                                   "key string, n long, label string")
    once, twice = (frequency_split_join(big, lookup, ["key"], "n", fraction=0.2, reread=r) for r in (False, True))
    assert once.columns == twice.columns
    found = Counter(map(tuple, twice.collect()))
    assert found == Counter(map(tuple, once.collect())) and sum(found.values()) == 13
    assert frequency_split_join(big.limit(0), lookup, ["key"], "n", reread=True).count() == 0

"""Laws the reports must keep on real tables."""

from __future__ import annotations

import os

from pyspark.sql import functions as F

from tablewright.operators.features import keyed_split
from tablewright.plans import bank, prices


def test_keyed_split_share_and_partition_independence(spark):
    ids = spark.range(0, 200000).withColumnRenamed("id", "contact_id")
    split = keyed_split(ids, "contact_id", (0.7, 0.3), 1234)
    share = split.agg(F.avg((F.col("split") == "test").cast("double"))).first()[0]
    assert abs(share - 0.3) <= 0.01
    again = keyed_split(ids.repartition(13), "contact_id", (0.7, 0.3), 1234)
    assert split.exceptAll(again).count() == 0


def test_keyed_split_of_contacts_is_exhaustive_and_disjoint(spark, odd_dir):
    split = bank.keyed_split_contacts(spark, odd_dir)
    distinct = bank.contacts(spark, odd_dir).select("contact_id").distinct().count()
    assert split.count() == distinct == split.select("contact_id").distinct().count()
    assert {r[0] for r in split.select("split").distinct().collect()} <= {"train", "test"}


def test_yearly_report_counts_agree_with_yearly_stats(spark, odd_dir):
    report = prices.price_yearly_report(spark, odd_dir)
    stats = prices.yearly_price_stats(spark, odd_dir)
    assert report.select(*stats.columns).exceptAll(stats).count() == 0
    assert report.filter(F.col("days_close_below_600") > F.col("bars")).count() == 0

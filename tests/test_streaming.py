"""Streaming jobs on small made-up deliveries: late rows, redeliveries, replays
and a restart from the checkpoint."""

from __future__ import annotations

import datetime as dt
import os

from pyspark.sql import Row

from tablewright.sources.tables import table_schema
from tablewright.streaming.common import batch_writer, last_snapshot, read_keyed_table, run_to_completion
from tablewright.streaming.quotes import read_quote_table, start_quote_upsert
from tablewright.streaming.visits import (
    read_deduped_visits, read_window_counts, start_visit_click_counts, start_visit_dedupe)

T0 = dt.datetime(2024, 1, 10, 9, 15)


def _visit(vid, minutes, country, clicked, late_hours=0):
    ts = T0 + dt.timedelta(minutes=minutes)
    return Row(visit_id=vid, daily_time_spent_on_site=50.0, age=30, area_income=1000.0,
               daily_internet_usage=150.0, ad_topic_line="made-up headline", city="Town",
               male=1, country=country, visit_ts=ts,
               logged_at=ts + dt.timedelta(hours=late_hours), clicked_on_ad=clicked)


def _deliver(spark, folder, rows, table):
    spark.createDataFrame(rows, table_schema(table)).coalesce(1).write.mode("append").parquet(folder)


def test_click_counts_with_late_rows_redeliveries_and_restart(spark, workdir):
    src, sink, ckpt = (os.path.join(workdir, x) for x in ("src", "sink", "ckpt"))
    first = [_visit(1, 0, "Velmoria", 1), _visit(2, 10, " velmoria", 0),
             _visit(3, 70, None, 1), _visit(1, 0, "Velmoria", 1)]
    _deliver(spark, src, first, "ad_visits")
    run_to_completion(start_visit_click_counts(spark, src, sink, ckpt, max_files_per_trigger=1))
    # later files: a copy of visit 2, a row two days late, a visit two days on
    second = [_visit(2, 10, " velmoria", 0), _visit(4, 20, "VELMORIA ", 1, late_hours=48)]
    third = [_visit(5, 60 * 48, "Velmoria", 0)]
    _deliver(spark, src, second, "ad_visits")
    _deliver(spark, src, third, "ad_visits")
    run_to_completion(start_visit_click_counts(spark, src, sink, ckpt, max_files_per_trigger=1))
    got = {(r["country"], r["window_start"]): (r["visits"], r["clicks"])
           for r in read_window_counts(spark, sink).collect()}
    h9 = dt.datetime(2024, 1, 10, 9)
    assert got == {("velmoria", h9): (3, 2), (None, dt.datetime(2024, 1, 10, 10)): (1, 1),
                   ("velmoria", dt.datetime(2024, 1, 12, 9)): (1, 0)}


def test_dedupe_stream_never_writes_a_visit_twice(spark, workdir):
    src, sink, ckpt = (os.path.join(workdir, x) for x in ("src", "sink", "ckpt"))
    _deliver(spark, src, [_visit(1, 0, "A", 1), _visit(1, 0, "A", 1), _visit(2, 5, "B", 0)],
             "ad_visits")
    run_to_completion(start_visit_dedupe(spark, src, sink, ckpt))
    _deliver(spark, src, [_visit(2, 5, "B", 0), _visit(3, 9, "C", 0)], "ad_visits")
    run_to_completion(start_visit_dedupe(spark, src, sink, ckpt))
    run_to_completion(start_visit_dedupe(spark, src, sink, ckpt))
    ids = sorted(r["visit_id"] for r in read_deduped_visits(spark, sink).collect())
    assert ids == [1, 2, 3]


def _bar(symbol, day, close, ingested_hours):
    d = dt.datetime(2016, 3, day)
    return Row(symbol=symbol, trade_date=d, open=10.0, high=12.0, low=9.0, close=close,
               volume=100, adj_close=close, ingested_at=d + dt.timedelta(hours=ingested_hours))


def test_quote_upsert_keeps_latest_delivery(spark, workdir):
    src, sink, ckpt = (os.path.join(workdir, x) for x in ("src", "sink", "ckpt"))
    _deliver(spark, src, [_bar("ABCD", 1, 10.0, 18), _bar("ABCD", 2, 11.0, 18)], "price_bars")
    run_to_completion(start_quote_upsert(spark, src, sink, ckpt))
    # a restatement of day 1, a stale (earlier) delivery of day 2 and an exact repeat
    _deliver(spark, src, [_bar("ABCD", 1, 10.5, 90), _bar("ABCD", 2, 99.0, 1),
                          _bar("ABCD", 2, 11.0, 18), _bar("WXYZ", 1, 5.0, 18)], "price_bars")
    run_to_completion(start_quote_upsert(spark, src, sink, ckpt))
    got = {(r["symbol"], r["trade_date"].day): r["close"] for r in read_quote_table(spark, sink).collect()}
    assert got == {("ABCD", 1): 10.5, ("ABCD", 2): 11.0, ("WXYZ", 1): 5.0}


def test_dedupe_stream_with_bounded_state(spark, workdir):
    src, sink, ckpt = (os.path.join(workdir, x) for x in ("src", "sink", "ckpt"))
    _deliver(spark, src, [_visit(1, 0, "A", 1), _visit(2, 5, "B", 0)], "ad_visits")
    _deliver(spark, src, [_visit(1, 0, "A", 1), _visit(3, 60, "C", 0)], "ad_visits")
    run_to_completion(start_visit_dedupe(spark, src, sink, ckpt, max_files_per_trigger=1,
                                         redelivery_window="4 days"))
    ids = sorted(r["visit_id"] for r in read_deduped_visits(spark, sink).collect())
    assert ids == [1, 2, 3]


def test_replayed_batch_attempts_collapse(spark, workdir):
    sink = os.path.join(workdir, "sink")
    write = batch_writer(sink, ["k", "d"])
    batch = spark.createDataFrame([("a", 1, 10), ("b", 1, 20)], "k string, d int, v int")
    write(batch, 0)
    write(batch, 0)
    write(spark.createDataFrame([("a", 1, 11)], "k string, d int, v int"), 1)
    got = {(r["k"], r["v"]) for r in read_keyed_table(spark, sink, ["k", "d"]).collect()}
    assert got == {("a", 11), ("b", 20)}


def test_snapshot_and_later_batches_equal_the_full_log(spark, workdir):
    log, sink = os.path.join(workdir, "log"), os.path.join(workdir, "sink")
    plain = batch_writer(log, ["k"], "v", snapshot_every=1000)
    write = batch_writer(sink, ["k"], "v", snapshot_every=2)
    batches = [[("a", 1), ("b", 5)], [("a", 3)], [("b", 2), ("c", 1)], [("a", 2)], [("d", 9), ("a", 4)]]
    for i, rows in enumerate(batches):
        batch = spark.createDataFrame(rows, "k string, v int")
        for _ in range(1 + i % 2):  # every other batch is written a second time
            plain(batch, i)
            write(batch, i)
    write(batch, 4)
    assert last_snapshot(spark, log) == (-1, None) and last_snapshot(spark, sink)[0] == 3
    got = read_keyed_table(spark, sink, ["k"], "v")
    assert sorted(got.collect()) == sorted(read_keyed_table(spark, log, ["k"], "v").collect()) \
        == [("a", 4), ("b", 5), ("c", 1), ("d", 9)]
    assert not any("_batch=3" in f or "_batch=0" in f for f in got.inputFiles())

"""Whole jobs from an input location to an output folder: side outputs, text
inputs, saved models, and reruns that leave the same tables."""

from __future__ import annotations

import glob
import math
import os

from pyspark.sql import functions as F

from tablewright.plans import bank, flowers, games, prices, samples, visits
from tablewright.sources.delimited import read_quote_files
from tablewright.sources.tables import read_table, table_path


def _same(a, b):
    """Equal multisets of rows; doubles may differ in the last bits because sums
    run in a different order over a different partitioning."""
    def key(r):
        return tuple((x is None, str(x)) for x in r if not isinstance(x, float))

    left, right = sorted(a.collect(), key=key), sorted(b.collect(), key=key)
    assert len(left) == len(right)
    for x, y in zip(left, right):
        for u, v in zip(x, y):
            if isinstance(u, float) and isinstance(v, float):
                assert math.isclose(u, v, rel_tol=1e-9, abs_tol=1e-12), (x, y)
            else:
                assert u == v, (x, y)


def _side(output_dir, name):
    """A table or model that the only run in ``output_dir`` has written."""
    return glob.glob(os.path.join(output_dir, "run=*", name))[0]


def _csv(spark, tables_dir, table, out, **opts):
    writer = read_table(spark, tables_dir, table).write.option("header", True) \
        .option("timestampNTZFormat", "yyyy-MM-dd HH:mm:ss[.SSSSSS]")
    for k, v in opts.items():
        writer = writer.option(k, v)
    writer.csv(out)
    return out


def test_quote_load_job_quarantines_and_is_idempotent(spark, odd_dir, workdir):
    src = table_path(odd_dir, "price_bars")
    clean = prices.quote_load_job(spark, src, workdir)
    _same(clean, prices.quote_load(spark, odd_dir))
    bad = spark.read.parquet(_side(workdir, "quarantine"))
    raw = read_table(spark, odd_dir, "price_bars")
    assert bad.count() + raw.filter(prices.validity_reason(raw).isNull()).count() == raw.count()
    assert bad.filter(F.col("reason").isNull()).count() == 0
    assert clean.groupBy("symbol", "trade_date").count().filter("count > 1").count() == 0
    before = sorted(clean.collect())
    again = prices.quote_load_job(spark, src, workdir)
    assert sorted(again.collect()) == before


def test_price_report_job_from_headed_text(spark, small_dir, workdir):
    text = _csv(spark, small_dir, "price_bars", os.path.join(workdir, "in.csv"))
    report = prices.price_report_job(spark, text, os.path.join(workdir, "out"), fmt="csv")
    _same(report, prices.price_report(spark, small_dir))
    for side in ("hv_ratio", "yearly_max_high", "monthly_mean_close"):
        assert spark.read.parquet(_side(os.path.join(workdir, "out"), side)).count() > 0
    screen = prices.price_screen_job(spark, text, os.path.join(workdir, "screen"), fmt="csv")
    _same(screen, prices.price_screen(spark, small_dir))


def test_visit_dedupe_job_rerun_and_doubled_input(spark, odd_dir, workdir):
    out = os.path.join(workdir, "visits")
    first = visits.visit_dedupe_job(spark, table_path(odd_dir, "ad_visits"), out)
    n = first.count()
    assert n == read_table(spark, odd_dir, "ad_visits").select("visit_id").distinct().count()
    before = sorted(first.collect())
    assert sorted(visits.visit_dedupe_job(spark, table_path(odd_dir, "ad_visits"), out)
                  .collect()) == before
    doubled = os.path.join(workdir, "doubled")
    raw = read_table(spark, odd_dir, "ad_visits")
    raw.unionByName(raw).write.parquet(doubled)
    again = visits.visit_dedupe_job(spark, doubled, os.path.join(workdir, "visits2"))
    assert sorted(again.collect()) == before


def test_rewritten_input_parameters_and_jobs_get_their_own_results(spark, small_dir, odd_dir, workdir):
    out, source = os.path.join(workdir, "out"), os.path.join(workdir, "game_scores.parquet")
    for tables in (small_dir, odd_dir):  # the second time under the same file name
        read_table(spark, tables, "game_scores").write.mode("overwrite").parquet(source)
        _same(games.record_breaks_job(spark, source, out), games.record_breaks(spark, tables))
    bars = table_path(small_dir, "price_bars")
    for limit in (600.0, 1.0):
        _same(prices.price_report_job(spark, bars, out, close_below=limit),
              prices.price_report_from(prices.current_bars(read_table(spark, small_dir, "price_bars")), limit, 500.0))
    _same(prices.price_screen_job(spark, bars, out), prices.price_screen(spark, small_dir))


def test_stopped_run_is_completed(spark, small_dir, workdir):
    bars = table_path(small_dir, "price_bars")
    prices.quote_load_job(spark, bars, workdir)
    run = os.path.dirname(_side(workdir, "clean"))
    kept = _side(workdir, "quarantine")
    before = os.stat(os.path.join(kept, "_SUCCESS")).st_mtime_ns
    for marker in (os.path.join(run, "_SUCCESS"), os.path.join(run, "clean", "_SUCCESS")):
        os.remove(marker)  # as if the run had stopped while it wrote the clean table
    _same(prices.quote_load_job(spark, bars, workdir), prices.quote_load(spark, small_dir))
    assert os.stat(os.path.join(kept, "_SUCCESS")).st_mtime_ns == before


def test_click_model_job_and_scoring_from_saved_model(spark, small_dir, workdir):
    metrics = visits.click_model_job(spark, table_path(small_dir, "ad_visits"), workdir)
    assert metrics["test_rows"] > 0 and 0.0 <= metrics["accuracy"] <= 1.0
    conf = spark.read.parquet(_side(workdir, "confusion"))
    assert conf.count() == 4 and conf.agg(F.sum("n")).first()[0] == metrics["test_rows"]
    scored = visits.visit_scoring_job(spark, table_path(small_dir, "ad_visits"),
                                      _side(workdir, "model"), os.path.join(workdir, "s"))
    again = visits.click_model_job(spark, table_path(small_dir, "ad_visits"), workdir)
    assert again == metrics
    fresh = visits.visit_click_scoring(spark, small_dir)
    joined = scored.join(fresh, "visit_id")
    assert joined.count() == fresh.count() == scored.count()
    diff = joined.filter(F.abs(scored["probability"] - fresh["probability"]) > 1e-9)
    assert diff.count() == 0


def test_compare_classifiers_job_from_semicolon_text(spark, small_dir, workdir):
    text = _csv(spark, small_dir, "bank_contacts", os.path.join(workdir, "bank.csv"),
                sep=";", quoteAll=True)
    table = bank.compare_classifiers_job(spark, text, os.path.join(workdir, "out"), fmt="csv")
    assert {r["model"] for r in table.collect()} == {"linear_svc", "decision_tree", "perceptron"}
    coef = spark.read.parquet(_side(os.path.join(workdir, "out"), "svc_coefficients"))
    assert coef.count() == len(bank.MODEL_FEATURES) + 1
    assert spark.read.parquet(_side(os.path.join(workdir, "out"), "tree_rules")).count() > 1


def test_species_perceptron_job_from_headerless_text(spark, mid_dir, workdir):
    text = os.path.join(workdir, "flowers.csv")
    read_table(spark, mid_dir, "flower_samples").write.option("header", False).csv(text)
    out = flowers.species_perceptron_job(spark, text, os.path.join(workdir, "out"), fmt="csv")
    assert out["test_rows"] > 0 and out["accuracy"] >= 0.8


def test_sample_jobs(spark, small_dir, workdir):
    examples = samples.sample_lines_parse_job(spark, table_path(small_dir, "sample_lines"),
                                              os.path.join(workdir, "parse"))
    _same(examples, samples.sample_lines_parse(spark, small_dir))
    summary = samples.holdout_job(spark, table_path(small_dir, "sample_lines"),
                                  os.path.join(workdir, "tree"), "tree").first()
    assert summary["train_rows"] + summary["test_rows"] == \
        examples.filter(F.col("dataset") == "binary").count()
    assert spark.read.parquet(_side(os.path.join(workdir, "tree"), "tree_rules")).count() > 0


def test_record_breaks_job(spark, odd_dir, workdir):
    out = games.record_breaks_job(spark, table_path(odd_dir, "game_scores"),
                                  os.path.join(workdir, "rb"))
    _same(out, games.record_breaks(spark, odd_dir))
    assert os.path.isdir(_side(os.path.join(workdir, "rb"), "record_breaks"))


def test_raw_sparse_text(spark, small_dir, workdir):
    source = os.path.join(workdir, "lines.txt")
    with open(source, "w") as f:  # made-up lines, three of them malformed
        f.write("1 2:0.5 7:1\n1 2:0.5 7:1\n0\n  0   3:0  4:2 \n\nx 1:1\n1 3:1 2:1\n")
    got = samples.sparse_files_job(spark, {"made-up": source}, os.path.join(workdir, "out"))
    assert sorted((r["label"], r["width"], r["feature_indices"], r["feature_values"]) for r in got.collect()) == [
        (0.0, 7, [], []), (0.0, 7, [4], [2.0]), (1.0, 7, [2, 7], [0.5, 1.0]), (1.0, 7, [2, 7], [0.5, 1.0])]
    assert spark.read.parquet(_side(os.path.join(workdir, "out"), "quarantine")).count() == 3

    binary = os.path.join(workdir, "binary")
    read_table(spark, small_dir, "sample_lines").filter("dataset = 'binary'").select("line").write.text(binary)
    summary = samples.holdout_job(spark, binary, os.path.join(workdir, "forest"), "forest", "sparse").first()
    assert summary["test_rows"] > 0
    rules = spark.read.parquet(_side(os.path.join(workdir, "forest"), "tree_rules"))
    assert rules.select("tree").distinct().count() == 10


def test_quote_files_in_any_column_order(spark, workdir):
    source = os.path.join(workdir, "quotes")
    os.mkdir(source)
    for name, lines in {"007": ["Date,Open,High,Low,Close,Volume,Adj Close", "2016-01-04,1.5,2.5,1,2,100,1.9"],
                        "WX YZ": ["Adj Close,Close,Date,High,Low,Open,Volume", "3.5,4,2016-01-05 00:00:00,5,3,,7"]}.items():
        with open(os.path.join(source, f"{name}.csv"), "w") as f:
            f.write("\n".join(lines) + "\n")
    got = prices.quote_files_job(spark, source, os.path.join(workdir, "out")).orderBy("symbol").collect()
    assert [(r["symbol"], r["trade_date"].day, r["open"], r["close"], r["volume"], r["adj_close"]) for r in got] == [
        ("007", 4, 1.5, 2.0, 100, 1.9), ("WX YZ", 5, None, 4.0, 7, 3.5)]
    assert spark.read.parquet(_side(os.path.join(workdir, "out"), "report")).count() == 2


def test_quote_files_of_differing_width(spark, workdir):
    # made-up quotes; the file with the most columns is neither the first nor the largest
    source = os.path.join(workdir, "quotes")
    os.mkdir(source)
    narrow, wide = ["Date,Close", *["2016-01-04,2"] * 20], ["Date,Open,High,Low,Volume,Adj Close,Close", "2016-01-05,1,5,3,7,3.5,4"]
    for name, lines in {"A": narrow, "B": wide, "C": narrow}.items():
        with open(os.path.join(source, f"{name}.csv"), "w") as f:
            f.write("\n".join(lines) + "\n")
    got = read_quote_files(spark, source).distinct().orderBy("symbol").collect()
    assert [(r["symbol"], r["open"], r["close"], r["adj_close"]) for r in got] == [
        ("A", None, 2.0, None), ("B", 1.0, 4.0, 3.5), ("C", None, 2.0, None)]


def test_flower_file_without_ids(spark, mid_dir, workdir):
    source, out = os.path.join(workdir, "flowers"), os.path.join(workdir, "out")
    flowers.samples(spark, mid_dir).drop("sample_id").write.csv(source)
    table = flowers.flower_file_job(spark, source, out).collect()
    right = sum(r["samples"] for r in table if r["species"] == r["predicted_species"])
    total = sum(r["samples"] for r in table)
    assert len(table) == 9 and right >= 0.8 * total
    assert spark.read.parquet(_side(out, "accuracy")).first()["test_rows"] == total

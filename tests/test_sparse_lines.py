"""Sparse labelled lines: valid forms, every malformed form, and a round trip."""

from __future__ import annotations

import random

from tablewright.plans.samples import parse_from
from tablewright.sources.sparse_lines import parse_sparse_lines


def _parse(spark, lines):
    df = spark.createDataFrame([(i, ds, ln) for i, (ds, ln) in enumerate(lines)],
                               "line_id bigint, dataset string, line string")
    ok, bad = parse_sparse_lines(df)
    return ({r["line_id"]: r for r in ok.collect()}, {r["line_id"]: r["reason"] for r in bad.collect()})


def test_valid_lines_become_dense_arrays(spark):
    ok, bad = _parse(spark, [("multiclass", "1 1:-0.5 2:0.25 4:1 "),
                             ("multiclass", "  2   3:0.5"),
                             ("multiclass", "0"),
                             ("binary", "1 1:5 692:255")])
    assert not bad
    assert ok[0]["label"] == 1.0 and ok[0]["features"] == [-0.5, 0.25, 0.0, 1.0]
    assert ok[0]["nnz"] == 3
    assert ok[1]["features"] == [0.0, 0.0, 0.5, 0.0] and ok[1]["label"] == 2.0
    assert ok[2]["features"] == [0.0] * 4 and ok[2]["nnz"] == 0
    f = ok[3]["features"]
    assert len(f) == 692 and f[0] == 5.0 and f[691] == 255.0 and sum(f) == 260.0


def test_malformed_lines_are_quarantined(spark):
    # deliberately malformed lines made up for the test
    ok, bad = _parse(spark, [("multiclass", ""),
                             ("multiclass", "   "),
                             ("multiclass", "x 1:0.5"),
                             ("multiclass", "1 1=0.5"),
                             ("multiclass", "1 2:0.5 1:0.5"),
                             ("multiclass", "1 2:0.5 2:0.7"),
                             ("multiclass", "1 5:0.5"),
                             ("multiclass", "1 0:0.5"),
                             ("multiclass", "1 1:abc"),
                             ("other", "1 1:1")])
    assert not ok
    assert set(bad) == set(range(10))
    assert bad[0] == "empty line" and bad[2] == "label is not a number"
    assert bad[4] == "indices not strictly ascending" and bad[6] == "index out of range"


def test_round_trip_from_dense_arrays(spark):
    rnd = random.Random(5)
    rows, want = [], {}
    for i in range(60):
        dense = [0.0 if rnd.random() < 0.7 else float(rnd.randint(1, 255)) for _ in range(692)]
        label = float(rnd.randint(0, 1))
        text = " ".join([str(int(label))] + [f"{k + 1}:{int(v)}" for k, v in enumerate(dense) if v])
        rows.append((i, "binary", text + " "))
        want[i] = (label, dense)
    df = spark.createDataFrame(rows, "line_id bigint, dataset string, line string")
    ok, bad = parse_from(df.unionByName(df))
    assert bad.count() == 0
    got = {r["line_id"]: (r["label"], r["features"]) for r in ok.collect()}
    assert got == want

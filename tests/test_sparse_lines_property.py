"""Property test: the Spark parser agrees with a plain Python reading of the format
on random lines, valid and malformed (all made up for the test)."""

from __future__ import annotations

import re

from hypothesis import given, settings
from hypothesis import strategies as st

from tablewright.sources.sparse_lines import parse_sparse_lines

NUMBER = re.compile(r"[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?")
WIDTH = 6


def reference(line: str):
    tokens = [t for t in line.strip(" ").split(" ") if t]
    if not tokens or not NUMBER.fullmatch(tokens[0]):
        return None
    dense = [0.0] * WIDTH
    last = 0
    for tok in tokens[1:]:
        if tok.count(":") != 1:
            return None
        idx, val = tok.split(":")
        if not idx.isdigit() or not NUMBER.fullmatch(val):
            return None
        i = int(idx)
        if i < 1 or i > WIDTH or i <= last:
            return None
        dense[i - 1] = float(val)
        last = i
    return float(tokens[0]), dense, len(tokens) - 1


numbers = st.one_of(st.integers(-300, 300).map(str),
                    st.floats(-1e3, 1e3, allow_nan=False).map(lambda x: f"{x:.3f}"),
                    st.sampled_from(["1e2", "-2.5E-1", ".5", "7.", "+3"]))
tokens = st.one_of(
    st.tuples(st.integers(0, WIDTH + 1), numbers).map(lambda t: f"{t[0]}:{t[1]}"),
    st.sampled_from(["1=0.5", "x:1", "2:", ":3", "3:abc", "4:1:2", "nan"]))
lines = st.tuples(st.one_of(numbers, st.sampled_from(["", "x", "-"])),
                  st.lists(tokens, max_size=6),
                  st.sampled_from(["", " ", "  "])).map(
    lambda t: (t[2] + " ".join([t[0]] + t[1]) + t[2]).replace("  ", " " * 2))


@settings(max_examples=25, deadline=None)
@given(st.lists(lines, min_size=1, max_size=40))
def test_parser_matches_reference(spark, batch):
    df = spark.createDataFrame([(i, "kind", ln) for i, ln in enumerate(batch)],
                               "line_id bigint, dataset string, line string")
    ok, bad = parse_sparse_lines(df, widths={"kind": WIDTH})
    got = {r["line_id"]: (r["label"], r["features"], r["nnz"]) for r in ok.collect()}
    rejected = {r["line_id"] for r in bad.collect()}
    for i, ln in enumerate(batch):
        want = reference(ln)
        if want is None:
            assert i in rejected and i not in got, ln
        else:
            assert i not in rejected, ln
            label, dense, nnz = got[i]
            assert label == want[0] and nnz == want[2], ln
            assert dense == want[1], ln

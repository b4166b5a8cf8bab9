"""Column expressions on small hand-made rows, including NULLs and edge cases."""

from __future__ import annotations

from pyspark.sql import functions as F

from tablewright.functions import columns as C


def test_ratio_is_null_on_zero_or_null(spark):
    df = spark.createDataFrame([(79.390001, 315541800), (5.0, 0), (None, 10), (3.0, None)],
                               "high double, volume bigint")
    got = [r[0] for r in df.select(C.ratio("high", "volume")).collect()]
    assert got[0] == 2.515989989281927e-07
    assert got[1:] == [None, None, None]


def test_safe_corr_constant_and_short_inputs(spark):
    df = spark.createDataFrame([(1.0, 2.0), (1.0, 3.0), (1.0, 4.0)], "x double, y double")
    assert df.select(C.safe_corr("x", "y")).first()[0] is None
    one = spark.createDataFrame([(1.0, 2.0)], "x double, y double")
    assert one.select(C.safe_corr("x", "y")).first()[0] is None
    pairs = spark.createDataFrame([(1.0, 2.0), (2.0, None), (3.0, 6.0), (None, 1.0)],
                                  "x double, y double")
    assert abs(pairs.select(C.safe_corr("x", "y")).first()[0] - 1.0) < 1e-12


def test_text_helpers(spark):
    df = spark.createDataFrame([("  Alice  ", " qrvx", "Fast  cheap   Widgets "), (None, "ab", "")],
                               "person string, company string, line string")
    rows = df.select(C.format_text("%s sold for %s", C.trimmed("person"), C.norm_upper("company")),
                     C.slice_text(C.trimmed("line"), 0, 4), C.words("line")).collect()
    assert rows[0][0] == "Alice sold for QRVX"
    assert rows[0][1] == "Fast"
    assert rows[0][2] == ["fast", "cheap", "widgets"]
    assert rows[1][2] == []


def test_slice_counts_characters_not_bytes(spark):
    # made-up text with multi-byte characters
    df = spark.createDataFrame([("héllo wörld",)], "t string")
    assert df.select(C.slice_text("t", 0, 7)).first()[0] == "héllo w"


def test_array_range_matches_python_and_handles_empty(spark):
    df = spark.createDataFrame([(1, 1000, 5), (1, 1, 5), (1, 0, 5), (1, 2, 5)],
                               "s int, e int, st int")
    got = [r[0] for r in df.select(C.array_range(F.col("s"), F.col("e"), F.col("st"))).collect()]
    assert got[0] == list(range(1, 1000, 5))
    assert len(got[0]) == 200 and got[0][-1] == 996
    assert got[1] == [] and got[2] == [] and got[3] == [1]


def test_array_pick_and_extend(spark):
    df = spark.createDataFrame([(["a"], None)], "a array<string>, b array<string>")
    row = df.select(C.array_extend("a", "b"), C.array_pick("a", 1), C.array_pick("a", 0)).first()
    assert row[0] == ["a"]
    assert row[1] is None and row[2] == "a"


def test_map_upsert_overwrites_without_duplicates(spark):
    df = spark.createDataFrame([({"x": 1, "(all)": 5},)], "m map<string,bigint>")
    row = df.select(C.map_upsert("m", "(all)", F.lit(9).cast("bigint")).alias("m2"),
                    C.map_key_list("m")).first()
    assert row[0] == {"x": 1, "(all)": 9}
    assert row[1] == ["(all)", "x"]


def test_keyed_unit_is_stable_and_matches_definition(spark):
    import hashlib
    df = spark.createDataFrame([(i,) for i in [0, 1, 42, 1000003200, -7]], "k bigint")
    got = {r[0]: r[1] for r in df.repartition(3).select("k", C.keyed_unit("k", 1234)).collect()}
    for k, u in got.items():
        want = int(hashlib.md5(f"1234:{k}".encode()).hexdigest()[:8], 16) / 2 ** 32
        assert u == want

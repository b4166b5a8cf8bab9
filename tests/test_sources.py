"""Delimited-text readers: tables written as text read back equal to the Parquet originals."""

from __future__ import annotations

import os

import pytest
from pyspark.sql import functions as F

from tablewright.sources.delimited import read_delimited, read_inferred, read_quote_files, read_with_schema
from tablewright.sources.tables import read_table, table_schema


def _same_rows(a, b):
    assert a.exceptAll(b).count() == 0 and b.exceptAll(a).count() == 0


def test_inferred_read_of_headed_text(spark, small_dir, workdir):
    src = read_table(spark, small_dir, "price_bars")
    out = os.path.join(workdir, "quotes")
    src.write.option("header", True).option("timestampNTZFormat", "yyyy-MM-dd HH:mm:ss[.SSSSSS]") \
        .csv(out)
    back = read_inferred(spark, out)
    types = dict(back.dtypes)
    assert types["volume"] == "bigint" and types["trade_date"] == "timestamp"
    assert types["close"] == "double"
    as_ntz = back.withColumns({c: F.col(c).cast("timestamp_ntz")
                               for c in ("trade_date", "ingested_at")})
    _same_rows(as_ntz, src)


def test_file_without_extension_reads_the_same(spark, small_dir, workdir):
    src = read_table(spark, small_dir, "sales_records")
    out = os.path.join(workdir, "sales")
    src.coalesce(1).write.option("header", True).csv(out)
    part = [f for f in os.listdir(out) if f.startswith("part-")][0]
    bare = os.path.join(workdir, "sales_bare")
    os.makedirs(bare)
    with open(os.path.join(out, part)) as fin, open(os.path.join(bare, "Sales"), "w") as fout:
        fout.write(fin.read())
    _same_rows(read_inferred(spark, bare).select(*src.columns), read_inferred(spark, out))


def test_semicolon_text_with_declared_schema(spark, odd_dir, workdir):
    src = read_table(spark, odd_dir, "bank_contacts")
    out = os.path.join(workdir, "bank")
    src.write.option("header", True).option("sep", ";").option("quoteAll", True).csv(out)
    back = read_delimited(spark, out, sep=";", schema=table_schema("bank_contacts"))
    assert back.select("default").count() == src.count()
    _same_rows(back, src)


def test_headerless_text_by_position(spark, odd_dir, workdir):
    src = read_table(spark, odd_dir, "flower_samples").drop("sample_id")
    out = os.path.join(workdir, "flowers")
    src.write.option("header", False).csv(out)
    back = read_with_schema(spark, out, "c0 DOUBLE, c1 DOUBLE, c2 DOUBLE, c3 DOUBLE, c4 STRING")
    _same_rows(back, src.toDF("c0", "c1", "c2", "c3", "c4"))


def test_quote_files_with_missing_cells_and_other_headings(spark, workdir):
    """Made-up downloads: the text null, headings in capitals and a file without a date."""
    head = "Date,Open,High,Low,Close,Volume,Adj Close"
    texts = {"AAAA": f"{head}\n2016-01-04 00:00:00,1,2,1,null,5,1.5\nnull,1,,1,2,5,2",
             "BBBB": ",".join(reversed(head.upper().split(","))) + "\n3,7,3,1,4,2,2016-01-05 00:00:00"}
    for symbol, text in texts.items():
        with open(f"{workdir}/{symbol}.csv", "w") as f:
            f.write(text)
    found = {(r["symbol"], r["open"], r["high"], r["close"], r["volume"], r["adj_close"], r["trade_date"] is None)
             for r in read_quote_files(spark, workdir).collect()}
    assert found == {("AAAA", 1.0, 2.0, None, 5, 1.5, False), ("AAAA", 1.0, None, 2.0, 5, 2.0, True),
                     ("BBBB", 2.0, 4.0, 3.0, 7, 3.0, False)}
    with open(f"{workdir}/CCCC.csv", "w") as f:
        f.write(head.replace("Date", "Day") + "\n2016-01-04 00:00:00,1,2,1,2,5,1.5")
    with pytest.raises(ValueError, match="CCCC.csv"):
        read_quote_files(spark, workdir)

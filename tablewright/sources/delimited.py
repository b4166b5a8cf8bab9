"""Delimited text sources.

Three delivery shapes are supported:

* headed text whose column types are inferred from the data (``read_inferred``);
  convenient for ad-hoc files, but inference costs an extra pass;
* headed text with another separator, typed by a declared schema
  (``read_delimited``);
* headerless text read by position into a declared schema (``read_with_schema``).

A declared schema skips the inference pass, which matters at scale.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tablewright.session import materialise
from tablewright.sources.tables import table_schema

TIMESTAMP_FORMAT = "yyyy-MM-dd HH:mm:ss[.SSSSSS]"


def read_inferred(spark: SparkSession, path: str, sep: str = ",",
                  widen_integers: bool = True) -> DataFrame:
    """Headed text with types inferred from header and data.

    Timestamps come back as timestamps (not dates) and the file may lack an
    extension.  Inferred 32-bit integer columns are widened to ``bigint`` by
    default, since a sample of the data says nothing about later, larger values.
    """
    df = (spark.read.option("header", True)
                    .option("inferSchema", True)
                    .option("sep", sep)
                    .option("preferDate", False)
                    .option("timestampFormat", TIMESTAMP_FORMAT)
                    .csv(path))
    if not widen_integers:
        return df
    return df.select(*[
        F.col(f"`{f.name}`").cast("bigint").alias(f.name)
        if isinstance(f.dataType, (T.IntegerType, T.ShortType, T.ByteType))
        else F.col(f"`{f.name}`") for f in df.schema.fields])


def read_delimited(spark: SparkSession, path: str, sep: str = ",",
                   schema: T.StructType | str | None = None, header: bool = True) -> DataFrame:
    """Headed text with a chosen separator; typed by ``schema`` when given."""
    reader = (spark.read.option("header", header).option("sep", sep)
                   .option("timestampNTZFormat", TIMESTAMP_FORMAT)
                   .option("timestampFormat", TIMESTAMP_FORMAT))
    if schema is not None:
        reader = reader.schema(schema)
    else:
        reader = reader.option("inferSchema", True)
    return reader.csv(path)


def read_with_schema(spark: SparkSession, path: str, schema: T.StructType | str,
                     sep: str = ",") -> DataFrame:
    """Headerless text read by position into the declared schema, no inference."""
    return spark.read.schema(schema).option("header", False).option("sep", sep).csv(path)


#: The headings of downloaded quote files and the columns they hold.
QUOTE_HEADINGS = {"Date": "trade_date", "Open": "open", "High": "high", "Low": "low", "Close": "close",
                  "Volume": "volume", "Adj Close": "adj_close"}

#: Header lines that are sent to every task; those of more files are joined.
SENT_HEADERS = 100_000


def read_quote_files(spark: SparkSession, path: str, headings: Mapping[str, str] = QUOTE_HEADINGS) -> DataFrame:
    """Headed quote files of many instruments as one table with the price columns.

    Each file's own header line says where its columns stand, so their order may differ
    from file to file; headings are matched without regard to case, and columns that a file
    lacks are NULL.  Empty cells and the text ``null`` are missing values.  Files without
    the heading of ``trade_date`` are an error that names them.  The symbol is that of a
    ``symbol=<text>`` folder, or else the file's name without its ending.
    """
    date = next(h for h, column in headings.items() if column == "trade_date").lower()
    # the widest header of all files; a comma within quotes only adds an empty column
    width = spark.read.text(path).filter(F.lower("value").contains(date)) \
        .agg(F.max(F.size(F.split("value", ",")))).first()[0] or 1
    cells = [f"_c{i}" for i in range(width)]
    # a declared type keeps symbols that look like numbers as they are
    schema = ", ".join(f"{c} STRING" for c in [*cells, "symbol"])
    name = F.regexp_extract("_metadata.file_name", r"^(.*?)(\.[^.]*)?$", 1)
    lines = spark.read.schema(schema).csv(path).select(
        F.col("_metadata.file_path").alias("file"), F.array(*cells).alias("cells"),
        F.when(F.col("_metadata.file_path").contains("/symbol="), F.col("symbol"))
         .otherwise(F.url_decode(name)).alias("symbol"))
    headed = F.transform("cells", lambda cell: F.lower(F.trim(cell)))
    is_header = F.coalesce(F.array_contains(headed, date), F.lit(False))
    headers = materialise(lines.groupBy("file").agg(F.first(F.when(is_header, headed), ignorenulls=True).alias("header")))
    unread = [r["file"] for r in headers.filter("header IS NULL").limit(10).collect()]
    if unread:
        raise ValueError(f"no heading {date!r} in {', '.join(sorted(unread))}")
    if headers.count() <= SENT_HEADERS:  # else one large file's lines could meet in one task
        headers = F.broadcast(headers)
    types = {f.name: f.dataType for f in table_schema("price_bars")}

    def cell(heading: str) -> Column:
        found = F.get("cells", F.array_position("header", heading.lower()).cast("int") - 1)
        return F.when(F.lower(F.trim(found)) != "null", found)

    return lines.filter(~is_header).join(headers, "file").select("symbol", *[
        cell(heading).cast(types[column]).alias(column) for heading, column in headings.items()])

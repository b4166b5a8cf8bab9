"""The raw tables the jobs receive, with their declared schemas.

Each table is one Parquet file (or folder) named ``<table>.parquet`` inside a
tables folder.  The schemas below are what the producers deliver; streaming and
delimited-text readers use them so that no inference pass is needed.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

# Declared schemas of the delivered tables, as Spark DDL.
TABLE_DDL = {
    "ad_visits": (
        "visit_id BIGINT, daily_time_spent_on_site DOUBLE, age INT, area_income DOUBLE, "
        "daily_internet_usage DOUBLE, ad_topic_line STRING, city STRING, male INT, "
        "country STRING, visit_ts TIMESTAMP_NTZ, logged_at TIMESTAMP_NTZ, clicked_on_ad INT"),
    "price_bars": (
        "symbol STRING, trade_date TIMESTAMP_NTZ, open DOUBLE, high DOUBLE, low DOUBLE, "
        "close DOUBLE, volume BIGINT, adj_close DOUBLE, ingested_at TIMESTAMP_NTZ"),
    "sales_records": "sale_id BIGINT, company STRING, person STRING, sales DOUBLE",
    "bank_contacts": (
        "contact_id BIGINT, age INT, job STRING, marital STRING, education STRING, "
        "`default` STRING, balance INT, housing STRING, loan STRING, contact STRING, "
        "day INT, month STRING, duration INT, campaign INT, pdays INT, previous INT, "
        "poutcome STRING, y STRING"),
    "flower_samples": (
        "sample_id BIGINT, sepal_length DOUBLE, sepal_width DOUBLE, petal_length DOUBLE, "
        "petal_width DOUBLE, species STRING"),
    "store_spending": (
        "customer_id BIGINT, channel INT, region INT, fresh INT, milk INT, grocery INT, "
        "frozen INT, detergents_paper INT, delicassen INT"),
    "sample_lines": "line_id BIGINT, dataset STRING, line STRING",
    "game_scores": "player_id BIGINT, game_no INT, score INT",
}

# Columns that uniquely identify a delivered row; rows equal in them are copies.
TABLE_KEYS = {
    "ad_visits": ["visit_id"],
    "price_bars": ["symbol", "trade_date", "ingested_at"],
    "sales_records": ["sale_id"],
    "bank_contacts": ["contact_id"],
    "flower_samples": ["sample_id"],
    "store_spending": ["customer_id"],
    "sample_lines": ["line_id"],
    "game_scores": ["player_id", "game_no"],
}

OWN_TABLES = tuple(TABLE_DDL)


def table_schema(name: str) -> T.StructType:
    """Declared schema of one of the delivered tables."""
    return T.StructType.fromDDL(TABLE_DDL[name])


def table_path(tables_dir: str, name: str) -> str:
    """Location of one table inside a tables folder."""
    return f"{tables_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """Read one table from a folder of Parquet tables."""
    return spark.read.parquet(table_path(tables_dir, name))


def required_columns(df: DataFrame) -> set[str]:
    """The columns that a Parquet table declares as never NULL.

    Read from the footer of the table's first file; no rows are read.
    """
    files = df.inputFiles()
    if not files:
        return set()
    jvm, conf = df.sparkSession._jvm, df.sparkSession._jsc.hadoopConfiguration()
    path = jvm.org.apache.hadoop.fs.Path(jvm.java.net.URI(files[0]))
    parquet = jvm.org.apache.parquet.hadoop
    reader = parquet.ParquetFileReader.open(parquet.util.HadoopInputFile.fromPath(path, conf))
    try:
        fields = reader.getFooter().getFileMetaData().getSchema().getFields()
        return {f.getName() for f in fields if f.getRepetition().name() == "REQUIRED"}
    finally:
        reader.close()


def read_input(spark: SparkSession, path: str, name: str, fmt: str | None = None) -> DataFrame:
    """Read a job's input, delivered either as Parquet or as headed CSV text.

    CSV input is read with its header and the table's declared schema (no
    inference pass), so a job's behaviour does not depend on the delivery format.
    """
    fmt = fmt or ("csv" if path.rstrip("/").endswith(".csv") else "parquet")
    if fmt == "csv":
        return (spark.read.schema(table_schema(name))
                .option("header", True)
                .option("timestampNTZFormat", "yyyy-MM-dd HH:mm:ss[.SSSSSS]")
                .option("enforceSchema", False)
                .csv(path))
    return spark.read.parquet(path)

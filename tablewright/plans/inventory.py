"""Data inventory: the columns of every delivered table and how full they are."""

from __future__ import annotations

from collections.abc import Container, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tablewright.sources.tables import OWN_TABLES, read_table, required_columns


def column_profile(df: DataFrame, table_name: str, required: Container[str] = ()) -> DataFrame:
    """One row per column: position, name, type, declared nullability, non-NULL count.

    The schema comes from storage metadata; the counts from one aggregation.  Spark reads
    every stored column as nullable, so those declared otherwise are named in ``required``.
    """
    fields = df.schema.fields
    counts = df.agg(*[F.count(F.col(f"`{f.name}`")).alias(f"_n{i}") for i, f in enumerate(fields)])
    rows = F.array(*[
        F.struct(F.lit(table_name).alias("table_name"), F.lit(i).alias("position"),
                 F.lit(f.name).alias("column_name"),
                 F.lit(f.dataType.simpleString()).alias("data_type"),
                 F.lit(f.nullable and f.name not in required).alias("nullable"),
                 F.col(f"_n{i}").cast("long").alias("non_null"))
        for i, f in enumerate(fields)])
    return counts.select(F.inline(rows))


def schema_profile(spark: SparkSession, tables_dir: str,
                   tables: Sequence[str] = OWN_TABLES) -> DataFrame:
    """Column inventory of the delivered tables, as read from storage."""
    out = None
    for name in tables:
        table = read_table(spark, tables_dir, name)
        prof = column_profile(table, name, required_columns(table))
        out = prof if out is None else out.unionByName(prof)
    return out


# ------------------------------------------------------------------ reference SQL
# Column list, order, type and nullability from the catalogue; non-NULL counts by
# one count per column of each table.

SCHEMA_PROFILE_SQL = """
WITH counts AS (
  SELECT 'ad_visits' AS table_name, * FROM (UNPIVOT (SELECT count(COLUMNS(*)) FROM ad_visits)
    ON COLUMNS(*) INTO NAME column_name VALUE non_null)
  UNION ALL
  SELECT 'price_bars' AS table_name, * FROM (UNPIVOT (SELECT count(COLUMNS(*)) FROM price_bars)
    ON COLUMNS(*) INTO NAME column_name VALUE non_null)
  UNION ALL
  SELECT 'sales_records' AS table_name, * FROM (UNPIVOT (SELECT count(COLUMNS(*)) FROM sales_records)
    ON COLUMNS(*) INTO NAME column_name VALUE non_null)
  UNION ALL
  SELECT 'bank_contacts' AS table_name, * FROM (UNPIVOT (SELECT count(COLUMNS(*)) FROM bank_contacts)
    ON COLUMNS(*) INTO NAME column_name VALUE non_null)
  UNION ALL
  SELECT 'flower_samples' AS table_name, * FROM (UNPIVOT (SELECT count(COLUMNS(*)) FROM flower_samples)
    ON COLUMNS(*) INTO NAME column_name VALUE non_null)
  UNION ALL
  SELECT 'store_spending' AS table_name, * FROM (UNPIVOT (SELECT count(COLUMNS(*)) FROM store_spending)
    ON COLUMNS(*) INTO NAME column_name VALUE non_null)
  UNION ALL
  SELECT 'sample_lines' AS table_name, * FROM (UNPIVOT (SELECT count(COLUMNS(*)) FROM sample_lines)
    ON COLUMNS(*) INTO NAME column_name VALUE non_null)
  UNION ALL
  SELECT 'game_scores' AS table_name, * FROM (UNPIVOT (SELECT count(COLUMNS(*)) FROM game_scores)
    ON COLUMNS(*) INTO NAME column_name VALUE non_null)
)
SELECT c.table_name, CAST(i.ordinal_position - 1 AS INTEGER) AS position, c.column_name,
       CASE i.data_type WHEN 'BIGINT' THEN 'bigint' WHEN 'INTEGER' THEN 'int'
                        WHEN 'DOUBLE' THEN 'double' WHEN 'VARCHAR' THEN 'string'
                        WHEN 'TIMESTAMP' THEN 'timestamp_ntz' ELSE lower(i.data_type) END
         AS data_type,
       i.is_nullable = 'YES' AS nullable, CAST(c.non_null AS BIGINT) AS non_null
FROM counts c
JOIN information_schema.columns i ON i.table_name = c.table_name AND i.column_name = c.column_name
"""

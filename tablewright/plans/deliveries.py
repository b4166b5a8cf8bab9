"""Audit of the daily quote feed: what is missing, repeated, corrected or late.

Trading days are numbered over the whole feed.  A gap in a symbol's series is then a jump
between two neighbouring numbers, and no symbol has to be compared with every day.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tablewright.operators.window import earlier_in_series
from tablewright.plans.prices import bars
from tablewright.session import materialise
from tablewright.sinks import JobOutput
from tablewright.sources.tables import read_input

#: Trading days of a series that one task looks at together.
DAYS_AT_ONCE = 250


def delivered_bars(delivered: DataFrame) -> DataFrame:
    """One row per symbol and date: its ``deliveries``, the earliest and latest close, and when it first came."""
    once = delivered.select("symbol", "trade_date", "ingested_at", "close").distinct()
    return once.groupBy("symbol", "trade_date").agg(
        F.count_distinct("ingested_at").alias("deliveries"), F.min_by("close", "ingested_at").alias("first_close"),
        F.max_by("close", "ingested_at").alias("last_close"), F.min("ingested_at").alias("first_ingested_at"))


def is_corrected() -> Column:
    """Whether the latest close of a bar differs from the earliest; NULL differs from a number."""
    return ~F.col("first_close").eqNullSafe(F.col("last_close"))


def market_days(found: DataFrame) -> DataFrame:
    """Every date with a bar of any symbol, numbered from 1; as many rows as days have passed."""
    return found.select("trade_date").distinct() \
        .withColumn("day", F.row_number().over(Window.orderBy("trade_date")).cast("long"))


def with_gaps(found: DataFrame, days: DataFrame) -> DataFrame:
    """The bars with their ``day`` and the number of days missing before them (``gap``)."""
    placed = found.join(F.broadcast(days), "trade_date")
    series = earlier_in_series(placed, ["symbol"], "day", "day", bucket=F.floor(F.col("day") / DAYS_AT_ONCE))
    return series.withColumn("gap", F.coalesce(F.col("day") - F.col("previous") - 1, F.lit(0).cast("long"))) \
        .drop("previous", "highest")


def missing_days(gaps: DataFrame, days: DataFrame) -> DataFrame:
    """Each market day between a symbol's first and last bar on which it has none."""
    missing = gaps.filter("gap > 0").select("symbol", F.explode(F.sequence(F.col("day") - F.col("gap"), F.col("day") - 1)).alias("day"))
    return missing.join(F.broadcast(days), "day").select("symbol", "trade_date")


def delivery_audit_from(gaps: DataFrame) -> DataFrame:
    """Deliveries, repeats, corrections, late bars and gaps of each symbol."""
    return gaps.groupBy("symbol").agg(
        F.sum("deliveries").alias("deliveries"), F.count("*").alias("bars"),
        F.count_if(F.col("deliveries") > 1).alias("redelivered_bars"), F.count_if(is_corrected()).alias("corrected_closes"),
        F.count_if(F.to_date("first_ingested_at") > F.to_date("trade_date")).alias("late_bars"),
        F.sum("gap").alias("missing_days"), F.max("gap").alias("longest_gap"))


def quote_delivery_audit(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Missing trading days, repeated deliveries, corrected closes and late arrivals per symbol."""
    found = materialise(delivered_bars(bars(spark, tables_dir)))
    return delivery_audit_from(with_gaps(found, market_days(found)))


def delivery_audit_job(spark: SparkSession, input_path: str, output_dir: str, fmt: str | None = None) -> DataFrame:
    """Write each missing day, each corrected bar with both closes, and the audit."""
    delivered = read_input(spark, input_path, "price_bars", fmt)
    out = JobOutput(spark, output_dir, "delivery_audit", input_path, fmt=fmt)
    if not out.done:
        found = materialise(delivered_bars(delivered))
        days = market_days(found)
        gaps = materialise(with_gaps(found, days))
        out.table(missing_days(gaps, days), "missing_days")
        out.table(found.filter(is_corrected()).select("symbol", "trade_date", "first_close", "last_close"), "corrected_bars")
        out.table(delivery_audit_from(gaps), "audit")
        out.commit()
    return spark.read.parquet(out.path("audit"))


# ------------------------------------------------------------------ reference SQL

QUOTE_DELIVERY_AUDIT_SQL = """
WITH b AS (
  SELECT symbol, trade_date, count(DISTINCT ingested_at) AS deliveries, min(ingested_at) AS came,
         arg_min_null(close, ingested_at) IS DISTINCT FROM arg_max_null(close, ingested_at) AS corrected
  FROM price_bars GROUP BY symbol, trade_date
),
days AS (SELECT DISTINCT trade_date FROM price_bars),
span AS (SELECT symbol, min(trade_date) AS a, max(trade_date) AS z FROM b GROUP BY symbol),
missing AS (
  SELECT symbol, trade_date, (SELECT count(*) FROM b WHERE b.symbol = span.symbol AND b.trade_date < days.trade_date) AS run
  FROM span JOIN days ON trade_date BETWEEN a AND z ANTI JOIN b USING (symbol, trade_date)
),
runs AS (SELECT symbol, run, count(*) AS n FROM missing GROUP BY symbol, run),
gaps AS (SELECT symbol, sum(n) AS total, max(n) AS longest FROM runs GROUP BY symbol)
SELECT symbol, CAST(sum(deliveries) AS BIGINT) AS deliveries, count(*) AS bars,
       count(*) FILTER (WHERE deliveries > 1) AS redelivered_bars, count(*) FILTER (WHERE corrected) AS corrected_closes,
       count(*) FILTER (WHERE CAST(came AS DATE) > CAST(trade_date AS DATE)) AS late_bars,
       CAST(coalesce(any_value(total), 0) AS BIGINT) AS missing_days, coalesce(any_value(longest), 0) AS longest_gap
FROM b LEFT JOIN gaps USING (symbol) GROUP BY symbol
"""

"""Reports over delivered daily price bars.

Bars arrive with repeats and restatements: a (symbol, trade_date) pair may be
delivered again later with corrected values.  Every report works on the
*current bars* — for each pair the delivery with the latest ``ingested_at`` —
except ``price_describe``, which profiles the deliveries as they are.

All functions take a ``SparkSession`` and the folder holding ``price_bars.parquet``
(or a DataFrame, for the ``*_from`` forms) and return a DataFrame.  The ``*_job``
functions run a whole report and write every output table once (see
``tablewright.sinks``), so a rerun on the same input yields the same tables.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark import StorageLevel
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tablewright.functions.columns import month_of, ratio, safe_corr, year_of
from tablewright.operators.aggregate import count_where, describe_columns, percent_where
from tablewright.operators.dedupe import latest_per_key
from tablewright.operators.ordering import first_per_group, top_k_per_group, with_row_number
from tablewright.operators.stats import weighted_summary
from tablewright.operators.window import record_breaks, running_extremes
from tablewright.sinks import JobOutput
from tablewright.sources.delimited import QUOTE_HEADINGS, read_quote_files
from tablewright.sources.tables import read_input, read_table

PRICE_COLUMNS = ["open", "high", "low", "close", "volume", "adj_close"]
OHLC = ["open", "high", "low", "close"]


def bars(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The delivered price bars of a tables folder, as delivered."""
    return read_table(spark, tables_dir, "price_bars")


def current_bars(delivered: DataFrame) -> DataFrame:
    """The latest delivery of each (symbol, trade_date); exact repeats count once."""
    return latest_per_key(delivered, ["symbol", "trade_date"], "ingested_at")


def _current(spark: SparkSession, tables_dir: str) -> DataFrame:
    return current_bars(bars(spark, tables_dir))


def wall_clock_micros(ts: str | Column) -> Column:
    """Microseconds since 1970-01-01 of a wall-clock timestamp, independent of time zone."""
    c = F.col(ts) if isinstance(ts, str) else ts
    days = F.datediff(c.cast("date"), F.lit("1970-01-01").cast("date")).cast("long")
    seconds = days * 86400 + F.hour(c) * 3600 + F.minute(c) * 60
    return seconds * 1_000_000 + (F.extract(F.lit("SECOND"), c) * 1_000_000).cast("long")


# ------------------------------------------------------------------ per-bar outputs

def hv_ratio_from(current: DataFrame) -> DataFrame:
    """High-to-volume ratio per bar; NULL when volume is 0 or either side is NULL."""
    return current.select("symbol", "trade_date", "high", "volume",
                          ratio("high", "volume").alias("hv_ratio"))


def hv_ratio(spark: SparkSession, tables_dir: str) -> DataFrame:
    """High-to-volume ratio of every current bar (NULL for zero or missing volume)."""
    return hv_ratio_from(_current(spark, tables_dir))


def quote_flags(spark: SparkSession, tables_dir: str, close_below: float = 480.0,
                high_below: float = 480.0) -> DataFrame:
    """Every current bar with a three-valued low-price flag; no row is dropped."""
    cur = _current(spark, tables_dir)
    flag = (F.col("close") < F.lit(close_below)) & (F.col("high") < F.lit(high_below))
    return cur.select("symbol", "trade_date", flag.alias("low_price"))


# ------------------------------------------------------------------ calendar aggregates

def monthly_mean_close_from(current: DataFrame) -> DataFrame:
    """Mean close per symbol and calendar month, all years pooled (up to 12 rows per symbol)."""
    return (current.groupBy("symbol", month_of("trade_date").alias("month"))
                   .agg(F.count(F.lit(1)).alias("bars"), F.avg("close").alias("mean_close")))


def monthly_mean_close(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Mean close per symbol and calendar month, pooled over years."""
    return monthly_mean_close_from(_current(spark, tables_dir))


def yearly_price_stats_from(current: DataFrame) -> DataFrame:
    """Highest high, mean close and lowest close per symbol and calendar year."""
    return (current.groupBy("symbol", year_of("trade_date").alias("year"))
                   .agg(F.count(F.lit(1)).alias("bars"), F.max("high").alias("max_high"),
                        F.avg("close").alias("mean_close"), F.min("close").alias("min_close")))


def yearly_price_stats(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Highest high, mean close and lowest close per symbol and year."""
    return yearly_price_stats_from(_current(spark, tables_dir))


def price_yearly_report_from(current: DataFrame, close_below: float = 600.0) -> DataFrame:
    """Yearly part of the price report: per symbol and calendar year the bar
    count, highest high, mean and lowest close, and the days closing below
    ``close_below``.

    One grouped aggregate: every statistic is partial-combined before the
    (symbol, year) exchange, so a symbol with a third of all bars still ships
    one partial row per task and year.
    """
    return (current.groupBy("symbol", year_of("trade_date").alias("year"))
                   .agg(F.count(F.lit(1)).alias("bars"), F.max("high").alias("max_high"),
                        F.avg("close").alias("mean_close"), F.min("close").alias("min_close"),
                        count_where(F.col("close") < F.lit(close_below)).alias(
                            "days_close_below_600")))


def price_yearly_report(spark: SparkSession, tables_dir: str,
                        close_below: float = 600.0) -> DataFrame:
    """Per symbol and year: bars, yearly peak and closes, days closing below 600."""
    return price_yearly_report_from(_current(spark, tables_dir), close_below)


# ------------------------------------------------------------------ per-symbol reports

def price_report_from(current: DataFrame, close_below: float = 600.0,
                      high_above: float = 500.0) -> DataFrame:
    """Volume extremes, threshold counts and shares, high/volume correlation per symbol."""
    return current.groupBy("symbol").agg(
        F.count(F.lit(1)).alias("bars"),
        F.max("volume").alias("max_volume"),
        F.min("volume").alias("min_volume"),
        count_where(F.col("close") < F.lit(close_below)).alias(
            "days_close_below_600"),
        percent_where(F.col("high") > F.lit(high_above)).alias("pct_high_above_500"),
        safe_corr("high", "volume").alias("corr_high_volume"),
        F.min("trade_date").alias("first_date"),
        F.max("trade_date").alias("last_date"))


def price_report(spark: SparkSession, tables_dir: str, close_below: float = 600.0,
                 high_above: float = 500.0) -> DataFrame:
    """Per-symbol report: volume extremes, threshold counts and shares, high/volume correlation."""
    return price_report_from(_current(spark, tables_dir), close_below, high_above)


def price_screen_from(current: DataFrame, both_below: float = 480.0, close_below: float = 600.0,
                      high_above: float = 500.0) -> DataFrame:
    """Threshold screens and high-price summary per symbol."""
    return current.groupBy("symbol").agg(
        F.count(F.lit(1)).alias("bars"),
        count_where((F.col("close") < F.lit(both_below)) & (F.col("high") < F.lit(both_below)))
        .alias("both_below_480"),
        count_where(F.col("close") < F.lit(close_below)).alias("close_below_600"),
        count_where(F.col("high") > F.lit(high_above)).alias("high_above_500"),
        F.sum("high").alias("sum_high"),
        F.min("high").alias("min_high"),
        F.max("high").alias("max_high"),
        F.avg("high").alias("mean_high"),
        safe_corr("high", "low").alias("corr_high_low"))


def price_screen(spark: SparkSession, tables_dir: str, both_below: float = 480.0,
                 close_below: float = 600.0, high_above: float = 500.0) -> DataFrame:
    """Per-symbol screen: threshold counts, high-price summary, high/low correlation."""
    return price_screen_from(_current(spark, tables_dir), both_below, close_below, high_above)


def yearly_close_stats_from(current: DataFrame) -> DataFrame:
    """Mean and minimum close per symbol and year (a side output of the screen)."""
    return (current.groupBy("symbol", year_of("trade_date").alias("year"))
                   .agg(F.avg("close").alias("mean_close"), F.min("close").alias("min_close")))


def yearly_max_high_from(current: DataFrame) -> DataFrame:
    """Highest high per symbol and year (a side output of the report)."""
    return (current.groupBy("symbol", year_of("trade_date").alias("year"))
                   .agg(F.max("high").alias("max_high")))


# ------------------------------------------------------------------ ordering

def top_volume_days(spark: SparkSession, tables_dir: str, k: int = 5) -> DataFrame:
    """The k highest-volume bars per symbol, ties by earlier trade date."""
    cur = _current(spark, tables_dir).filter(F.col("volume").isNotNull())
    ranked = top_k_per_group(cur, ["symbol"], [F.col("volume").desc(), F.col("trade_date").asc()], k)
    return ranked.select("symbol", F.col("rank").cast("int").alias("rank"), "trade_date",
                         "volume", "close")


def sorted_quotes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All current bars in one global order (close descending, NULL last), numbered."""
    cur = _current(spark, tables_dir).select("symbol", "trade_date", "close")
    order = [F.col("close").desc_nulls_last(), F.col("symbol").asc(), F.col("trade_date").asc()]
    numbered = with_row_number(cur, order, "row_number")
    return numbered.select(F.col("row_number").cast("long").alias("row_number"),
                           "symbol", "trade_date", "close")


def first_quote(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The earliest current bar of each symbol."""
    cur = _current(spark, tables_dir)
    first = first_per_group(cur, ["symbol"], [F.col("trade_date").asc()])
    return first.select("symbol", "trade_date", "open", "high", "low", "close")


# ------------------------------------------------------------------ profiles

def price_describe(spark: SparkSession, tables_dir: str) -> DataFrame:
    """count, mean, sample deviation, min and max of each numeric column, as delivered."""
    return describe_columns(bars(spark, tables_dir), PRICE_COLUMNS)


def volume_weighted_price_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Volume-weighted mean and variance of open, high, low and close per symbol."""
    cur = _current(spark, tables_dir)
    usable = cur.filter(F.col("open").isNotNull() & F.col("high").isNotNull()
                        & F.col("low").isNotNull() & F.col("close").isNotNull()
                        & F.col("volume").isNotNull() & (F.col("volume") != 0))
    return weighted_summary(usable, ["symbol"], OHLC, "volume")


# ------------------------------------------------------------------ records

def price_record_highs(spark: SparkSession, tables_dir: str) -> DataFrame:
    """New closing highs and lows per symbol over its history, in trade-date order."""
    cur = _current(spark, tables_dir).withColumn("_t", wall_clock_micros("trade_date"))
    ext = running_extremes(cur, ["symbol"], "_t", "close", bucket=year_of("trade_date"),
                           carry=["trade_date"])
    return record_breaks(ext, ["symbol"], extra=[
        F.max(F.when(F.col("is_high"), F.col("trade_date"))).alias("last_high_date")])


# ------------------------------------------------------------------ validated load

def validity_reason(df: DataFrame) -> Column:
    """The first failed rule of a delivered bar, or NULL when it is valid."""
    o, h, lo, c, v = (F.col(x) for x in ("open", "high", "low", "close", "volume"))
    missing = o.isNull() | h.isNull() | lo.isNull() | c.isNull() | v.isNull()
    return (F.when(missing, F.lit("missing value"))
             .when((o <= 0) | (h <= 0) | (lo <= 0) | (c <= 0), F.lit("non-positive price"))
             .when(v < 0, F.lit("negative volume"))
             .when((lo > o) | (lo > c), F.lit("low above open or close"))
             .when((h < o) | (h < c), F.lit("high below open or close")))


def is_valid(df: DataFrame) -> Column:
    """A delivered bar passes every rule: a plain conjunction, so the scan can use it."""
    o, h, lo, c, v = (F.col(x) for x in ("open", "high", "low", "close", "volume"))
    return (o.isNotNull() & h.isNotNull() & lo.isNotNull() & c.isNotNull() & v.isNotNull()
            & (o > 0) & (h > 0) & (lo > 0) & (c > 0) & (v >= 0)
            & (lo <= o) & (lo <= c) & (h >= o) & (h >= c))


def split_valid(delivered: DataFrame) -> tuple[DataFrame, DataFrame]:
    """(valid rows, quarantined rows with a reason).

    Valid rows are selected by a predicate Spark pushes into the Parquet scan; the
    reason is computed only for the rows that fail.
    """
    valid = delivered.filter(is_valid(delivered))
    quarantined = delivered.filter(~F.coalesce(is_valid(delivered), F.lit(False)))
    return valid, quarantined.withColumn("reason", validity_reason(quarantined))


def quote_load_from(delivered: DataFrame) -> DataFrame:
    """Clean table: the latest valid delivery per (symbol, trade_date)."""
    valid, _ = split_valid(delivered)
    return current_bars(valid).select(*delivered.columns)


def quote_load(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The clean table of a quote delivery: the latest valid delivery per symbol and day."""
    return quote_load_from(bars(spark, tables_dir))


def quote_load_job(spark: SparkSession, input_path: str, output_dir: str,
                   fmt: str | None = None) -> DataFrame:
    """Validate deliveries, write the quarantine and the clean keyed table.

    Rerunning on the same input returns the tables already written.
    """
    delivered = read_input(spark, input_path, "price_bars", fmt)
    out = JobOutput(spark, output_dir, "quote_load", input_path, fmt=fmt)
    valid, quarantined = split_valid(delivered)
    out.table(quarantined, "quarantine")
    clean = current_bars(valid).select(*delivered.columns)
    clean = out.table(clean.repartitionByRange("symbol", "trade_date")
                      .sortWithinPartitions("symbol", "trade_date"),
                      "clean")
    out.commit()
    return clean


# ------------------------------------------------------------------ whole jobs

def quote_files_job(spark: SparkSession, input_path: str, output_dir: str,
                    headings: Mapping[str, str] = QUOTE_HEADINGS) -> DataFrame:
    """Load headed quote files, one or more per instrument, into one table.

    ``headings`` says which heading holds which column.  Writes the returned quotes and
    the price report over them.
    """
    out = JobOutput(spark, output_dir, "quote_files", input_path, headings=sorted(headings.items()))
    if not out.done:
        quotes = out.table(read_quote_files(spark, input_path, headings), "quotes")
        out.table(price_report_from(quotes), "report")
        out.commit()
    return spark.read.parquet(out.path("quotes"))


def price_report_job(spark: SparkSession, input_path: str, output_dir: str,
                     fmt: str | None = None, close_below: float = 600.0,
                     high_above: float = 500.0) -> DataFrame:
    """Write per-bar ratios, yearly highs, monthly mean closes and the report."""
    delivered = read_input(spark, input_path, "price_bars", fmt)
    out = JobOutput(spark, output_dir, "price_report", input_path, fmt=fmt, close_below=close_below, high_above=high_above)
    cur = current_bars(delivered).persist(StorageLevel.MEMORY_AND_DISK)
    try:
        out.table(hv_ratio_from(cur), "hv_ratio")
        out.table(yearly_max_high_from(cur), "yearly_max_high")
        out.table(monthly_mean_close_from(cur), "monthly_mean_close")
        report = out.table(price_report_from(cur, close_below, high_above), "report")
        out.commit()
    finally:
        cur.unpersist()
    return report


def price_screen_job(spark: SparkSession, input_path: str, output_dir: str,
                     fmt: str | None = None, both_below: float = 480.0, close_below: float = 600.0,
                     high_above: float = 500.0) -> DataFrame:
    """Write yearly close statistics and the per-symbol screen."""
    delivered = read_input(spark, input_path, "price_bars", fmt)
    out = JobOutput(spark, output_dir, "price_screen", input_path, fmt=fmt, both_below=both_below,
                    close_below=close_below, high_above=high_above)
    cur = current_bars(delivered).persist(StorageLevel.MEMORY_AND_DISK)
    try:
        out.table(yearly_close_stats_from(cur), "yearly_close")
        screen = out.table(price_screen_from(cur, both_below, close_below, high_above), "screen")
        out.commit()
    finally:
        cur.unpersist()
    return screen


# ------------------------------------------------------------------ reference SQL
# Standard-SQL statements of what the reports return, over tables registered
# under their own names; the tests compare each report with its statement.

CURRENT_BARS_CTE = """
WITH cur AS (
  SELECT * FROM price_bars
  QUALIFY row_number() OVER (PARTITION BY symbol, trade_date ORDER BY ingested_at DESC) = 1
)"""

MONTHLY_MEAN_CLOSE_SQL = CURRENT_BARS_CTE + """
SELECT symbol, CAST(month(trade_date) AS INTEGER) AS month, count(*) AS bars,
       avg(close) AS mean_close
FROM cur GROUP BY symbol, month(trade_date)
"""

YEARLY_PRICE_STATS_SQL = CURRENT_BARS_CTE + """
SELECT symbol, CAST(year(trade_date) AS INTEGER) AS year, count(*) AS bars,
       max(high) AS max_high, avg(close) AS mean_close, min(close) AS min_close
FROM cur GROUP BY symbol, year(trade_date)
"""

PRICE_YEARLY_REPORT_SQL = CURRENT_BARS_CTE + """
SELECT symbol, CAST(year(trade_date) AS INTEGER) AS year, count(*) AS bars,
       max(high) AS max_high, avg(close) AS mean_close, min(close) AS min_close,
       count(*) FILTER (WHERE close < 600) AS days_close_below_600
FROM cur GROUP BY symbol, year(trade_date)
"""

HV_RATIO_SQL = CURRENT_BARS_CTE + """
SELECT symbol, trade_date, high, volume,
       CAST(high AS DOUBLE) / NULLIF(CAST(volume AS DOUBLE), 0) AS hv_ratio
FROM cur
"""

QUOTE_FLAGS_SQL = CURRENT_BARS_CTE + """
SELECT symbol, trade_date, (close < 480 AND high < 480) AS low_price FROM cur
"""

PRICE_REPORT_SQL = CURRENT_BARS_CTE + """,
pairs AS (
  SELECT symbol,
         CASE WHEN high IS NOT NULL AND volume IS NOT NULL THEN high END AS h,
         CASE WHEN high IS NOT NULL AND volume IS NOT NULL THEN CAST(volume AS DOUBLE) END AS v,
         close, high, volume, trade_date
  FROM cur
)
SELECT symbol, count(*) AS bars, max(volume) AS max_volume, min(volume) AS min_volume,
       count(*) FILTER (WHERE close < 600) AS days_close_below_600,
       100.0 * count(*) FILTER (WHERE high > 500) / count(*) AS pct_high_above_500,
       CASE WHEN stddev_samp(h) > 0 AND stddev_samp(v) > 0
            THEN covar_samp(h, v) / (stddev_samp(h) * stddev_samp(v)) END AS corr_high_volume,
       min(trade_date) AS first_date, max(trade_date) AS last_date
FROM pairs GROUP BY symbol
"""

PRICE_SCREEN_SQL = CURRENT_BARS_CTE + """,
pairs AS (
  SELECT *, CASE WHEN high IS NOT NULL AND low IS NOT NULL THEN high END AS h,
            CASE WHEN high IS NOT NULL AND low IS NOT NULL THEN low END AS l
  FROM cur
)
SELECT symbol, count(*) AS bars,
       count(*) FILTER (WHERE close < 480 AND high < 480) AS both_below_480,
       count(*) FILTER (WHERE close < 600) AS close_below_600,
       count(*) FILTER (WHERE high > 500) AS high_above_500,
       sum(high) AS sum_high, min(high) AS min_high, max(high) AS max_high,
       avg(high) AS mean_high,
       CASE WHEN stddev_samp(h) > 0 AND stddev_samp(l) > 0
            THEN covar_samp(h, l) / (stddev_samp(h) * stddev_samp(l)) END AS corr_high_low
FROM pairs GROUP BY symbol
"""

TOP_VOLUME_DAYS_SQL = CURRENT_BARS_CTE + """
SELECT symbol, CAST(rk AS INTEGER) AS rank, trade_date, volume, close FROM (
  SELECT symbol, trade_date, volume, close,
         row_number() OVER (PARTITION BY symbol ORDER BY volume DESC, trade_date ASC) AS rk
  FROM cur WHERE volume IS NOT NULL)
WHERE rk <= 5
"""

SORTED_QUOTES_SQL = CURRENT_BARS_CTE + """
SELECT row_number() OVER (ORDER BY close DESC NULLS LAST, symbol ASC, trade_date ASC)
         AS row_number,
       symbol, trade_date, close
FROM cur
"""

FIRST_QUOTE_SQL = CURRENT_BARS_CTE + """
SELECT symbol, trade_date, open, high, low, close FROM cur
QUALIFY row_number() OVER (PARTITION BY symbol ORDER BY trade_date) = 1
"""

PRICE_DESCRIBE_SQL = """
SELECT column_name, n, mean, CASE WHEN n > 1 THEN stddev END AS stddev, min, max FROM (
  SELECT 'open' AS column_name, count(open) AS n, avg(open) AS mean, stddev_samp(open) AS stddev,
         min(open) AS min, max(open) AS max FROM price_bars
  UNION ALL SELECT 'high', count(high), avg(high), stddev_samp(high), min(high), max(high)
  FROM price_bars
  UNION ALL SELECT 'low', count(low), avg(low), stddev_samp(low), min(low), max(low)
  FROM price_bars
  UNION ALL SELECT 'close', count(close), avg(close), stddev_samp(close), min(close), max(close)
  FROM price_bars
  UNION ALL SELECT 'volume', count(volume), avg(volume), stddev_samp(volume),
         CAST(min(volume) AS DOUBLE), CAST(max(volume) AS DOUBLE) FROM price_bars
  UNION ALL SELECT 'adj_close', count(adj_close), avg(adj_close), stddev_samp(adj_close),
         min(adj_close), max(adj_close) FROM price_bars)
"""

VOLUME_WEIGHTED_PRICE_SUMMARY_SQL = CURRENT_BARS_CTE + """,
usable AS (
  SELECT symbol, CAST(volume AS DOUBLE) AS w, open, high, low, close FROM cur
  WHERE open IS NOT NULL AND high IS NOT NULL AND low IS NOT NULL AND close IS NOT NULL
    AND volume IS NOT NULL AND volume <> 0
),
long AS (
  SELECT symbol, w, 'open' AS feature, open AS x FROM usable
  UNION ALL SELECT symbol, w, 'high', high FROM usable
  UNION ALL SELECT symbol, w, 'low', low FROM usable
  UNION ALL SELECT symbol, w, 'close', close FROM usable
),
m AS (
  SELECT symbol, feature, sum(w * x) / sum(w) AS mean, sum(w) AS sw, sum(w * w) AS sw2
  FROM long GROUP BY symbol, feature
)
SELECT m.symbol, m.feature, m.mean,
       CASE WHEN m.sw - m.sw2 / m.sw > 0
            THEN sum(l.w * (l.x - m.mean) * (l.x - m.mean)) / (m.sw - m.sw2 / m.sw) END
         AS variance
FROM m JOIN long l ON l.symbol = m.symbol AND l.feature = m.feature
GROUP BY m.symbol, m.feature, m.mean, m.sw, m.sw2
"""

PRICE_RECORD_HIGHS_SQL = CURRENT_BARS_CTE + """,
prev AS (
  SELECT symbol, trade_date, close,
         max(close) OVER (PARTITION BY symbol ORDER BY trade_date
                          ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS pmax,
         min(close) OVER (PARTITION BY symbol ORDER BY trade_date
                          ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS pmin
  FROM cur WHERE close IS NOT NULL
)
SELECT symbol, count(*) FILTER (WHERE close > pmax) AS highs,
       count(*) FILTER (WHERE close < pmin) AS lows,
       max(CASE WHEN close > pmax THEN trade_date END) AS last_high_date
FROM prev GROUP BY symbol
"""

QUOTE_LOAD_SQL = """
SELECT symbol, trade_date, open, high, low, close, volume, adj_close, ingested_at
FROM price_bars
WHERE open IS NOT NULL AND high IS NOT NULL AND low IS NOT NULL AND close IS NOT NULL
  AND volume IS NOT NULL AND open > 0 AND high > 0 AND low > 0 AND close > 0 AND volume >= 0
  AND low <= open AND low <= close AND high >= open AND high >= close
QUALIFY row_number() OVER (PARTITION BY symbol, trade_date ORDER BY ingested_at DESC) = 1
"""

"""Risk of the traded symbols: how much they swing, fall, and follow the market.

Returns are taken from ``adj_close``, which splits leave as it is.  Series are worked on
year by year, so a long one is never in one task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tablewright.functions.columns import year_of
from tablewright.operators.window import earlier_in_series
from tablewright.plans.prices import CURRENT_BARS_CTE, bars, current_bars, wall_clock_micros
from tablewright.session import materialise
from tablewright.sinks import JobOutput
from tablewright.sources.tables import read_input


def daily_returns(delivered: DataFrame) -> DataFrame:
    """Every current bar's ``daily_return`` and ``drawdown``, its distance below the peak so far.

    The first bar of a symbol has no return.  Bars whose ``adj_close`` is not positive are
    left out, as if there had been no trade.
    """
    used = current_bars(delivered.select("symbol", "trade_date", "adj_close", "ingested_at")) \
        .filter("adj_close > 0").select("symbol", "trade_date", "adj_close", wall_clock_micros("trade_date").alias("_t"))
    series = earlier_in_series(used, ["symbol"], "_t", "adj_close", bucket=year_of("trade_date"))
    return series.select("symbol", "trade_date", "adj_close",
                         (F.col("adj_close") / F.col("previous") - 1).alias("daily_return"),
                         (1 - F.col("adj_close") / F.col("highest")).alias("drawdown"))


def market_returns(returns: DataFrame) -> DataFrame:
    """The mean return of all symbols on each date that has one."""
    return returns.filter("daily_return IS NOT NULL").groupBy("trade_date") \
        .agg(F.avg("daily_return").alias("market_return"))


def price_risk_from(returns: DataFrame, market: DataFrame) -> DataFrame:
    """Return, volatility, worst day, deepest fall and sensitivity to the market per symbol."""
    # one row per trading day, so it can go to every task
    rows = returns.join(F.broadcast(market), "trade_date", "left") \
        .withColumn("market_return", F.when(F.col("daily_return").isNotNull(), F.col("market_return")))
    found = rows.groupBy("symbol").agg(
        F.count("*").alias("bars"),
        (F.max_by("adj_close", "trade_date") / F.min_by("adj_close", "trade_date") - 1).alias("total_return"),
        F.avg("daily_return").alias("mean_return"), F.stddev_samp("daily_return").alias("sd_return"),
        F.min("daily_return").alias("worst_return"), F.max("drawdown").alias("max_drawdown"),
        F.covar_samp("daily_return", "market_return").alias("_together"), F.var_samp("market_return").alias("_market"),
        (F.min("market_return") < F.max("market_return")).alias("_moves"))
    return found.select("symbol", "bars", "total_return", "mean_return", "sd_return", "worst_return", "max_drawdown",
                        F.when(F.col("_moves"), F.col("_together") / F.col("_market")).alias("beta"))


def price_risk_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Return, volatility, worst day, deepest fall and sensitivity to the market per symbol."""
    returns = materialise(daily_returns(bars(spark, tables_dir)))
    return price_risk_from(returns, market_returns(returns))


def price_risk_job(spark: SparkSession, input_path: str, output_dir: str, fmt: str | None = None) -> DataFrame:
    """Write the daily returns of each symbol, those of the market, and the risk report."""
    delivered = read_input(spark, input_path, "price_bars", fmt)
    out = JobOutput(spark, output_dir, "price_risk", input_path, fmt=fmt)
    returns = out.table(daily_returns(delivered), "daily_returns")
    market = out.table(market_returns(returns), "market_returns")
    report = out.table(price_risk_from(returns, market), "report")
    out.commit()
    return report


# ------------------------------------------------------------------ reference SQL

PRICE_RISK_REPORT_SQL = CURRENT_BARS_CTE + """,
used AS (
  SELECT symbol, trade_date, adj_close,
         adj_close / lag(adj_close) OVER (PARTITION BY symbol ORDER BY trade_date) - 1 AS ret,
         1 - adj_close / max(adj_close) OVER (PARTITION BY symbol ORDER BY trade_date) AS fall
  FROM cur WHERE adj_close > 0
),
market AS (SELECT trade_date, avg(ret) AS mkt FROM used WHERE ret IS NOT NULL GROUP BY trade_date)
SELECT symbol, count(*) AS bars, max_by(adj_close, trade_date) / min_by(adj_close, trade_date) - 1 AS total_return,
       avg(ret) AS mean_return, stddev_samp(ret) AS sd_return, min(ret) AS worst_return, max(fall) AS max_drawdown,
       CASE WHEN min(mkt) FILTER (WHERE ret IS NOT NULL) < max(mkt) FILTER (WHERE ret IS NOT NULL)
            THEN covar_samp(ret, mkt) / var_samp(mkt) FILTER (WHERE ret IS NOT NULL) END AS beta
FROM used LEFT JOIN market USING (trade_date) GROUP BY symbol
"""

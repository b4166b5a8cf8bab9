"""Conditional counts and shares, and a profile of numeric columns.

Value aggregates skip NULLs.  Statistics over one input are fused into one ``agg``, so
Spark plans a single partial (map-side) and final aggregation.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def count_where(predicate: Column) -> Column:
    """Rows where the predicate is true (NULL never counts)."""
    return F.count_if(F.coalesce(predicate, F.lit(False)))


def percent_where(predicate: Column, denominator: Column | int | None = None,
                  truncate: bool = False) -> Column:
    """Percentage of rows where the predicate holds.

    By default the denominator is the row count and the result a double.  A fixed
    ``denominator`` with ``truncate=True`` reproduces integer percentage arithmetic.
    """
    den = F.count(F.lit(1)) if denominator is None else (
        F.lit(denominator) if isinstance(denominator, int) else denominator)
    hits = count_where(predicate)
    if truncate:
        return F.try_divide(hits * 100, den).cast("long")
    return F.try_divide(hits.cast("double") * 100.0, den.cast("double"))


def describe_columns(df: DataFrame, cols: Sequence[str]) -> DataFrame:
    """count, mean, sample deviation, min and max per column, as typed rows.

    Computed in one aggregation and unpivoted to one row per column.
    """
    aggs = []
    for c in cols:
        x = F.col(c).cast("double")
        aggs += [F.count(x).alias(f"{c}__n"), F.avg(x).alias(f"{c}__mean"),
                 F.stddev_samp(x).alias(f"{c}__stddev"), F.min(x).alias(f"{c}__min"),
                 F.max(x).alias(f"{c}__max")]
    wide = df.agg(*aggs)
    rows = F.array(*[
        F.struct(F.lit(c).alias("column_name"), F.col(f"{c}__n").alias("n"),
                 F.col(f"{c}__mean").alias("mean"), F.col(f"{c}__stddev").alias("stddev"),
                 F.col(f"{c}__min").alias("min"), F.col(f"{c}__max").alias("max"))
        for c in cols])
    return wide.select(F.inline(rows))

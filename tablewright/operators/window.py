"""Order-dependent operators over keyed series: running extremes and record breaks.

A series may be very long (one key can hold a large share of all rows), so a
single window per key would put the whole series into one task.  Instead the
order is cut into buckets:

1. within each ``(key, bucket)`` a window gives the extremes of earlier rows of
   the same bucket;
2. a small table of per-bucket extremes gets, by a window over buckets, the
   extremes of all earlier buckets (a prefix);
3. joining the two on ``(key, bucket)`` and taking ``greatest`` / ``least`` gives
   the extremes over the whole earlier series.

The result equals a single window over the series, but the big side is shuffled
once, on ``(key, bucket)``, and the prefix table holds one row per bucket.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def running_extremes(df: DataFrame, keys: Sequence[str], order: str, value: str,
                     bucket: Column, carry: Sequence[str] = ()) -> DataFrame:
    """Per row: max and min of earlier non-NULL values of the same series, and record flags.

    ``order`` must be numeric or a timestamp and, together with ``keys``, identify a
    row up to exact copies (copies are removed).  ``bucket`` must be non-decreasing
    in ``order`` within a key.  Rows with a NULL ``value`` are skipped.  The first
    row of a series and ties are never records.

    Returns ``keys + [order, value] + carry + [prev_max, prev_min, is_high, is_low,
    _bucket]``; ``carry`` columns travel along unchanged.
    """
    keys, carry = list(keys), list(carry)
    rows = (df.filter(F.col(value).isNotNull())
              .select(*keys, order, value, *carry, bucket.alias("_bucket")))

    # extremes of earlier rows inside the bucket; a range frame ending before the
    # current order value also excludes exact copies of the current row
    in_bucket = Window.partitionBy(*keys, "_bucket").orderBy(F.col(order))
    before = _before_frame(in_bucket, rows, order)
    scored = rows.select(
        *keys, order, value, *carry, "_bucket",
        F.max(value).over(before).alias("_in_max"),
        F.min(value).over(before).alias("_in_min"),
        F.lag(order).over(in_bucket).alias("_prev_order"))
    scored = scored.filter(F.col("_prev_order").isNull() | (F.col("_prev_order") != F.col(order)))

    # extremes of all earlier buckets of the same key
    per_bucket = rows.groupBy(*keys, "_bucket").agg(F.max(value).alias("_b_max"),
                                                    F.min(value).alias("_b_min"))
    earlier = Window.partitionBy(*keys).orderBy("_bucket").rowsBetween(
        Window.unboundedPreceding, -1)
    prefix = per_bucket.select(*keys, "_bucket",
                               F.max("_b_max").over(earlier).alias("_p_max"),
                               F.min("_b_min").over(earlier).alias("_p_min"))

    # null-safe equality: keeps rows with a NULL key, and adds no inferred
    # not-null filter to one side only, so both sides keep the same input
    # subtree and Spark reuses its shuffle instead of computing it twice
    cond = None
    for k in [*keys, "_bucket"]:
        c = scored[k].eqNullSafe(prefix[k])
        cond = c if cond is None else cond & c
    joined = scored.join(prefix, cond, "left").drop(*[prefix[k] for k in [*keys, "_bucket"]])
    prev_max = _combine(F.greatest, "_in_max", "_p_max")
    prev_min = _combine(F.least, "_in_min", "_p_min")
    v = F.col(value)
    return joined.select(
        *keys, order, value, *carry,
        prev_max.alias("prev_max"), prev_min.alias("prev_min"),
        F.coalesce(v > prev_max, F.lit(False)).alias("is_high"),
        F.coalesce(v < prev_min, F.lit(False)).alias("is_low"),
        "_bucket")


def record_breaks(extremes: DataFrame, keys: Sequence[str], extra: Sequence[Column] = ()) -> DataFrame:
    """Count new highs and new lows per series from ``running_extremes`` output."""
    return extremes.groupBy(*keys).agg(
        F.count_if(F.col("is_high")).alias("highs"),
        F.count_if(F.col("is_low")).alias("lows"),
        *extra)


def _combine(fn, a: str, b: str) -> Column:
    # greatest/least skip NULLs, and give NULL only when both sides are NULL
    return fn(F.col(a), F.col(b))


def _before_frame(spec: Window, rows: DataFrame, order: str):
    """A frame covering rows whose order value is strictly smaller than the current one."""
    dtype = rows.schema[order].dataType.simpleString()
    if dtype.startswith("timestamp") or dtype == "date":
        raise TypeError("order a timestamp series by a numeric column (for example its epoch)")
    return spec.rangeBetween(Window.unboundedPreceding, -1)


def earlier_in_series(df: DataFrame, keys: Sequence[str], order: str, value: str,
                      bucket: Column) -> DataFrame:
    """``df`` with ``previous``, the value of the row before, and ``highest``, the highest so far.

    ``keys`` and ``order`` identify a row, ``value`` has no NULLs, and ``bucket`` must be
    non-decreasing in ``order`` within a key.  ``previous`` is NULL in the first row of a
    series; ``highest`` takes the row itself into account.
    """
    keys = list(keys)
    rows = df.withColumn("_bucket", bucket)
    in_bucket = Window.partitionBy(*keys, "_bucket").orderBy(order)
    scored = rows.withColumns({
        "_in_previous": F.lag(value).over(in_bucket),
        "_in_highest": F.max(value).over(in_bucket.rowsBetween(Window.unboundedPreceding, 0))})
    # one row per bucket: what it hands on to the later ones
    buckets = Window.partitionBy(*keys).orderBy("_bucket")
    handed_on = rows.groupBy(*keys, "_bucket").agg(F.max_by(value, order).alias("_last"),
                                                   F.max(value).alias("_top"))
    handed_on = handed_on.select(
        *keys, "_bucket", F.lag("_last").over(buckets).alias("_before"),
        F.max("_top").over(buckets.rowsBetween(Window.unboundedPreceding, -1)).alias("_above"))
    joined = scored.join(handed_on, [*keys, "_bucket"])
    return joined.select(*df.columns, F.coalesce("_in_previous", "_before").alias("previous"),
                         F.greatest("_in_highest", "_above").alias("highest"))

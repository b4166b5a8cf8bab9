"""Removing repeated deliveries.

Two shapes occur in delivered data:

* exact copies that share a key (``distinct_by_key``): any copy may stand for the
  group, so a hash aggregate on the key with partial aggregation collapses them
  before the shuffle;
* restatements of the same key delivered later (``latest_per_key``): the row with
  the greatest version column wins.  ``row_number() = 1`` over a window lets Spark
  insert a partial group limit before the exchange, so at most one row per key
  and map task crosses the network, and unused columns are pruned at the scan.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def distinct_by_key(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """One row per key, for tables whose rows equal in ``keys`` are copies."""
    return df.dropDuplicates(list(keys))


def distinct_rows(df: DataFrame, columns: Sequence[str | Column] | None = None) -> DataFrame:
    """Project and remove exact repeats with a hash aggregate on every column.

    When copies agree on all columns (the tables' promise), projecting the needed
    columns first and de-duplicating them is equivalent to keeping one row per key
    and plans as a hash aggregate instead of a sort aggregate.
    """
    if columns is not None:
        df = df.select(*columns)
    return df.distinct()


def latest_per_key(df: DataFrame, keys: Sequence[str], version: str | Column,
                   tie_breakers: Sequence[str | Column] = ()) -> DataFrame:
    """Keep, for each key, the row with the greatest ``version``.

    Rows equal in key and version must be copies (or ``tie_breakers`` must make
    the order total); exact repeats therefore count once.
    """
    version_col = F.col(version) if isinstance(version, str) else version
    order = [version_col.desc()] + [F.col(c) if isinstance(c, str) else c for c in tie_breakers]
    w = Window.partitionBy(*keys).orderBy(*order)
    return (df.withColumn("_tw_rank", F.row_number().over(w))
              .filter(F.col("_tw_rank") == 1)
              .drop("_tw_rank"))

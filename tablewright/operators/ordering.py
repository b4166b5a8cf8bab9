"""Sorting, top-k and global row numbers.

* ``top_k_per_group`` uses ``row_number() <= k`` over a keyed window; Spark adds
  a partial group limit before the shuffle, so even a hot key sends at most k
  rows per map task.
* ``with_row_number`` numbers rows in one global order without a single-task
  window: the data are range-partitioned and sorted, each row gets a
  (partition, position) id, the result is checkpointed so those ids are stable,
  and per-partition row counts (one row per partition, a proven size bound) are
  turned into offsets and broadcast back.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tablewright.session import ensure_checkpoint_dir

_POSITION_BITS = 33  # monotonically_increasing_id keeps the row position in its low 33 bits


def first_per_group(df: DataFrame, keys: Sequence[str], order: Sequence[Column]) -> DataFrame:
    """The first row of each group in the given order."""
    return top_k_per_group(df, keys, order, 1, rank_name=None)


def top_k_per_group(df: DataFrame, keys: Sequence[str], order: Sequence[Column], k: int,
                    rank_name: str | None = "rank") -> DataFrame:
    """Rows ranked 1..k within each group; ``order`` must be total within a group."""
    w = Window.partitionBy(*keys).orderBy(*order)
    ranked = df.withColumn("_tw_rank", F.row_number().over(w)).filter(F.col("_tw_rank") <= k)
    if rank_name is None:
        return ranked.drop("_tw_rank")
    return ranked.withColumnRenamed("_tw_rank", rank_name)


def with_row_number(df: DataFrame, order: Sequence[Column], name: str = "row_number") -> DataFrame:
    """Add the 1-based position of each row in one global, total order.

    The order must be total (ties broken by key columns) for the numbering to be
    reproducible.
    """
    spark = df.sparkSession
    ensure_checkpoint_dir(spark)
    sorted_df = df.orderBy(*order).withColumn("_tw_id", F.monotonically_increasing_id())
    # materialise once: ids depend on the physical layout, which must not change
    # between the count below and the numbering
    stable = sorted_df.checkpoint(eager=True)
    low_mask = (1 << _POSITION_BITS) - 1
    tagged = stable.withColumns({
        "_tw_part": F.shiftright(F.col("_tw_id"), _POSITION_BITS),
        "_tw_pos": F.col("_tw_id").bitwiseAND(F.lit(low_mask)),
    })
    sizes = tagged.groupBy("_tw_part").agg(F.count(F.lit(1)).alias("_tw_n"))
    before = Window.orderBy("_tw_part").rowsBetween(Window.unboundedPreceding, -1)
    offsets = sizes.select("_tw_part", F.coalesce(F.sum("_tw_n").over(before), F.lit(0))
                           .alias("_tw_offset"))
    numbered = tagged.join(F.broadcast(offsets), "_tw_part")
    return (numbered.withColumn(name, F.col("_tw_offset") + F.col("_tw_pos") + 1)
                    .drop("_tw_id", "_tw_part", "_tw_pos", "_tw_offset"))


def equal_bands(df: DataFrame, order: Sequence[Column], bands: int, name: str = "band") -> DataFrame:
    """Cut rows in one global, total order into ``bands`` bands, numbered from 1.

    Their sizes differ by at most one, with the larger ones first.
    """
    numbered = with_row_number(df, order, "_tw_row")
    size, larger = divmod(numbered.count(), bands)
    at = F.col("_tw_row") - 1
    in_larger = F.floor(at / (size + 1))
    in_others = larger + F.floor((at - larger * (size + 1)) / max(size, 1))
    band = F.when(at < larger * (size + 1), in_larger).otherwise(in_others) + 1
    return numbered.withColumn(name, band.cast("int")).drop("_tw_row")

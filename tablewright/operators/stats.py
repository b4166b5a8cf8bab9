"""Statistics over feature columns: correlation matrices, chi-square tests and
(weighted) per-feature summaries.

Only d x d sized results are ever small; the inputs are processed as distributed
aggregates:

* Pearson: every pairwise ``covar_samp`` and every ``stddev_samp`` in one fused
  aggregate (one pass, partial aggregation).
* Spearman: average ranks come from a distributed prefix sum over the sorted
  distinct ``(feature, value)`` pairs (see ``global_prefix_sum``), not from a
  single-task window; ties share the mean of their positions, also when a tied
  value spans many partitions.
* Chi-square: the contingency cells are counted with one aggregation over an
  unpivoted table; the p-value is a small vectorised helper on the result rows.
"""

from __future__ import annotations

import itertools
import math
from collections.abc import Sequence

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType

from tablewright.operators.joins import frequency_split_join
from tablewright.session import ensure_checkpoint_dir, materialise

_POSITION_BITS = 33
#: Feature values that one task joins with their ranks.
VALUES_PER_TASK = 1_000_000


# ------------------------------------------------------------------ Pearson

def pearson_matrix(df: DataFrame, features: Sequence[str]) -> DataFrame:
    """All-pairs Pearson correlation as rows ``(i, j, corr)``.

    Rows with a NULL in any feature must already be removed.  ``corr`` is NULL
    when either feature is constant or fewer than two rows remain; the diagonal
    is exactly 1.0 otherwise.
    """
    d = len(features)
    cols = [F.col(f).cast("double") for f in features]
    # merging partial variances can leave a constant column slightly above zero
    aggs = [F.when(F.min(cols[i]) < F.max(cols[i]), F.stddev_samp(cols[i])).alias(f"s{i}")
            for i in range(d)]
    aggs += [F.covar_samp(cols[i], cols[j]).alias(f"c{i}_{j}")
             for i in range(d) for j in range(i + 1, d)]
    wide = df.agg(*aggs)
    return _matrix_rows(wide, d)


def _matrix_rows(wide: DataFrame, d: int) -> DataFrame:
    entries = []
    for i in range(d):
        for j in range(d):
            si, sj = F.col(f"s{i}"), F.col(f"s{j}")
            if i == j:
                value = F.when(si > 0, F.lit(1.0))
            else:
                a, b = min(i, j), max(i, j)
                value = F.when((si > 0) & (sj > 0),
                               F.try_divide(F.col(f"c{a}_{b}"), si * sj))
            entries.append(F.struct(F.lit(i).alias("i"), F.lit(j).alias("j"),
                                    value.cast("double").alias("corr")))
    return wide.select(F.inline(F.array(*entries)))


# ------------------------------------------------------------------ ranks

def global_prefix_sum(df: DataFrame, order: Sequence[Column], weight: str,
                      name: str = "before") -> DataFrame:
    """Add ``name`` = sum of ``weight`` over all rows strictly earlier in ``order``.

    ``order`` must be total.  Rows are range-partitioned and sorted; each row's
    (partition, position) is fixed by a checkpoint; a window inside each range
    partition gives the local running sum, and per-partition totals (one row per
    partition) become broadcast offsets.
    """
    ensure_checkpoint_dir(df.sparkSession)
    stable = (df.orderBy(*order)
                .withColumn("_tw_id", F.monotonically_increasing_id())
                .checkpoint(eager=True))
    tagged = stable.withColumns({
        "_tw_part": F.shiftright(F.col("_tw_id"), _POSITION_BITS),
        "_tw_pos": F.col("_tw_id").bitwiseAND(F.lit((1 << _POSITION_BITS) - 1)),
    })
    local = Window.partitionBy("_tw_part").orderBy("_tw_pos").rowsBetween(
        Window.unboundedPreceding, -1)
    with_local = tagged.withColumn(
        "_tw_local", F.coalesce(F.sum(weight).over(local), F.lit(0)))
    totals = tagged.groupBy("_tw_part").agg(F.sum(weight).alias("_tw_total"))
    earlier = Window.orderBy("_tw_part").rowsBetween(Window.unboundedPreceding, -1)
    offsets = totals.select("_tw_part", F.coalesce(F.sum("_tw_total").over(earlier), F.lit(0))
                            .alias("_tw_offset"))
    out = with_local.join(F.broadcast(offsets), "_tw_part")
    return (out.withColumn(name, F.col("_tw_offset") + F.col("_tw_local"))
               .drop("_tw_id", "_tw_part", "_tw_pos", "_tw_local", "_tw_offset"))


def average_ranks(df: DataFrame, id_col: str, features: Sequence[str]) -> DataFrame:
    """Replace each feature by its average rank (1-based, ties averaged).

    Returns ``id_col`` plus one rank column per feature, named like the feature.
    Rows with NULL features must already be removed; ``id_col`` must be unique.
    The number of tasks grows with the rows, so that the memory of each does not.
    """
    df = materialise(df)
    session = df.sparkSession
    needed = math.ceil(df.count() * len(features) / VALUES_PER_TASK)
    # few values are left to Spark, which would join many in too few tasks
    tasks = None if needed <= session.sparkContext.defaultParallelism \
        else max(needed, int(session.conf.get("spark.sql.shuffle.partitions")))
    stacked = df.select(id_col, F.inline(F.array(*[
        F.struct(F.lit(k).alias("_f"), F.col(f).cast("double").alias("_v"))
        for k, f in enumerate(features)])))
    counts = stacked.groupBy("_f", "_v").agg(F.count(F.lit(1)).alias("_n"))
    before = materialise(global_prefix_sum(counts, [F.col("_f"), F.col("_v")], "_n", "_before"))
    # subtract the rows of earlier features to rank within the feature; the start
    # table has one row per feature, so broadcasting it is bounded
    starts = before.groupBy("_f").agg(F.min("_before").alias("_start"))
    # floating-point keys would be shuffled once more by the join; -0.0 equals 0.0
    value = (F.col("_v") + F.lit(0.0)).cast("string").alias("_v")
    ranks = before.join(F.broadcast(starts), "_f").select(
        "_f", value, "_n",
        (F.col("_before") - F.col("_start") + (F.col("_n") + 1) / 2.0).alias("_rank"))
    # a tied value (a 0/1 feature) may hold half of all rows: frequent values
    # are broadcast (100,000 short rows at most), the rest shuffle-joined
    ranked = frequency_split_join(stacked.select(id_col, "_f", value), ranks, ["_f", "_v"], "_n",
                                  fraction=1e-5, tasks=tasks, reread=True)
    dealt = ranked.repartition(tasks, id_col) if tasks else ranked.repartition(id_col)
    return dealt.groupBy(id_col).agg(*[
        F.max(F.when(F.col("_f") == k, F.col("_rank"))).alias(f)
        for k, f in enumerate(features)])


def spearman_matrix(df: DataFrame, id_col: str, features: Sequence[str]) -> DataFrame:
    """All-pairs Spearman correlation: Pearson correlation of average ranks."""
    return pearson_matrix(average_ranks(df, id_col, features), features)


# ------------------------------------------------------------------ chi-square

def _upper_gamma_regularized(a: float, x: float) -> float:
    """Q(a, x) = Gamma(a, x) / Gamma(a), by series or continued fraction."""
    if x <= 0.0:
        return 1.0
    if a <= 0.0:
        return 0.0
    log_prefix = a * math.log(x) - x - math.lgamma(a)
    if x < a + 1.0:
        term = total = 1.0 / a
        ap = a
        while abs(term) > abs(total) * 1e-16:
            ap += 1.0
            term *= x / ap
            total += term
        return max(0.0, 1.0 - total * math.exp(log_prefix))
    tiny = 1e-300
    b = x + 1.0 - a
    c = 1.0 / tiny
    d = 1.0 / b
    h = d
    for i in itertools.count(1):
        an = -i * (i - a)
        b += 2.0
        d = an * d + b
        d = tiny if abs(d) < tiny else d
        c = b + an / c
        c = tiny if abs(c) < tiny else c
        d = 1.0 / d
        delta = d * c
        h *= delta
        if abs(delta - 1.0) < 1e-15:
            break
    return min(1.0, math.exp(log_prefix) * h)


def chi_square_sf(statistic: float, dof: int) -> float:
    """Upper-tail probability of a chi-square statistic."""
    if dof <= 0:
        return 1.0
    return _upper_gamma_regularized(dof / 2.0, statistic / 2.0)


@F.pandas_udf(DoubleType())
def _chi_square_p(statistic: pd.Series, dof: pd.Series) -> pd.Series:
    return pd.Series([chi_square_sf(float(s), int(k)) for s, k in zip(statistic, dof)],
                     dtype=np.float64)


def chi_square(df: DataFrame, features: Sequence[str], label: str) -> DataFrame:
    """Pearson chi-square independence test of each feature against ``label``.

    Every distinct exact value is a category; rows with a NULL feature are left
    out of that feature's test.  Returns ``(feature, statistic, dof, p_value)``.
    """
    stacked = df.select(F.col(label).alias("_y"), F.inline(F.array(*[
        F.struct(F.lit(f).alias("feature"), F.col(f"`{f}`").cast("string").alias("_x"))
        for f in features])))
    cells = (stacked.filter(F.col("_x").isNotNull())
                    .groupBy("feature", "_x", "_y").agg(F.count(F.lit(1)).alias("_o")))
    cells = materialise(cells)
    # totals are joined back, so that no task gathers all values of a feature
    by_value = cells.groupBy(F.col("feature").alias("_f"), F.col("_x").alias("_v")).agg(F.sum("_o").alias("_row"))
    by_label = cells.groupBy(F.col("feature").alias("_g"), F.col("_y").alias("_l")).agg(F.sum("_o").alias("_col"))
    scored = cells.join(by_value, (F.col("feature") == F.col("_f")) & (F.col("_x") == F.col("_v"))) \
        .join(by_label, (F.col("feature") == F.col("_g")) & F.col("_y").eqNullSafe(F.col("_l")))
    per_feature = scored.groupBy("feature").agg(
        F.sum("_o").alias("_n"),
        F.sum(F.col("_o").cast("double") * F.col("_o") / (F.col("_row") * F.col("_col")))
        .alias("_ratio"),
        F.count_distinct("_x").alias("_r"),
        F.count_distinct("_y").alias("_c"))
    tested = per_feature.select(
        "feature",
        F.greatest(F.col("_n") * (F.col("_ratio") - 1.0), F.lit(0.0)).alias("statistic"),
        ((F.col("_r") - 1) * (F.col("_c") - 1)).cast("int").alias("dof"))
    tested = tested.withColumn(
        "statistic", F.when(F.col("dof") == 0, F.lit(0.0)).otherwise(F.col("statistic")))
    return tested.withColumn("p_value", _chi_square_p(F.col("statistic"), F.col("dof")))


# ------------------------------------------------------------------ summaries

def weighted_summary(df: DataFrame, keys: Sequence[str], features: Sequence[str],
                     weight: str) -> DataFrame:
    """Weighted mean and variance per key and feature, with reliability weights.

    ``mean = sum(w x) / sum(w)``;
    ``variance = sum(w (x - mean)^2) / (sum(w) - sum(w^2) / sum(w))``, NULL when
    that divisor is 0.  Spark ML's ``Summarizer`` accumulates these moments in a
    numerically stable way, per group and with partial aggregation.
    """
    from pyspark.ml.feature import VectorAssembler
    from pyspark.ml.functions import vector_to_array
    from pyspark.ml.stat import Summarizer

    vec = VectorAssembler(inputCols=list(features), outputCol="_tw_vec").transform(
        df.select(*keys, *features, F.col(weight).cast("double").alias("_tw_w")))
    summary = vec.groupBy(*keys).agg(
        Summarizer.metrics("mean", "variance")
        .summary(F.col("_tw_vec"), F.col("_tw_w")).alias("_s"),
        F.sum("_tw_w").alias("_w"),
        F.sum(F.col("_tw_w") * F.col("_tw_w")).alias("_w2"))
    arrays = summary.select(*keys, vector_to_array("_s.mean").alias("_m"),
                            vector_to_array("_s.variance").alias("_v"), "_w", "_w2")
    rows = F.array(*[F.struct(F.lit(f).alias("feature"),
                              F.col("_m")[k].alias("mean"),
                              F.col("_v")[k].alias("variance"))
                     for k, f in enumerate(features)])
    divisor = F.col("_w") - F.col("_w2") / F.col("_w")
    out = arrays.select(*keys, divisor.alias("_div"), F.inline(rows))
    return out.select(*keys, "feature", "mean",
                      F.when(F.col("_div") > 0, F.col("variance")).alias("variance"))


def feature_summary(df: DataFrame, keys: Sequence[str], features: Sequence[str]) -> DataFrame:
    """Count, mean and sample variance (n - 1) per key and feature."""
    stacked = df.select(*keys, F.inline(F.array(*[
        F.struct(F.lit(f).alias("feature"), F.col(f).cast("double").alias("_x"))
        for f in features])))
    return stacked.groupBy(*keys, "feature").agg(
        F.count("_x").alias("n"), F.avg("_x").alias("mean"),
        F.var_samp("_x").alias("variance"))

"""Lookup joins that stay balanced when a few keys hold most of the rows.

A lookup table (one row per key) that carries how many rows of the big side
each key has can be split by that count:

* frequent keys — more than ``fraction`` of all rows each — are at most
  ``1 / fraction`` keys, a bound that does not grow with the data, so that part
  of the lookup is broadcast and attached to the big side without a shuffle;
* the rest of the lookup is shuffle-joined.  Rows of frequent keys take part in
  that shuffle with a salt (a hash of the whole row) that
  matches nothing, so they spread evenly instead of piling into one task.

The big side is read once and shuffled once; a key holding a third of all rows
never lands in one task.  Where the big side is cheap to read, it can be read twice
instead: then only the rows of the other keys are shuffled.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def frequency_split_join(big: DataFrame, lookup: DataFrame, keys: Sequence[str], count_col: str,
                         fraction: float = 1e-4, tasks: int | None = None,
                         reread: bool = False) -> DataFrame:
    """Inner join of ``big`` with ``lookup`` on ``keys``, balanced by key frequency.

    ``lookup`` has one row per key and ``count_col`` = number of ``big`` rows with
    that key (for example from a ``groupBy(keys).count()`` over ``big``).  Returns
    the columns of ``big`` followed by the other columns of ``lookup``.  ``tasks`` sets
    the number of tasks that share the join, if Spark's own number is too small for ``big``.
    With ``reread``, ``big`` (a checkpoint, say) is read twice, and rows of frequent keys stay
    in the tasks that read them.
    """
    keys = list(keys)
    values = [c for c in lookup.columns if c not in keys]
    total = lookup.agg(F.sum(count_col)).first()[0] or 0
    threshold = max(int(total * fraction), 1)

    frequent = lookup.filter(F.col(count_col) > threshold).select(
        *keys, *[F.col(c).alias(f"_hot_{c}") for c in values], F.lit(True).alias("_hot"))
    if reread:
        present = big.filter(_all_present(keys))
        rest = present.join(F.broadcast(frequent), keys, "left_anti")
        if tasks:
            rest = rest.repartition(tasks, *keys)
        found = present.join(F.broadcast(frequent), keys).select(
            *big.columns, *[F.col(f"_hot_{c}").alias(c) for c in values])
        return found.union(rest.join(lookup.filter(F.col(count_col) <= threshold), keys)
                           .select(*big.columns, *values))

    # always 0, but as a literal Spark would leave it out of the shuffle and gather frequent keys
    unsalted = F.pmod(F.xxhash64(*keys), F.lit(1).cast("long"))
    rare = lookup.filter(F.col(count_col) <= threshold).select(
        *keys, *[F.col(c).alias(f"_cold_{c}") for c in values], F.lit(True).alias("_cold"),
        unsalted.alias("_salt"))

    # a NULL key matches nothing in an inner join; dropping it first also keeps
    # NULL keys from gathering in one partition of the shuffle
    tagged = big.filter(_all_present(keys)).join(F.broadcast(frequent), keys, "left")
    salt = F.when(F.col("_hot"), F.xxhash64(*[F.col(c) for c in big.columns])).otherwise(
        F.lit(0).cast("long"))
    salted = tagged.withColumn("_salt", salt)
    if tasks:
        salted = salted.repartition(tasks, *keys, "_salt")
    joined = salted.join(rare, [*keys, "_salt"], "left")
    matched = joined.filter(F.col("_hot").isNotNull() | F.col("_cold").isNotNull())
    return matched.select(*big.columns, *[
        F.coalesce(F.col(f"_hot_{c}"), F.col(f"_cold_{c}")).alias(c) for c in values])


def _all_present(keys: Sequence[str]):
    cond = F.lit(True)
    for k in keys:
        cond = cond & F.col(k).isNotNull()
    return cond

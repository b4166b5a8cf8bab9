"""Near-duplicate documents by SimHash fingerprints.

Fingerprints within a few bits of each other are found by the generalised pigeonhole
principle: the 64 bits are split into groups, each group gets a threshold of its own,
and if the thresholds add up to ``max_distance - groups + 1``, any two fingerprints
within ``max_distance`` differ in at least one group by no more than that group's
threshold.  Bits that tend to agree are put together, and the thresholds (and the
number of groups) are those that dynamic programming finds cheapest for the estimated
number of candidates.

Equal fingerprints are one node throughout, so a group of copies costs one row.  Where
very many different fingerprints share a group's bits, comparing them pairwise would
cost the square of their number; there, every fingerprint is listed under all patterns
within half the distance instead, and fingerprints that share a pattern are linked to
the smallest of them.
"""

from __future__ import annotations

from itertools import combinations

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tablewright.llm.components import connected
from tablewright.llm.texts import map_texts, materialise, sized

#: Fingerprints that share a group's bits are compared pairwise up to this many.
CROWD = 64
#: Fingerprints from which bit statistics are estimated.
SAMPLE = 2048


def fingerprint(text: str, shingle: int) -> int:
    """The majority of each bit over the XXH64 hashes (seed 42) of all word shingles."""
    words = text.encode().lower().split()
    if not words:
        return 0
    shingles = ([b" ".join(s) for s in zip(*(words[i:] for i in range(shingle)))]
                or [b" ".join(words)])
    hashes = np.fromiter((xxhash.xxh64_intdigest(s, 42) for s in shingles), "<u8", len(shingles))
    ones = np.zeros(64, np.int64)
    for part in np.array_split(hashes, len(hashes) // 65536 + 1):
        ones += np.unpackbits(part.view(np.uint8).reshape(-1, 8), axis=1,
                              bitorder="little").sum(axis=0, dtype=np.int64)
    return int(np.packbits(ones * 2 > len(hashes), bitorder="little").view("<i8")[0])


def fingerprints(docs: DataFrame, id_cols: list[str], text_col: str = "text",
                 shingle: int = 3) -> DataFrame:
    """``id_cols`` and ``bits``, the 64-bit fingerprint of every whole text.

    Only A-Z are lower-cased.  A text with fewer words than a shingle is one shingle;
    NULL texts and texts without a word have fingerprint 0.
    """
    def make():
        return lambda texts: [pa.array([fingerprint(t or "", shingle) for t in texts], pa.int64())]

    return map_texts(docs, text_col, id_cols, "bits long", make)


def _as_signed(mask: int) -> int:
    return mask - (1 << 64) if mask >> 63 else mask


def _patterns(bits: list[int], distance: int) -> list[int]:
    """Masks of all ways to change up to ``distance`` of some bits."""
    return [_as_signed(sum(1 << b for b in changed))
            for n in range(distance + 1) for changed in combinations(bits, n)]


def plan_groups(sample: np.ndarray, rows: int, max_distance: int) -> list[tuple[list[int], int]]:
    """Bit groups with their thresholds; groups that need no look-up are left out.

    The cost of a threshold is the number of look-ups it takes plus the expected number
    of candidates, from how often the bits of two sampled fingerprints agree.
    """
    rows = max(rows, 1)  # for an empty table all plans would cost nothing
    ones = np.unpackbits(sample.astype("<i8").view(np.uint8).reshape(-1, 8), axis=1,
                         bitorder="little").astype(float)
    share = ones.mean(axis=0) if len(ones) else np.full(64, 0.5)
    agree = share ** 2 + (1 - share) ** 2
    centred = ones - share
    spread = np.sqrt(np.maximum((centred ** 2).sum(axis=0), 1e-9))
    related = np.abs(centred.T @ centred) / np.outer(spread, spread)

    def grouped(groups: int) -> list[list[int]]:
        left, out = set(range(64)), []
        for g in range(groups):
            bits = [min(left, key=lambda b: (-agree[b], b))]
            left.discard(bits[0])
            while len(bits) < (64 - sum(map(len, out))) // (groups - g):
                bits.append(max(left, key=lambda b: (related[b, bits].sum(), -b)))
                left.discard(bits[-1])
            out.append(sorted(bits))
        return out

    def cost(bits: list[int], threshold: int) -> float:
        if threshold < 0:
            return 0.0
        differing = np.ones(1)
        for b in bits:
            differing = np.convolve(differing, [agree[b], 1 - agree[b]])
        return rows * len(_patterns(bits, threshold)) + \
            rows * rows / 2 * differing[:threshold + 1].sum()

    best = None
    for groups in range(1, max_distance + 3):
        plans = {0: (0.0, [])}  # by sum of (threshold + 1) so far
        for bits in grouped(groups):
            ahead: dict[int, tuple[float, list]] = {}
            for used, (spent, chosen) in plans.items():
                for threshold in range(-1, max_distance - used + 1):
                    offer = (spent + cost(bits, threshold), chosen + [(bits, threshold)])
                    key = used + threshold + 1
                    if key not in ahead or offer[0] < ahead[key][0]:
                        ahead[key] = offer
            plans = ahead
        offer = plans.get(max_distance + 1)
        if offer and (best is None or offer[0] < best[0]):
            best = offer
    return [(bits, threshold) for bits, threshold in best[1] if threshold >= 0]


def link_fingerprints(distinct: DataFrame, max_distance: int = 2) -> DataFrame:
    """Links (``a``, ``b``) that connect all fingerprints within ``max_distance``.

    ``distinct`` has one row per fingerprint in ``bits``.  Not every close pair is
    returned, but close fingerprints are always connected through the links, and links
    never connect what is not connected by steps of ``max_distance`` or fewer bits.
    """
    if max_distance % 2:
        raise ValueError("max_distance must be even")
    rows = distinct.count()
    sample = np.array([r[0] for r in distinct.select("bits").orderBy(F.xxhash64("bits"))
                       .limit(SAMPLE).collect()], dtype=np.int64)
    groups = plan_groups(sample, rows, max_distance)

    def listed(patterns: list[list[int]]) -> DataFrame:
        """Each fingerprint under its bits of every group, changed by some patterns."""
        keys = [F.struct(F.lit(g).alias("group"), F.col("bits").bitwiseAND(
                    F.lit(_as_signed(sum(1 << b for b in bits)))).bitwiseXOR(F.lit(p)).alias("key"))
                for g, (bits, _) in enumerate(groups) for p in patterns[g]]
        return distinct.select("bits", F.inline(F.array(*keys)))

    index = listed([[0]] * len(groups))
    shared = index.groupBy("group", "key").agg(F.count("*").alias("crowd"))
    index = index.join(shared, ["group", "key"])
    probes = listed([_patterns(bits, threshold) for bits, threshold in groups])
    pairs = probes.withColumnRenamed("bits", "a").join(
        index.filter(F.col("crowd") <= CROWD).withColumnRenamed("bits", "b"), ["group", "key"]) \
        .filter((F.col("a") < F.col("b")) &
                (F.bit_count(F.col("a").bitwiseXOR(F.col("b"))) <= max_distance)).select("a", "b")

    # crowded bits: a pattern within half the distance of two fingerprints joins them
    crowded = index.filter(F.col("crowd") > CROWD)
    members = probes.join(crowded.select("group", "key").distinct(), ["group", "key"], "left_semi") \
        .select("bits").union(crowded.select("bits")).distinct()
    around = F.array(*map(F.lit, _patterns(list(range(64)), max_distance // 2)))
    near = members.select("bits", F.explode(around).alias("mask")) \
        .select("bits", F.col("bits").bitwiseXOR(F.col("mask")).alias("pattern"))
    stars = near.groupBy("pattern").agg(F.min("bits").alias("a"), F.collect_set("bits").alias("all")) \
        .filter(F.size("all") > 1).select("a", F.explode("all").alias("b")).filter("a < b")
    return pairs.union(stars).distinct()


def near_duplicates(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                    shingle: int = 3, max_distance: int = 2) -> DataFrame:
    """The near-duplicate group of every document.

    Returns ``id_col``, ``bits`` (its fingerprint) and ``component_id``: the smallest id
    that can be reached over fingerprints at most ``max_distance`` bits apart.  Every
    input row has one row; repeated rows share their group, NULL ids belong to a group
    but never name it, and texts without words are close to each other like any copies.
    """
    marked = materialise(fingerprints(docs, [id_col], text_col, shingle))
    distinct = materialise(marked.groupBy("bits").agg(F.min(id_col).alias("first")))
    roots = connected(link_fingerprints(distinct, max_distance))
    placed = distinct.join(roots.withColumnRenamed("node", "bits"), "bits", "left") \
        .withColumn("root", F.coalesce("root", "bits"))
    named = placed.groupBy("root").agg(F.min("first").alias("component_id"))
    by_bits = placed.join(named, "root").select("bits", "component_id")
    return marked.join(by_bits, "bits").select(id_col, "bits", "component_id")


def keep_one_per_group(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                       shingle: int = 3, max_distance: int = 2) -> DataFrame:
    """One row of each near-duplicate group, with the columns of ``docs``.

    The row with the smallest id stays; rows without an id come after all others, and of
    rows equal in id and text one stays.
    """
    key = F.struct(F.col(id_col).isNull().alias("unnamed"), F.col(id_col).alias("id"),
                   F.md5(F.col(text_col).cast("string")).alias("digest")).alias("key")
    groups = materialise(near_duplicates(docs.select(key, F.col(text_col).alias("text")), "key", "text",
                                         shingle, max_distance))
    rows = docs.select(F.struct(*docs.columns).alias("row"), key)
    leaving = groups.filter(F.col("key") != F.col("component_id")).select("key").distinct()
    staying = rows.join(sized(leaving), "key", "left_anti")
    repeated = groups.filter(F.col("key") == F.col("component_id")).groupBy("key").count() \
        .filter("count > 1").select("key")
    if not repeated.isEmpty():
        repeated = sized(materialise(repeated))
        staying = staying.join(repeated, "key", "left_anti").union(
            staying.join(repeated, "key", "left_semi").select("key", "row").dropDuplicates(["key"]))
    return staying.select("row.*")

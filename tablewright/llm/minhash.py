"""Near-duplicate documents by the overlap of their word pairs, found by min-max hashing.

Every set of shingles is hashed under a number of permutations, and of each both the
smallest and the largest value are kept.  Each of them is equal for two sets with a
probability of their Jaccard similarity, so every permutation gives two values of the
signature for the price of one.  Sets that agree in all values of a band are candidates;
there are enough bands that a similar pair is missed about once in 10^9.

Candidates are confirmed on the full sets.  Equal sets are one node.  Within a band's
bucket, every set is first compared with one of them only.  What that joins needs no more
comparisons; only sets of a bucket that are still in different groups are compared then.
Sets are compared in blocks of bounded size, which give back no more than one link between
a set and each other group.

Most bands belong to one set only.  A hash table of fixed size tells which do not, and only
those are shuffled.
"""

from __future__ import annotations

from itertools import groupby

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tablewright.llm.components import connected
from tablewright.llm.texts import is_hit, map_texts, materialise, often_hit, sized
from tablewright.operators.joins import frequency_split_join

#: Values in a band, and bands; half of the bands have smallest values, half largest ones.
ROWS, BANDS = 5, 50
#: Multipliers and offsets of the permutations of all 64-bit numbers.
SCALES = np.array([xxhash.xxh64_intdigest(b"scale %d" % i) | 1 for i in range(ROWS * BANDS // 2)], np.uint64)
SHIFTS = np.array([xxhash.xxh64_intdigest(b"shift %d" % i) for i in range(ROWS * BANDS // 2)], np.uint64)
#: Shingles that are permuted or compared at a time.
BLOCK = 4096
#: Sets on either side of a block of comparisons.
SHARE = 500
#: The sets of all candidates are sent to every task up to so many bytes, else shuffled.
SENT_BYTES = 16 << 20
#: The hash table that is sent to every task has 2 ** TABLE_BITS bits (16 MB).
TABLE_BITS = 27


def shingle_hashes(text: str, shingle: int) -> np.ndarray:
    """The sorted, distinct 64-bit hashes of a text's runs of ``shingle`` words.

    Only A-Z are lower-cased.  A text with fewer words is one shingle; one without words
    has none.
    """
    words = text.encode().lower().split()
    if not words:
        return np.zeros(0, np.uint64)
    known = {w: xxhash.xxh3_64_intdigest(w) for w in set(words)}
    each = np.fromiter(map(known.__getitem__, words), np.uint64, len(words))
    length = min(shingle, len(words))
    hashes = np.full(len(words) - length + 1, length, np.uint64)
    for i in range(length):
        hashes = (hashes ^ each[i:len(each) - length + 1 + i]) * SCALES[0]
        hashes ^= hashes >> np.uint64(32)
    return np.unique(hashes)


def signature(hashes: np.ndarray) -> np.ndarray:
    """The smallest values of a set under all permutations, then the largest ones."""
    least = np.full(len(SCALES), ~np.uint64(0))
    most = np.zeros(len(SCALES), np.uint64)
    for at in range(0, len(hashes), BLOCK):
        permuted = np.multiply.outer(SCALES, hashes[at:at + BLOCK]) + SHIFTS[:, None]
        np.minimum(least, permuted.min(axis=1), out=least)
        np.maximum(most, permuted.max(axis=1), out=most)
    return np.concatenate([least, most])


def band_hashes(values: np.ndarray) -> np.ndarray:
    """One number for each band of a signature, its place among the bands included."""
    bands = np.arange(1, BANDS + 1, dtype=np.uint64)
    for column in values.reshape(BANDS, ROWS).T:
        bands = (bands ^ column) * SCALES[1]
        bands ^= bands >> np.uint64(32)
    return bands


def _sets(docs: DataFrame, keep: list[str], text_col: str, shingle: int, with_bands: bool) -> DataFrame:
    """``keep``, ``n_shingles``, ``digest`` of the whole set, and its ``bands`` or all its ``hashes``."""
    def make():
        def run(texts):
            sizes, digests, lists = [], [], []
            for text in texts:
                hashes = shingle_hashes(text or "", shingle)
                sizes.append(len(hashes))
                digests.append(xxhash.xxh3_128_digest(hashes.tobytes()))
                lists.append(band_hashes(signature(hashes)).view(np.int64) if with_bands else hashes.tobytes())
            return [pa.array(sizes, pa.int64()), pa.array(digests, pa.binary()),
                    pa.array(lists, pa.list_(pa.int64()) if with_bands else pa.binary())]
        return run

    more = "bands array<long>" if with_bands else "hashes binary"
    return map_texts(docs, text_col, keep, f"n_shingles long, digest binary, {more}", make)


def overlaps(left: list[np.ndarray], right: list[np.ndarray]) -> np.ndarray:
    """How many elements each set on the left has in common with each on the right."""
    words = np.unique(np.concatenate(left))
    common = np.zeros((len(left), len(right)), np.float32)

    def placed(sets):
        rows, flat = np.repeat(np.arange(len(sets)), [len(x) for x in sets]), np.concatenate(sets)
        columns = np.searchsorted(words, flat)
        known = words[np.minimum(columns, len(words) - 1)] == flat
        return len(sets), rows[known], columns[known]

    def block(side, at):
        n, rows, columns = side
        inside = (columns >= at) & (columns < at + BLOCK)
        table = np.zeros((n, min(BLOCK, len(words) - at)), np.float32)
        table[rows[inside], columns[inside] - at] = 1
        return table

    sides = placed(left), placed(right)
    for at in range(0, len(words), BLOCK):
        common += block(sides[0], at) @ block(sides[1], at).T
    return common


def links_in_blocks(rows: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """Links (``a``, ``b``) between similar sets of different groups.

    ``rows`` has ``block`` and, for each set in it, its ``node``, its group so far (``root``)
    and whether it is ``asked``: such sets are compared with those that are not.
    """
    def run(batches):
        flat = (row for batch in batches for row in zip(*(c.to_pylist() for c in batch.columns)))
        for _, members in groupby(flat, lambda r: r[0]):
            asked, others = [], []
            for _, is_asked, node, root, n, hashes in members:
                (asked if is_asked else others).append((node, root, n, np.frombuffer(hashes, np.uint64)))
            if not asked or not others:
                continue
            (nodes, roots, n, left), (others, groups, m, right) = zip(*asked), zip(*others)
            sizes = np.array(n)[:, None] + np.array(m)
            common = overlaps(left, right)
            similar = (100 * common >= percent * (sizes - common)) & (np.array(roots)[:, None] != np.array(groups))
            links = {(nodes[i], groups[j]): others[j] for i, j in zip(*np.nonzero(similar))}
            if links:
                yield pa.RecordBatch.from_arrays([pa.array([a for a, _ in links]), pa.array(list(links.values()))], ["a", "b"])

    size = sets.agg(F.sum(F.length("hashes") + 64)).first()[0] or 0
    dealt = rows.repartition("block").join(F.broadcast(sets), "node") if size <= SENT_BYTES \
        else rows.join(sets, "node").repartition("block")
    return dealt.select("block", "asked", "node", "root", "n", "hashes").sortWithinPartitions("block") \
        .mapInArrow(run, "a long, b long").distinct()


def _parts(rows: Column) -> Column:
    return F.greatest(F.ceil(rows / SHARE), F.lit(1))


def _part_of(node: str, parts: Column) -> Column:
    return F.pmod(F.xxhash64(node), parts)


def _each_part(parts: Column) -> Column:
    return F.explode(F.sequence(F.lit(0).cast("long"), parts - 1))


def bucket_members(nodes: DataFrame) -> DataFrame:
    """``band``, ``node`` and ``n`` (its size) where sets share a band, with ``crowd`` (how
    many do) and ``pivot`` (the smallest of them)."""
    places = nodes.select(F.explode("bands").alias("band")).select(
        F.shiftrightunsigned("band", 64 - TABLE_BITS).alias("place"), F.lit(1).alias("n"))
    shared = nodes.sparkSession.sparkContext.broadcast(often_hit(places, 2, TABLE_BITS))

    def run(batches):
        for batch in batches:
            bands = batch.column(2).flatten()
            found = is_hit(shared.value, bands.to_numpy().view(np.uint64) >> np.uint64(64 - TABLE_BITS))
            owner = pa.array(np.repeat(np.arange(len(batch)), BANDS)[found])
            yield pa.RecordBatch.from_arrays([batch.column(0).take(owner), batch.column(1).take(owner),
                                              bands.filter(pa.array(found))], ["node", "n", "band"])

    index = materialise(nodes.select("node", "n", "bands").mapInArrow(run, "node long, n long, band long"))
    shared = index.groupBy("band").agg(F.count("*").alias("crowd"), F.min(F.struct("node", "n")).alias("pivot")) \
        .filter("crowd > 1")
    return materialise(frequency_split_join(index, materialise(shared), ["band"], "crowd"))


def links_to_pivots(members: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """The links of all sets to the pivots of their buckets."""
    n, m = F.col("n"), F.col("pivot.n")
    pairs = members.filter((F.col("node") != F.col("pivot.node")) & (100 * F.least(n, m) >= percent * F.greatest(n, m))) \
        .select("node", F.col("pivot.node").alias("pivot")).distinct()
    pairs = materialise(pairs)
    crowds = materialise(pairs.groupBy("pivot").agg(F.count("*").alias("rows")))
    parts = _parts(F.col("rows"))
    others = frequency_split_join(pairs, crowds, ["pivot"], "rows").select(
        F.struct("pivot", _part_of("node", parts).alias("part")).alias("block"), F.lit(False).alias("asked"), "node")
    asked = crowds.select("pivot", _each_part(parts).alias("part")).select(
        F.struct("pivot", "part").alias("block"), F.lit(True).alias("asked"), F.col("pivot").alias("node"))
    return links_in_blocks(others.union(asked).withColumn("root", F.col("node")), sets, percent)


def links_across_groups(members: DataFrame, roots: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """The links within buckets between sets that belong to different groups so far.

    ``roots`` has the ``root`` of every grouped ``node``.  Buckets with the same pivot have
    much the same members and are taken as one.  In each, the sets outside its largest group
    are compared with all others.
    """
    placed = materialise(members.filter("crowd > 2").select(F.col("pivot.node").alias("pivot"), "node")
                         .distinct().join(roots, "node", "left")
                         .withColumn("root", F.coalesce("root", "node")))
    mixed = placed.groupBy("pivot", "root").agg(F.count("*").alias("rows")).groupBy("pivot").agg(
        F.max(F.struct("rows", "root")).alias("largest"), F.sum("rows").alias("rows")).filter("largest.rows < rows")
    rows = materialise(frequency_split_join(placed, materialise(mixed), ["pivot"], "rows"))
    asked, others = _parts(F.col("rows") - F.col("largest.rows")), _parts(F.col("rows"))
    compared = rows.select("*", _part_of("node", others).alias("other"), _each_part(asked).alias("part"), F.lit(False).alias("asked")) \
        .union(rows.filter("root != largest.root").select(
            "*", _each_part(others).alias("other"), _part_of("node", asked).alias("part"), F.lit(True).alias("asked")))
    return links_in_blocks(compared.select(F.struct("pivot", "part", "other").alias("block"), "asked", "node", "root"),
                           sets, percent)


def near_duplicates(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", shingle: int = 5,
                    percent: int = 80) -> DataFrame:
    """The near-duplicate group of every document.

    Documents are linked if their sets of ``shingle``-word runs have a Jaccard similarity of
    ``percent`` or more.  Returns ``id_col``, ``n_shingles`` (the size of the set),
    ``component_id`` (the smallest id that can be reached over links) and ``kept`` (whether
    that is the row's own).  Every input row has one row.  Texts without words and NULL
    texts are linked with nothing.  Repeated rows share their group; a NULL id names a
    group only if no other row in it has an id.
    """
    marked = materialise(_sets(docs, [id_col], text_col, shingle, with_bands=True))
    nodes = materialise(marked.filter("n_shingles > 0").groupBy("digest").agg(
        F.min(id_col).alias("first"), F.max("n_shingles").alias("n"), F.first("bands").alias("bands"),
        F.count("*").alias("copies")).withColumn("node", F.monotonically_increasing_id()))
    members = bucket_members(nodes)

    # the full sets are read again, from one text of each node that has a candidate
    wanted = materialise(nodes.join(members.select("node").distinct(), "node", "left_semi").select("node", "digest", "first"))
    firsts = sized(wanted.select("first").distinct())
    texts = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text")) \
        .join(firsts, F.col("id").eqNullSafe(F.col("first")), "left_semi")
    sets = materialise(_sets(texts, [], "text", shingle, with_bands=False).join(sized(wanted.select("digest", "node")), "digest")
                       .dropDuplicates(["node"]).select("node", F.col("n_shingles").alias("n"), "hashes"))

    links = materialise(links_to_pivots(members, sets, percent))
    roots = connected(links)
    more = materialise(links_across_groups(members, roots, sets, percent))
    if not more.isEmpty():
        roots = connected(links.union(more))

    placed = nodes.select("node", "digest", "first", "copies").join(roots, "node", "left") \
        .withColumn("root", F.coalesce("root", "node"))
    named = placed.groupBy("root").agg(F.min("first").alias("component_id"))
    groups = placed.join(named, "root").select("digest", "copies", "component_id")
    found = marked.filter("n_shingles > 0").select(id_col, "n_shingles", "digest")
    alone = marked.filter("n_shingles = 0").select(id_col, "n_shingles", F.col(id_col).alias("component_id"))
    return frequency_split_join(found, materialise(groups), ["digest"], "copies") \
        .select(id_col, "n_shingles", "component_id").union(alone) \
        .withColumn("kept", F.col(id_col).eqNullSafe(F.col("component_id")))

"""Passages that occur more than once, found by content-defined chunking.

A gear hash rolls over the bytes of each text; where its highest bits are zero, a chunk
ends.  The hash sees only the last bytes, so the same passage is cut the same way
wherever it stands, and an insertion changes only the chunks that it touches.  Chunks
are compared by digest, in windows: so many neighbouring chunks that they reach the length
of a passage.  Windows that follow each other in two texts are one repeated passage.

Most windows occur once.  A first pass marks their digests in a hash table of fixed size,
and only windows that share their place with another one go on to be compared.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tablewright.llm.texts import is_hit, map_texts, materialise, often_hit
from tablewright.operators.joins import frequency_split_join

#: One pseudo-random 16-bit number per byte value.
GEAR = np.array([xxhash.xxh32_intdigest(bytes([b])) & 0xFFFF for b in range(256)], np.uint16)
#: Chunks are cut where this many of the hash's highest bits are zero, and have at least
#: and at most so many bytes.  A passage loses its cut-off chunks at both edges, so they
#: are short beside the shortest passage.
CUT_BITS, SHORTEST, LONGEST = 4, 8, 1024
#: An odd number and its inverse among the 64-bit numbers.
BASE = 0x9E3779B97F4A7C15
INVERSE = pow(BASE, -1, 1 << 64)


def gear_hashes(data: np.ndarray) -> np.ndarray:
    """``h[i] = 2 * h[i - 1] + GEAR[data[i]]`` in 16 bits, for all positions at once."""
    hashes = GEAR[data]
    for reach in (1, 2, 4, 8):  # doubles the number of bytes seen, up to 16
        wider = hashes.copy()
        wider[reach:] += hashes[:-reach] << np.uint16(reach)
        hashes = wider
    return hashes


def chunk_ends(text: bytes) -> list[int]:
    """Where the chunks of a text end, as byte offsets; never inside a character."""
    data = np.frombuffer(text, np.uint8)
    if not len(data):
        return []
    whole = np.append((data[1:] & 0xC0) != 0x80, True)
    ends, last = [], 0
    for cut in [*(np.flatnonzero((gear_hashes(data) >> (16 - CUT_BITS) == 0) & whole) + 1), len(data)]:
        while cut - last > LONGEST:
            last += LONGEST
            while not whole[last - 1]:
                last -= 1
            ends.append(last)
        if cut - last >= SHORTEST or cut == len(data) > last:
            last = int(cut)
            ends.append(last)
    return ends


def _powers(base: int, n: int) -> np.ndarray:
    """1, base, base squared, ... in 64 bits."""
    return np.concatenate([np.ones(1, np.uint64), np.multiply.accumulate(np.full(max(n - 1, 0), base, np.uint64))])[:n]


def window_digests(text: bytes, length: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """``starts``, ``ends`` and 64-bit digests of the windows of a text.

    From every chunk on, a window has as many chunks as it takes to reach ``length`` bytes;
    one more ends with the text.  Equal windows have equal digests wherever they stand.
    """
    ends = np.array(chunk_ends(text), np.int64)
    starts = np.concatenate([np.zeros(1, np.int64), ends])[:len(ends)]
    digests = np.fromiter((xxhash.xxh3_64_intdigest(text[a:b]) for a, b in zip(starts.tolist(), ends.tolist())),
                          np.uint64, len(ends))
    first = np.flatnonzero(len(text) - starts >= length)
    last = np.searchsorted(ends, starts[first] + length)
    if len(first) and last[-1] < len(ends) - 1:
        first, last = np.append(first, first[-1]), np.append(last, len(ends) - 1)
    # a window's chunks times rising powers of BASE, from sums up to each chunk
    sums = np.concatenate([np.zeros(1, np.uint64), np.cumsum(digests * _powers(BASE, len(ends)), dtype=np.uint64)])
    whole = (sums[last + 1] - sums[first]) * _powers(INVERSE, len(ends))[first]
    return starts[first], ends[last], whole ^ (whole >> np.uint64(32))


def repeated_passages(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                      shortest_passage: int = 100, hash_bits: int = 28) -> DataFrame:
    """The repeated passages of every text.

    Returns per input row ``id_col``, ``n_bytes`` (UTF-8), ``repeats``,
    ``has_repeat`` and ``removable_bytes``.  ``repeats`` lists passages of at least
    ``shortest_passage`` bytes that occur more than once, in the order of the text:
    ``start`` and ``end`` (byte offsets), ``first_id`` (the row that has it first) and
    ``is_first`` (that is this very place).  Each of them is a copy of one place as a
    whole; passages from different places can overlap.  ``removable_bytes`` counts the
    bytes in passages that are not first.  NULL and empty texts have none.  Of repeated
    rows, one is the first and the others repeat it.

    The table that is sent to every task has 2 ** ``hash_bits`` bits (32 MB).
    """
    shift = np.uint64(64 - hash_bits)

    def places(batches):
        for batch in batches:
            found = [window_digests((t or "").encode(), shortest_passage)[2] for t in batch.column(0).to_pylist()]
            place, n = np.unique(np.concatenate([np.zeros(0, np.uint64), *found]) >> shift, return_counts=True)
            yield pa.RecordBatch.from_arrays([pa.array(place.astype(np.int64)), pa.array(n)], ["place", "n"])

    texts = docs.select(F.col(text_col).cast("string"))
    shared = docs.sparkSession.sparkContext.broadcast(
        often_hit(texts.mapInArrow(places, "place long, n long"), 2, hash_bits))

    def make():
        def run(texts):
            sizes, windows = [], ([], [], [])
            for text in texts:
                data = (text or "").encode()
                sizes.append(len(data))
                found = window_digests(data, shortest_passage)
                shares = is_hit(shared.value, found[2] >> shift)
                for column, values in zip(windows, found):
                    column.append(values[shares].view(np.int64))
            return [pa.array(sizes, pa.int64()), *[pa.array(c, pa.list_(pa.int64())) for c in windows]]
        return run

    # the row numbers are fixed by the checkpoint
    cut = materialise(map_texts(docs, text_col, [id_col], "n_bytes long, starts array<long>, ends array<long>, "
                                "digests array<long>", make).withColumn("row", F.monotonically_increasing_id()))
    windows = cut.select("row", F.col(id_col).alias("id"), F.inline(F.arrays_zip("starts", "ends", "digests"))) \
        .toDF("row", "id", "start", "end", "digest")
    firsts = materialise(windows.groupBy("digest").agg(
        F.count("*").alias("n"), F.min(F.struct("row", "start", "id")).alias("first")).filter("n > 1"))
    found = frequency_split_join(windows.drop("id"), firsts, ["digest"], "n")

    # neighbouring windows belong together if their first places are neighbours too
    in_text = Window.partitionBy("row").orderBy("start", "end")
    before = in_text.rowsBetween(Window.unboundedPreceding, -1)
    source = F.struct(F.col("first.row"), F.col("first.start") - F.col("start"))
    is_first = F.col("source") == F.struct("row", F.lit(0).cast("long"))
    placed = found.withColumn("source", source).withColumn("is_first", is_first)
    goes_on = (F.col("source") == F.lag("source").over(in_text)) & (F.col("start") <= F.lag("end").over(in_text))
    covered = F.max(F.when(~F.col("is_first"), F.col("end"))).over(before)
    removable = F.when(~F.col("is_first"), F.greatest(F.col("end") - F.greatest("start", covered), F.lit(0)))
    runs = placed.withColumns({"new": F.when(goes_on, 0).otherwise(1), "removable": removable}) \
        .withColumn("run", F.sum("new").over(in_text)) \
        .groupBy("row", "run").agg(F.struct(F.min("start").cast("int").alias("start"), F.max("end").cast("int").alias("end"),
                                            F.first("first.id").alias("first_id"), F.first("is_first").alias("is_first")).alias("repeat"),
                                   F.sum("removable").alias("removable")) \
        .groupBy("row").agg(F.sort_array(F.collect_list("repeat")).alias("repeats"), F.sum("removable").alias("removable"))
    none = F.array().cast(runs.schema["repeats"].dataType)
    return cut.select("row", id_col, "n_bytes").join(runs, "row", "left").select(
        id_col, "n_bytes", F.coalesce("repeats", none).alias("repeats"), F.col("repeats").isNotNull().alias("has_repeat"),
        F.coalesce("removable", F.lit(0)).cast("long").alias("removable_bytes"))

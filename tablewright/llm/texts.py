"""Running a batch function over the texts of a table, and tables kept between jobs."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator, Sequence
from itertools import groupby

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tablewright.session import materialise

#: Words are runs of characters other than the six ASCII white-space characters.
SPACE = "[ \\t-\\r]+"
#: Large hash tables are counted in blocks of 2 ** BLOCK_BITS places, from so many hits at a time.
BLOCK_BITS, HITS_AT_ONCE = 16, 1 << 23
#: Each place of such a table is counted as 2 ** FINER_BITS places: few rare hits add up to a frequent one.
FINER_BITS = 4


def map_texts(docs: DataFrame, text_col: str, keep: Sequence[str], fields: str,
              make: Callable[[], Callable[[list[str | None]], list[pa.Array]]]) -> DataFrame:
    """The ``keep`` columns of every row beside what a batch function says of its text.

    ``make()`` runs once per task and returns a function from a list of texts to
    one Arrow array per field of ``fields`` (a DDL string).  No other column is read.
    """
    added = StructType.fromDDL(fields)
    schema = StructType([docs.schema[c] for c in keep] + added.fields)
    names = schema.names

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        say = make()
        for batch in batches:
            results = say(batch.column(len(keep)).to_pylist())
            yield pa.RecordBatch.from_arrays([*batch.columns[:len(keep)], *results], names)

    columns = [F.col(c) for c in keep] + [F.col(text_col).cast("string").alias("_text")]
    return docs.select(*columns).mapInArrow(run, schema)


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """``body(value)`` with ``value`` computed once per row, however often it is used."""
    return F.transform(F.array(value), body)[0]


def words_of(text: Column) -> Column:
    """The words of a text in order; NULL and blank texts have none."""
    trimmed = F.btrim(F.coalesce(text.cast("string"), F.lit("")), F.lit(" \t\n\x0b\f\r"))
    return F.array_remove(F.split(trimmed, SPACE), "")


def in_fold(id_col: str, folds: int, fold: int) -> Column:
    """Whether a row falls in one fold of a split keyed by its id (a NULL id: no)."""
    return F.coalesce(F.crc32(F.col(id_col).cast("string")) % folds == fold, F.lit(False))


def sized(df: DataFrame, rows: int = 200_000) -> DataFrame:
    """``df``, to be sent to every task if it has few rows; otherwise left to the planner."""
    return F.broadcast(df) if df.limit(rows + 1).count() <= rows else df


def often_hit(hits: DataFrame, least: int, bits: int) -> np.ndarray:
    """Which places of a hash table are hit ``least`` times or more, 8 places to a byte.

    ``hits`` has a ``place`` below 2 ** ``bits`` and how often (``n``) it is hit.  The
    table's size does not depend on the data, so it can be sent to every task.
    """
    often = hits.groupBy("place").agg(F.sum("n").alias("n")).filter(F.col("n") >= least)
    # packed before they are sent: at most one row for every 32 places
    packed = often.groupBy(F.shiftright("place", 5).alias("at")).agg(
        F.bit_or(F.expr("shiftleft(1L, CAST(place & 31 AS INT))")).alias("hits")).toArrow()
    table = np.zeros(max(1 << bits >> 5, 1), "<u4")
    table[packed["at"].to_numpy()] = packed["hits"].to_numpy()
    return table.view(np.uint8)


def is_hit(table: np.ndarray, places: np.ndarray) -> np.ndarray:
    """Whether each of some unsigned ``places`` is marked in a table of ``often_hit``."""
    return table[places >> np.uint64(3)] >> (places & np.uint64(7)).astype(np.uint8) & 1 > 0


def pack_hits(found: Iterable[np.ndarray], least: int) -> Iterator[pa.RecordBatch]:
    """``block``, ``places`` and ``hits``: unsigned places below 2 ** 32, packed for ``often_packed``.

    A place takes few bytes, as counts stop at ``least``.
    """
    def pack(waiting: list[np.ndarray]) -> pa.RecordBatch:
        places, hits = np.unique(np.concatenate(waiting), return_counts=True)
        blocks, starts = np.unique(places >> BLOCK_BITS, return_index=True)
        ends = np.append(starts, len(places))

        def cut(values: np.ndarray) -> pa.Array:
            offsets = (ends * values.itemsize).astype(np.int32)
            return pa.BinaryArray.from_buffers(pa.binary(), len(blocks), [None, pa.py_buffer(offsets), pa.py_buffer(values)])

        inside = (places & ((1 << BLOCK_BITS) - 1)).astype("<u2")
        hits = np.minimum(hits, least).astype(np.min_scalar_type(2 * least))
        return pa.RecordBatch.from_arrays([pa.array(blocks.astype(np.int32)), cut(inside), cut(hits)],
                                          ["block", "places", "hits"])

    waiting, size = [], 0
    for places in found:
        waiting.append(places.astype(np.uint32))
        size += len(places)
        if size >= HITS_AT_ONCE:
            yield pack(waiting)
            waiting, size = [], 0
    if size:
        yield pack(waiting)


def often_packed(packed: DataFrame, least: int, bits: int) -> np.ndarray:
    """The table of ``often_hit``, from hits packed by ``pack_hits`` with the same ``least``.

    The hits are places below 2 ** (``bits`` + FINER_BITS).  A place of the table is marked if
    any of the finer places in it is hit ``least`` times.  A task counts one block at a time.
    """
    kind = np.min_scalar_type(2 * least)

    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = (row for batch in batches for row in zip(*(c.to_pylist() for c in batch.columns)))
        blocks, marks = [], []
        for block, found in groupby(rows, lambda row: row[0]):
            _, places, hits = zip(*found)
            counts = np.bincount(np.frombuffer(b"".join(places), "<u2"), np.frombuffer(b"".join(hits), kind))
            often = np.zeros(1 << BLOCK_BITS - FINER_BITS, bool)
            often[np.flatnonzero(counts >= least) >> FINER_BITS] = True
            if often.any():
                blocks.append(block)
                marks.append(np.packbits(often, bitorder="little").tobytes())
        yield pa.RecordBatch.from_arrays([pa.array(blocks, pa.int32()), pa.array(marks, pa.binary())], ["block", "often"])

    found = packed.repartition("block").sortWithinPartitions("block").mapInArrow(add, "block int, often binary").toArrow()
    table = np.zeros((max(1 << bits + FINER_BITS >> BLOCK_BITS, 1), 1 << BLOCK_BITS - FINER_BITS >> 3), np.uint8)
    for block, often in zip(*(c.to_pylist() for c in found.columns)):
        table[block] = np.frombuffer(often, np.uint8)
    return table.ravel()

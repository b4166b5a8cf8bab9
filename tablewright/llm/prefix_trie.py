"""The trie of conversations: one node for every distinct way in which some begin.

Conversations are sorted by their turns, so that those with the same beginning are
neighbours, and each range of the order is peeled from its deepest turns upwards.  Where
the next conversation takes another course, the turns after the common beginning are
stripped one after the other: each is a finished node, is written, and its figures are
merged into the node above, together with the conversations that end there.  So nodes are
found and added up in one pass, with one path in memory.

Only the nodes at the two edges of a range can go on in a neighbouring one.  They are left
open, and what is known of them is sorted and peeled once more.
"""

from __future__ import annotations

from collections.abc import Iterator
from hashlib import sha256
from itertools import groupby, islice

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tablewright.llm.texts import materialise
from tablewright.operators.joins import frequency_split_join

#: Bytes of the digest of a turn and of a node.
TURN = 16
#: What is known of a node: conversations that begin so, the smallest of them, children,
#: childless nodes at or below it, and bytes that are saved there.
FIGURES = ["n_convs", "conv_id", "n_children", "n_leaves", "saved_tokens"]
NOBODY = (1 << 63) - 1
#: Rows that a task gives back, and conversation ids that it joins, at a time.
AT_ONCE = 10_000

NODE_SCHEMA = pa.schema([("node", pa.binary()), ("parent", pa.binary()), ("depth", pa.int64()),
                         *[(f, pa.int64()) for f in FIGURES], ("path", pa.binary()), ("sizes", pa.list_(pa.int64()))])
NODE_FIELDS = ("node binary, parent binary, depth long, " + ", ".join(f"{f} long" for f in FIGURES)
               + ", path binary, sizes array<long>")


def conversation_paths(turns: DataFrame, ids: DataFrame | None, conv_col: str, turn_col: str,
                       role_col: str, text_col: str) -> DataFrame:
    """``conv_id``, ``path`` (the digests of its turns in a row) and ``sizes`` (their bytes)."""
    role, text = (F.coalesce(F.col(c).cast("string"), F.lit("")) for c in (role_col, text_col))
    digest = F.substring(F.sha2(F.concat_ws(":", F.length(role), role, text), 256), 1, 2 * TURN)
    turn = F.struct(F.col(turn_col).alias("turn"), digest.alias("digest"), F.octet_length(text).cast("long").alias("size"))
    rows = turns.select(F.col(conv_col).alias("conv_id"), turn.alias("turn"))
    if ids is not None:  # they add no turns, as collect_list leaves out NULLs
        rows = rows.union(ids.select(F.col(conv_col), F.lit(None).cast(rows.schema["turn"].dataType)))
    # sort_array puts NULL turns first
    return rows.filter("conv_id IS NOT NULL").groupBy("conv_id") \
        .agg(F.sort_array(F.collect_list("turn")).alias("turns")) \
        .select("conv_id", F.unhex(F.array_join("turns.digest", "")).alias("path"), F.col("turns.size").alias("sizes"))


def digest_of(path: Column) -> Column:
    """The digest that stands for a node, as ``peel`` computes it."""
    return F.unhex(F.substring(F.sha2(path, 256), 1, 2 * TURN))


def peel(rows: Iterator[tuple], complete: bool) -> Iterator[tuple]:
    """The nodes of some paths: tuples of NODE_SCHEMA.

    ``rows`` are tuples of a path, its sizes and FIGURES, in the order of the paths.
    Unless they are ``complete``, the nodes that can go on before or after them stay open:
    these have a path and sizes, and the figures do not count other open nodes below them.
    """
    path, sizes, first = b"", [], None
    stack: list[list[int]] = []  # the figures of the nodes on the current path, from the root

    def strip(depth: int, at_end: bool = False) -> Iterator[tuple]:
        """Take leave of the nodes with ``depth`` or more turns on the current path."""
        while len(stack) > depth:
            figures, turns = stack.pop(), len(stack)
            here = path[:turns * TURN]
            # the first path itself cannot have begun earlier, only what lies above it
            is_open = not complete and (at_end or (len(here) < len(first) and first.startswith(here)))
            if not is_open:
                convs, least, children, leaves, saved = figures
                figures = [convs, least, children, leaves or 1, saved + (convs - 1) * sizes[turns - 1] if turns else saved]
                if stack:
                    above = stack[-1]
                    stack[-1] = [above[0] + convs, min(above[1], least), above[2] + 1,
                                 above[3] + figures[3], above[4] + figures[4]]
            yield (sha256(here).digest()[:TURN], sha256(here[:-TURN]).digest()[:TURN] if turns else None, turns,
                   *figures, *((here, sizes[:turns]) if is_open else (None, None)))

    for following, its_sizes, *figures in rows:
        first = following if first is None else first
        shared = 0
        while shared < min(len(path), len(following)) and \
                path[shared:shared + TURN] == following[shared:shared + TURN]:
            shared += TURN
        yield from strip(shared // TURN + 1)
        path, sizes = following, its_sizes
        stack += [[0, NOBODY, 0, 0, 0] for _ in range(len(path) // TURN + 1 - len(stack))]
        own = stack[-1]
        stack[-1] = [own[0] + figures[0], min(own[1], figures[1]), *(a + b for a, b in zip(own[2:], figures[2:]))]
    yield from strip(0, at_end=True)


def _peel_partitions(paths: DataFrame, complete: bool) -> DataFrame:
    def run(batches):
        nodes = peel((row for batch in batches for row in zip(*(c.to_pylist() for c in batch.columns))), complete)
        while some := list(islice(nodes, AT_ONCE)):
            yield pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(zip(*some), NODE_SCHEMA)],
                                             schema=NODE_SCHEMA)

    return paths.select("path", "sizes", *FIGURES).sortWithinPartitions("path").mapInArrow(run, NODE_FIELDS)


def digest_ids(ended: DataFrame) -> DataFrame:
    """``node`` and the SHA-256 of its ascending, comma-joined ``conv_id``s.

    Any number of conversations can end at one node.  Their ids are sorted and joined in
    ranges by many tasks; only the joined texts pass one after the other through the one
    task that has to compute the node's digest.
    """
    def rows(batches):
        for batch in batches:
            yield from zip(*(c.to_pylist() for c in batch.columns))

    def join(batches):
        for node, same in groupby(rows(batches), lambda r: r[0]):
            while some := [r[1] for r in islice(same, AT_ONCE)]:
                yield pa.RecordBatch.from_pylist([{"node": node, "first": some[0], "ids": ",".join(map(str, some))}])

    def digest(batches):
        found = []
        for node, same in groupby(rows(batches), lambda r: r[0]):
            state = sha256(next(same)[2].encode())
            for _, _, ids in same:
                state.update(b"," + ids.encode())
            found.append((node, state.hexdigest()))
            if len(found) == AT_ONCE:
                yield pa.RecordBatch.from_arrays([pa.array(c) for c in zip(*found)], ["node", "ends_sha256"])
                found = []
        if found:
            yield pa.RecordBatch.from_arrays([pa.array(c) for c in zip(*found)], ["node", "ends_sha256"])

    joined = ended.select("node", "conv_id").repartitionByRange("node", "conv_id") \
        .sortWithinPartitions("node", "conv_id").mapInArrow(join, "node binary, first long, ids string")
    return joined.repartition("node").sortWithinPartitions("node", "first") \
        .mapInArrow(digest, "node binary, ends_sha256 string")


def prefix_trie(turns: DataFrame, ids: DataFrame | None = None, conv_col: str = "conv_id", turn_col: str = "turn",
                role_col: str = "role", text_col: str = "text") -> DataFrame:
    """One row for every distinct beginning of conversations, the empty one included.

    ``turns`` has one row per turn; ``ids``, if given, one per conversation, and is needed
    only for those without a turn.  Conversations with equal roles and texts in their first
    d turns share the node of depth d.  Returns for each node ``conv_id`` (its smallest
    conversation), ``depth``, ``parent_conv_id`` (that of its parent; NULL for the root),
    ``n_convs``, ``n_children``, ``n_leaves`` (nodes without children at or below it),
    ``saved_tokens`` (at and below it, for each node the UTF-8 bytes of its last text times
    its conversations but one: what need not be processed again) and ``ends_sha256`` (the
    SHA-256 of the ids of the conversations that end there, ascending and comma-joined).

    Conversation ids are integers; rows without one are left out.  NULL roles and texts are
    empty ones.  Turns are ordered by ``turn_col``, NULL first; turns with the same number
    follow each other in an order that depends only on their content, and repeated rows are
    repeated turns.  An empty table has no nodes.

    Texts stay where they are; of a conversation, 24 bytes per turn are gathered in one row.
    """
    paths = materialise(conversation_paths(turns, ids, conv_col, turn_col, role_col, text_col))
    zero = F.lit(0).cast("long")
    distinct = materialise(paths.groupBy("path", "sizes").agg(
        F.count("*").alias("n_convs"), F.min(F.col("conv_id").cast("long")).alias("conv_id")).select(
            "*", *[zero.alias(f) for f in FIGURES[2:]]))
    found = materialise(_peel_partitions(distinct.repartitionByRange("path"), complete=False))
    # at most two paths of every partition are open, so one task can take them all
    edges = _peel_partitions(found.filter("path IS NOT NULL").repartition(1), complete=True)
    nodes = found.filter("path IS NULL").union(edges).drop("path", "sizes")
    ends = digest_ids(paths.select(digest_of(F.col("path")).alias("node"), F.col("conv_id").cast("long").alias("conv_id")))
    nodes = materialise(nodes.join(ends, "node", "left"))

    parents = nodes.select(F.col("node").alias("parent"), F.col("conv_id").alias("parent_conv_id"),
                           F.col("n_children").alias("rows"))
    root = nodes.filter("depth = 0").withColumn("parent_conv_id", F.lit(None).cast("long"))
    below = frequency_split_join(nodes, parents.filter("rows > 0"), ["parent"], "rows").drop("rows")
    return root.unionByName(below).select(
        "conv_id", "depth", "parent_conv_id", "n_convs", "n_children", "n_leaves", "saved_tokens",
        F.coalesce("ends_sha256", F.lit(sha256(b"").hexdigest())).alias("ends_sha256"))

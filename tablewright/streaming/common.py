"""Pieces shared by the streaming jobs.

* Event time: watermarks need a ``TIMESTAMP`` column, while the delivered
  tables carry wall-clock ``TIMESTAMP_NTZ`` values.  ``utc_event_time`` reads the
  wall-clock value as UTC, so it does not depend on the session time zone.
* Keyed sinks: each attempt of a micro-batch writes its rows to a fresh folder
  ``<sink>/_batch=<id>/_attempt=<uuid>``; nothing is ever overwritten or
  deleted.  A replayed batch (after a failure, from the checkpoint) produces the
  same rows again, and a write that failed half-way leaves no visible files
  (Spark commits a folder's files only when its job succeeds).  The current table
  is the latest row per key over that change log (``read_keyed_table``), where
  copies from several attempts collapse into one.  From time to time the writer adds a
  snapshot of the table, and readers merge only the batches after it.
"""

from __future__ import annotations

import uuid
from collections.abc import Callable, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tablewright.operators.dedupe import latest_per_key
from tablewright.sinks import FINISHED, folder_names, path_exists
from tablewright.sources.tables import table_schema

BATCH_COLUMN = "_batch"
ATTEMPT_COLUMN = "_attempt"
#: Spark does not look into folders whose names begin like this when it reads the log.
SNAPSHOTS = "_snapshots"


def utc_event_time(col: str | Column) -> Column:
    """A wall-clock timestamp read as UTC, at second precision, for watermarking."""
    c = F.col(col) if isinstance(col, str) else col
    return F.make_timestamp_ltz(F.year(c), F.month(c), F.dayofmonth(c), F.hour(c), F.minute(c),
                                F.second(c), F.lit("UTC"))


def read_table_stream(spark: SparkSession, source_dir: str, table: str,
                      max_files_per_trigger: int | None = None) -> DataFrame:
    """Arriving Parquet files of one delivered table, with its declared schema.

    Files are taken in arrival (modification time) order.
    """
    reader = spark.readStream.schema(table_schema(table))
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.parquet(source_dir)


def batch_writer(sink_dir: str, keys: Sequence[str], version: str = BATCH_COLUMN,
                 prepare: Callable[[DataFrame], DataFrame] | None = None, snapshot_every: int = 50):
    """A ``foreachBatch`` function writing each micro-batch to its own log folder.

    Before every ``snapshot_every``-th batch, the table as it stands is written out, so
    that readers never have more than that many batches to merge.
    """

    def write(batch: DataFrame, batch_id: int) -> None:
        if batch_id and batch_id % snapshot_every == 0:
            write_snapshot(batch.sparkSession, sink_dir, keys, version, batch_id - 1)
        out = prepare(batch) if prepare else batch
        attempt = uuid.uuid4().hex
        out.write.mode("errorifexists").parquet(
            f"{sink_dir}/{BATCH_COLUMN}={batch_id}/{ATTEMPT_COLUMN}={attempt}")

    return write


def _finished(spark: SparkSession, folder: str) -> list[str]:
    """The completely written tables in a folder."""
    return [f"{folder}/{name}" for name in sorted(folder_names(spark, folder))
            if path_exists(spark, f"{folder}/{name}/{FINISHED}")]


def last_snapshot(spark: SparkSession, sink_dir: str) -> tuple[int, str | None]:
    """The last batch that a finished snapshot covers, and where that snapshot is."""
    base = f"{sink_dir}/{SNAPSHOTS}"
    for batch in sorted(map(int, folder_names(spark, base)), reverse=True):
        for path in _finished(spark, f"{base}/{batch}"):
            return batch, path
    return -1, None


def _current_rows(spark: SparkSession, sink_dir: str, keys: Sequence[str], version: str) -> DataFrame:
    """The row with the greatest ``version`` of each key, with the batch it came in."""
    covered, snapshot = last_snapshot(spark, sink_dir)
    prefix = f"{BATCH_COLUMN}="
    later = [name for name in folder_names(spark, sink_dir)
             if name.startswith(prefix) and int(name.removeprefix(prefix)) > covered]
    log = [path for name in later for path in _finished(spark, f"{sink_dir}/{name}")]
    parts = [spark.read.parquet(snapshot)] if snapshot else []
    if log or not parts:
        parts.append(spark.read.option("basePath", sink_dir).parquet(*(log or [sink_dir])).drop(ATTEMPT_COLUMN))
    return latest_per_key(reduce(DataFrame.unionByName, parts), keys, version,
                          tie_breakers=[F.col(BATCH_COLUMN).desc()])


def write_snapshot(spark: SparkSession, sink_dir: str, keys: Sequence[str], version: str, batch_id: int) -> None:
    """Write the table as it stands after ``batch_id``, the last batch in the log."""
    if last_snapshot(spark, sink_dir)[0] < batch_id:
        _current_rows(spark, sink_dir, keys, version).write.parquet(
            f"{sink_dir}/{SNAPSHOTS}/{batch_id}/{uuid.uuid4().hex}")


def read_keyed_table(spark: SparkSession, sink_dir: str, keys: Sequence[str],
                     version: str = BATCH_COLUMN) -> DataFrame:
    """The current keyed table: for each key, the row with the greatest ``version``.

    Reads the last snapshot and the batches after it.
    """
    return _current_rows(spark, sink_dir, keys, version).drop(BATCH_COLUMN)


def run_to_completion(query) -> None:
    """Block until an available-now query has processed its input, then check it."""
    query.awaitTermination()
    exc = query.exception()
    if exc is not None:
        raise exc

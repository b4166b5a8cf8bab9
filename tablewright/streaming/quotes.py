"""Streaming upsert of quote deliveries into a table keyed by (symbol, trade_date).

Each micro-batch keeps, per key, its latest delivery and writes it to the change
log; the table is the latest delivery per key over the log, so a row replaces
the stored one only when its ``ingested_at`` is later, and a replayed or
repeated delivery changes nothing.  No validation is applied here.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tablewright.plans.prices import current_bars
from tablewright.streaming.common import batch_writer, read_keyed_table, read_table_stream

QUOTE_KEYS = ["symbol", "trade_date"]
QUOTE_COLUMNS = ["symbol", "trade_date", "open", "high", "low", "close", "volume", "adj_close",
                 "ingested_at"]


def start_quote_upsert(spark: SparkSession, source_dir: str, sink_dir: str,
                       checkpoint_dir: str, max_files_per_trigger: int | None = None,
                       available_now: bool = True):
    """Start merging arriving deliveries into the keyed table at ``sink_dir``."""
    stream = read_table_stream(spark, source_dir, "price_bars", max_files_per_trigger)
    writer = (stream.writeStream
              .option("checkpointLocation", checkpoint_dir)
              .foreachBatch(batch_writer(sink_dir, QUOTE_KEYS, "ingested_at", current_bars)))
    writer = writer.trigger(availableNow=True) if available_now else writer
    return writer.start()


def read_quote_table(spark: SparkSession, sink_dir: str) -> DataFrame:
    """The keyed table: the latest delivery of each (symbol, trade_date)."""
    return read_keyed_table(spark, sink_dir, QUOTE_KEYS, version="ingested_at").select(
        *QUOTE_COLUMNS)

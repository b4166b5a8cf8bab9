"""Streaming jobs over arriving visit rows.

``visit_click_counts`` keeps hourly event-time windows of visits and clicks per
country.  Redelivered visits are dropped within the watermark, rows may arrive
up to the allowed lateness after their visit time, and every trigger emits the
updated windows, which the sink merges by (country, window_start).

``visit_dedupe_stream`` writes each visit once, at its first arrival, to a file
sink whose commit log makes the output exactly-once across restarts.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tablewright.functions.columns import norm_lower
from tablewright.plans.visits import VISIT_COLUMNS
from tablewright.streaming.common import (
    batch_writer, read_keyed_table, read_table_stream, utc_event_time)

WINDOW_KEYS = ["country", "window_start"]
#: The hour of a visit, without going through the session's time zone.
HOUR_START = "visit_ts - make_dt_interval(0, 0, minute(visit_ts), extract(SECOND FROM visit_ts))"


def visit_click_counts(stream: DataFrame, lateness: str = "4 days") -> DataFrame:
    """Distinct visits and clicks per country and hour window of ``visit_ts``."""
    events = stream.withColumn("_event", utc_event_time("visit_ts")).withWatermark(
        "_event", lateness)
    unique = events.dropDuplicatesWithinWatermark(["visit_id"])
    counts = unique.groupBy(norm_lower("country").alias("country"),
                            F.window("_event", "1 hour").alias("_window")).agg(
        F.min(F.expr(HOUR_START)).alias("window_start"),
        F.count(F.lit(1)).alias("visits"),
        F.count_if(F.col("clicked_on_ad") == 1).alias("clicks"))
    return counts.select("country", "window_start", "visits", "clicks")


def start_visit_click_counts(spark: SparkSession, source_dir: str, sink_dir: str,
                             checkpoint_dir: str, lateness: str = "4 days",
                             max_files_per_trigger: int | None = None,
                             available_now: bool = True):
    """Start the window-count stream; updated windows are merged into ``sink_dir``."""
    stream = read_table_stream(spark, source_dir, "ad_visits", max_files_per_trigger)
    writer = (visit_click_counts(stream, lateness).writeStream
              .outputMode("update")
              .option("checkpointLocation", checkpoint_dir)
              .foreachBatch(batch_writer(sink_dir, WINDOW_KEYS)))
    writer = writer.trigger(availableNow=True) if available_now else writer
    return writer.start()


def read_window_counts(spark: SparkSession, sink_dir: str) -> DataFrame:
    """Current window counts: the latest update of each (country, window_start)."""
    return read_keyed_table(spark, sink_dir, WINDOW_KEYS).select(
        "country", "window_start", "visits", "clicks")


def visit_dedupe_stream(stream: DataFrame, redelivery_window: str | None = None) -> DataFrame:
    """Each visit once, at its first arrival; seen ids are kept in checkpointed state.

    By default every id ever seen is kept, so no copy can pass however late it
    comes.  With ``redelivery_window`` (for example ``"4 days"``) an id is kept only
    for that long after its arrival time (``logged_at``), which bounds the state for
    very long-running streams; copies arriving later than that would pass.
    """
    if redelivery_window is None:
        return stream.dropDuplicates(["visit_id"]).select(*VISIT_COLUMNS)
    timed = stream.withColumn("_arrival", utc_event_time("logged_at")).withWatermark(
        "_arrival", redelivery_window)
    return timed.dropDuplicatesWithinWatermark(["visit_id"]).select(*VISIT_COLUMNS)


def start_visit_dedupe(spark: SparkSession, source_dir: str, sink_dir: str,
                       checkpoint_dir: str, max_files_per_trigger: int | None = None,
                       available_now: bool = True, redelivery_window: str | None = None):
    """Start the dedupe stream, appending new visits to a Parquet file sink."""
    stream = read_table_stream(spark, source_dir, "ad_visits", max_files_per_trigger)
    writer = (visit_dedupe_stream(stream, redelivery_window).writeStream
              .outputMode("append")
              .format("parquet")
              .option("checkpointLocation", checkpoint_dir)
              .option("path", sink_dir))
    writer = writer.trigger(availableNow=True) if available_now else writer
    return writer.start()


def read_deduped_visits(spark: SparkSession, sink_dir: str) -> DataFrame:
    """Committed output of the dedupe stream."""
    return spark.read.parquet(sink_dir).select(*VISIT_COLUMNS)

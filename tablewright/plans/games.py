"""Players' game series: running records, record-break counts, checkpoints.

Rows equal in (player_id, game_no) are copies.  A few players have very long
series, so order-dependent work is bucketed by game number (see
``operators.window``) instead of running one window per player.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tablewright.functions.columns import array_range
from tablewright.operators.window import record_breaks as count_records
from tablewright.operators.window import running_extremes as extremes
from tablewright.sinks import JobOutput
from tablewright.sources.tables import read_input, read_table

GAMES_PER_BUCKET = 4096


def scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The delivered game-score table of a tables folder."""
    return read_table(spark, tables_dir, "game_scores")


def game_bucket(width: int = GAMES_PER_BUCKET) -> Column:
    """Consecutive blocks of ``width`` games; non-decreasing in game number."""
    return F.floor((F.col("game_no") - 1) / F.lit(width)).cast("int")


def running_extremes_from(raw: DataFrame, width: int = GAMES_PER_BUCKET) -> DataFrame:
    """Best and worst earlier score of each game, and whether it broke a record."""
    ext = extremes(raw, ["player_id"], "game_no", "score", bucket=game_bucket(width))
    return ext.select("player_id", "game_no", "score", "prev_max", "prev_min", "is_high",
                      "is_low")


def running_extremes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per game: the best and worst earlier score and whether it broke a record."""
    return running_extremes_from(scores(spark, tables_dir))


def record_breaks_from(raw: DataFrame, width: int = GAMES_PER_BUCKET) -> DataFrame:
    """New season highs and lows per player (first score and ties never count)."""
    ext = extremes(raw, ["player_id"], "game_no", "score", bucket=game_bucket(width))
    return count_records(ext, ["player_id"])


def record_breaks(spark: SparkSession, tables_dir: str) -> DataFrame:
    """New season highs and lows per player."""
    return record_breaks_from(scores(spark, tables_dir))


def record_breaks_job(spark: SparkSession, input_path: str, output_dir: str,
                      fmt: str | None = None) -> DataFrame:
    """Read game scores and write per-player record-break counts
    (``<output_dir>/record_breaks``)."""
    raw = read_input(spark, input_path, "game_scores", fmt)
    out = JobOutput(spark, output_dir, "record_breaks", input_path, fmt=fmt)
    table = out.table(record_breaks_from(raw), "record_breaks")
    out.commit()
    return table


def game_checkpoints(spark: SparkSession, tables_dir: str, start: int = 1,
                     step: int = 5) -> DataFrame:
    """Every ``step``-th game number of each player's season, end-exclusive."""
    last = scores(spark, tables_dir).groupBy("player_id").agg(F.max("game_no").alias("last_game"))
    return last.select("player_id", "last_game",
                       array_range(F.lit(start), F.col("last_game") + 1, F.lit(step))
                       .alias("checkpoints"))


# ------------------------------------------------------------------ reference SQL

GAMES_CTE = """
WITH g AS (SELECT DISTINCT player_id, game_no, score FROM game_scores WHERE score IS NOT NULL),
e AS (
  SELECT player_id, game_no, score,
         max(score) OVER (PARTITION BY player_id ORDER BY game_no
                          ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS prev_max,
         min(score) OVER (PARTITION BY player_id ORDER BY game_no
                          ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS prev_min
  FROM g
)"""

RUNNING_EXTREMES_SQL = GAMES_CTE + """
SELECT player_id, game_no, score, prev_max, prev_min,
       coalesce(score > prev_max, false) AS is_high, coalesce(score < prev_min, false) AS is_low
FROM e
"""

RECORD_BREAKS_SQL = GAMES_CTE + """
SELECT player_id, count(*) FILTER (WHERE score > prev_max) AS highs,
       count(*) FILTER (WHERE score < prev_min) AS lows
FROM e GROUP BY player_id
"""

GAME_CHECKPOINTS_SQL = """
SELECT player_id, max(game_no) AS last_game,
       CASE WHEN max(game_no) + 1 > 1 THEN range(1, max(game_no) + 1, 5)
            ELSE [] END::INTEGER[] AS checkpoints
FROM game_scores GROUP BY player_id
"""

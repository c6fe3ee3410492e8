"""Observers' working sessions, kept up to date as measurement sheets arrive.

A session has no closing time: a late row can start one, extend one or join two. So the
table of sessions itself is the state, and every batch merges into it. The rows of a batch are
first summed up per observer and quarter of an hour, which lie in one session anyway. An
observer's sessions and quarters are limited by the time they span, not by the rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from fieldsheet.streaming.publish import keep_table

GAP_S = 30 * 60


def partial_sessions(sheets: DataFrame, gap_s: int = GAP_S) -> DataFrame:
    """Rows of each observer that lie within half a gap: ``observer, session_start, session_end, n``.

    Rows without an observer or a time of observation are left out.
    """
    known = sheets.where("observer IS NOT NULL AND observed_at IS NOT NULL")
    part = F.floor(F.unix_micros("observed_at") / (gap_s * 500_000))
    return known.groupBy("observer", part.alias("_part")).agg(
        F.min("observed_at").alias("session_start"), F.max("observed_at").alias("session_end"), F.count(F.lit(1)).alias("n")
    ).drop("_part")


def merge_sessions(parts: DataFrame, gap_s: int = GAP_S) -> DataFrame:
    """Join an observer's sessions that lie less than ``gap_s`` seconds apart."""
    earlier = Window.partitionBy("observer").orderBy("session_start", "session_end").rowsBetween(Window.unboundedPreceding, -1)
    reached = F.max("session_end").over(earlier)
    pause = F.unix_micros("session_start") - F.unix_micros(reached)
    starts = parts.withColumn("_new", F.when(pause < gap_s * 1_000_000, 0).otherwise(1))
    # a range takes parts with equal times together, in whichever order they stand
    upto = Window.partitionBy("observer").orderBy("session_start", "session_end").rangeBetween(Window.unboundedPreceding, 0)
    numbered = starts.withColumn("_session", F.sum("_new").over(upto))
    return numbered.groupBy("observer", "_session").agg(
        F.min("session_start").alias("session_start"), F.max("session_end").alias("session_end"), F.sum("n").alias("n")
    ).drop("_session")


def stream_observer_sessions(
    spark: SparkSession, source: str, schema: T.StructType, output: str, checkpoint: str, files_per_batch: int = 100
) -> StreamingQuery:
    """Merge each batch of arriving sheets into the sessions, then stop when none is left.

    No row is dropped for lateness, and a batch that runs again after a failure counts once.
    """

    def merge(batch: DataFrame, sessions: DataFrame | None) -> DataFrame:
        parts = partial_sessions(batch)
        return merge_sessions(sessions.unionByName(parts) if sessions else parts)

    sheets = spark.readStream.schema(schema).option("maxFilesPerTrigger", files_per_batch).parquet(source)
    return keep_table(sheets, merge, output, checkpoint)


# The same result in DuckDB SQL; tests compare.
OBSERVER_SESSIONS_SQL = (
    "WITH r AS (SELECT observer, observed_at, CASE WHEN epoch_us(observed_at) - epoch_us(lag(observed_at) OVER w) < 1800000000 "
    "THEN 0 ELSE 1 END AS is_new FROM bird_measurements WHERE observer IS NOT NULL AND observed_at IS NOT NULL "
    "WINDOW w AS (PARTITION BY observer ORDER BY observed_at)), "
    "s AS (SELECT *, sum(is_new) OVER (PARTITION BY observer ORDER BY observed_at) AS session FROM r) "
    "SELECT observer, min(observed_at) AS session_start, max(observed_at) AS session_end, count(*) AS n FROM s GROUP BY observer, session"
)

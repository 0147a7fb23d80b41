"""Shared pieces of the ready-made jobs: table loading and the tracker settings."""

from pyspark.sql import DataFrame, SparkSession

from pulsewatch.sources.archive import read_beat_log, read_start_marks, read_status_log

# Tracker settings used by the jobs: silence timeout, watermark delay and grace period.
TIMEOUT_SECONDS = 90
WATERMARK_DELAY_SECONDS = 30
GRACE_MILLIS = 1000


def beat_log(spark: SparkSession, base_dir: str) -> DataFrame:
    return read_beat_log(spark, f"{base_dir.rstrip('/')}/beat_log.parquet")


def status_log(spark: SparkSession, base_dir: str) -> DataFrame:
    return read_status_log(spark, f"{base_dir.rstrip('/')}/status_log.parquet")


def start_marks(spark: SparkSession, base_dir: str) -> DataFrame:
    return read_start_marks(spark, f"{base_dir.rstrip('/')}/start_marks.parquet")


# DuckDB building blocks of the SQL that states each job's expected result, over views named
# beat_log and status_log.  ``BEATS_SQL`` parses each heartbeat body the same way
# the jobs do: UTF-8 text holding one JSON object, fields taken as text.
BEATS_SQL = """
beats_txt AS (
  SELECT hub, partition_id, sequence_number, enqueued_time, landed_at, body,
         TRY(decode(body)) AS txt
  FROM beat_log
),
beats AS (
  SELECT *,
         CASE WHEN TRY(json_type(txt::JSON)) = 'OBJECT'
              THEN TRY(json_extract_string(txt, '$.machine_name')) END AS machine_name,
         CASE WHEN TRY(json_type(txt::JSON)) = 'OBJECT'
              THEN TRY(json_extract_string(txt, '$.machine_time')) END AS machine_time
  FROM beats_txt
),
valid AS (SELECT * FROM beats WHERE machine_name IS NOT NULL)
"""

# Event-clock runs of valid beats with a 90 s timeout (needs BEATS_SQL before it).
RUNS_SQL = """
distinct_beats AS (SELECT DISTINCT machine_name, enqueued_time AS t FROM valid),
as_of AS (SELECT max(t) AS as_of FROM distinct_beats),
gaps AS (
  SELECT machine_name, t, lag(t) OVER (PARTITION BY machine_name ORDER BY t) AS prev
  FROM distinct_beats
),
starts AS (
  SELECT *, CASE WHEN prev IS NULL OR t - prev > INTERVAL 90 SECOND THEN 1 ELSE 0 END AS st FROM gaps
),
numbered AS (
  SELECT *, sum(st) OVER (PARTITION BY machine_name ORDER BY t ROWS UNBOUNDED PRECEDING) AS rid FROM starts
),
runs AS (
  SELECT machine_name, min(t) AS run_start, min(t) FILTER (WHERE st = 0) AS healthy_at,
         max(t) AS last_beat, count(*) AS beats,
         CASE WHEN max(t) + INTERVAL 90 SECOND < (SELECT as_of FROM as_of)
              THEN max(t) + INTERVAL 90 SECOND END AS silent_at
  FROM numbered GROUP BY machine_name, rid
),
changes AS (
  SELECT machine_name, run_start AS change_time, 'Initializing' AS status, run_start FROM runs
  UNION ALL
  SELECT machine_name, healthy_at, 'Healthy', run_start FROM runs WHERE healthy_at IS NOT NULL
  UNION ALL
  SELECT machine_name, silent_at, 'Unhealthy', run_start FROM runs WHERE silent_at IS NOT NULL
)
"""

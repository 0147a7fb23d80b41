"""Jobs over the status feed (the tracker's published changes)."""

from pyspark.sql import DataFrame, SparkSession

from pulsewatch.operators import audit as A
from pulsewatch.operators import feed as FD
from pulsewatch.operators import runs as R
from pulsewatch.operators.heartbeats import valid_beats, with_heartbeat
from pulsewatch.plans.archive import iso_instant_sql
from pulsewatch.plans.common import BEATS_SQL, RUNS_SQL, TIMEOUT_SECONDS, beat_log, status_log

# DuckDB: status_log decoded as the jobs decode it (a view named ``decoded``).
DECODED_SQL = f"""
status_txt AS (SELECT *, TRY(decode(body)) AS txt FROM status_log),
status_obj AS (SELECT *, coalesce(TRY(json_type(txt::JSON)) = 'OBJECT', false) AS is_obj FROM status_txt),
status_raw AS (
  SELECT *,
         CASE WHEN is_obj THEN TRY(json_extract_string(txt, '$.machine_name')) END AS mn,
         CASE WHEN is_obj THEN TRY(json_extract_string(txt, '$.last_status_change_time')) END AS ts_raw,
         CASE WHEN is_obj THEN TRY(json_extract_string(txt, '$.status')) END AS st
  FROM status_obj
),
status_parsed AS (SELECT *, {iso_instant_sql("ts_raw", "+")} AS ts FROM status_raw),
decoded AS (
  SELECT hub, partition_id, sequence_number, enqueued_time, mn AS machine_name, ts AS last_status_change_time,
         st AS status
  FROM status_parsed WHERE is_obj AND (ts_raw IS NULL OR ts IS NOT NULL)
)
"""

SEVERITY_SQL = """CASE status WHEN 'Initializing' THEN 'yellow' WHEN 'Healthy' THEN 'green'
                              WHEN 'Unhealthy' THEN 'red' END"""

DEDUP_SQL = """
dedup AS (
  SELECT machine_name, last_status_change_time, status, count(*) AS copies,
         count(DISTINCT (hub, partition_id, sequence_number)) AS positions, min(enqueued_time) AS first_enqueued
  FROM decoded
  WHERE machine_name IS NOT NULL AND last_status_change_time IS NOT NULL AND status IS NOT NULL
  GROUP BY ALL
)
"""


def status_decode(spark: SparkSession, base_dir: str) -> DataFrame:
    """Status messages decoded into typed rows; undecodable bodies dropped."""
    return FD.decode_statuses(status_log(spark, base_dir))


STATUS_DECODE_SQL = f"WITH {DECODED_SQL} SELECT * FROM decoded"


def status_severity(spark: SparkSession, base_dir: str) -> DataFrame:
    """Each decoded change with the consumer's severity colour."""
    labelled = FD.with_severity(FD.decode_statuses(status_log(spark, base_dir)))
    return labelled.select("hub", "partition_id", "sequence_number", "machine_name", "status", "severity")


STATUS_SEVERITY_SQL = f"""WITH {DECODED_SQL}
SELECT hub, partition_id, sequence_number, machine_name, status, {SEVERITY_SQL} AS severity FROM decoded"""


def feed_high_water_marks(spark: SparkSession, base_dir: str) -> DataFrame:
    """Last position of each status log partition."""
    return FD.feed_high_water_marks(status_log(spark, base_dir))


FEED_HIGH_WATER_MARKS_SQL = """
SELECT hub, partition_id, max(sequence_number) AS last_sequence_number, max(enqueued_time) AS last_enqueued_time,
       count(*) AS messages
FROM status_log GROUP BY hub, partition_id"""


def status_lines(spark: SparkSession, base_dir: str) -> DataFrame:
    """The consumer's printed line for each decodable status message."""
    return FD.status_lines(status_log(spark, base_dir))


STATUS_LINES_SQL = f"""WITH {DECODED_SQL},
hw AS (SELECT hub, max(sequence_number) AS high_water FROM status_log WHERE partition_id = '0' GROUP BY hub)
SELECT hub, partition_id, sequence_number, machine_name, status, last_status_change_time, {SEVERITY_SQL} AS severity,
       high_water,
       '[' || coalesce(sequence_number::VARCHAR, '') || '/' || coalesce(high_water::VARCHAR, '') || '] Machine '
       || coalesce(machine_name, '') || ' is ' || coalesce(status, '') || ' at '
       || coalesce(strftime(last_status_change_time, '%Y-%m-%d %H:%M:%S'), '') AS line
FROM decoded LEFT JOIN hw USING (hub)"""


def status_feed_dedup(spark: SparkSession, base_dir: str) -> DataFrame:
    """Distinct published changes, without redeliveries and republished copies."""
    return FD.dedup_changes(FD.decode_statuses(status_log(spark, base_dir)))


STATUS_FEED_DEDUP_SQL = f"WITH {DECODED_SQL}, {DEDUP_SQL} SELECT * FROM dedup"


def alarm_audit(spark: SparkSession, base_dir: str) -> DataFrame:
    """Which outages the feed reported and how late, which it missed, and which alarms were unfounded."""
    beats = valid_beats(beat_log(spark, base_dir)).select("machine_name", "event_time")
    outages = R.outage_intervals(R.machine_runs(beats, TIMEOUT_SECONDS))
    return A.audit_alarms(A.alarms(status_feed_dedup(spark, base_dir)), outages)


ALARM_AUDIT_SQL = f"""WITH {DECODED_SQL}, {DEDUP_SQL}, {BEATS_SQL}, {RUNS_SQL},
outages AS (
  SELECT machine_name, silent_at AS down_from, lead(run_start) OVER (PARTITION BY machine_name ORDER BY run_start) AS back_at
  FROM runs QUALIFY silent_at IS NOT NULL
),
alarms AS (SELECT machine_name, last_status_change_time AS alarm_time FROM dedup WHERE status = 'Unhealthy'),
pairs AS (
  SELECT o.machine_name, down_from, back_at, alarm_time
  FROM outages o LEFT JOIN alarms a
  ON a.machine_name = o.machine_name AND alarm_time >= down_from AND (back_at IS NULL OR alarm_time < back_at)
)
SELECT machine_name, down_from, back_at, CASE WHEN count(alarm_time) > 0 THEN 'reported' ELSE 'missed' END AS verdict,
       count(alarm_time) AS alarms, min(alarm_time) AS first_alarm,
       (epoch_us(min(alarm_time)) - epoch_us(down_from)) / 1e6 AS delay_seconds
FROM pairs GROUP BY machine_name, down_from, back_at
UNION ALL
SELECT machine_name, NULL, NULL, 'unfounded', 1, alarm_time, NULL
FROM alarms ANTI JOIN pairs USING (machine_name, alarm_time)"""


def alarm_last_beat(spark: SparkSession, base_dir: str) -> DataFrame:
    """For each published alarm, when the machine last sent a heartbeat before it, and what it sent."""
    beats = with_heartbeat(beat_log(spark, base_dir)).where("machine_name is not null")
    return A.last_beats_before(A.alarms(status_feed_dedup(spark, base_dir)), beats)


ALARM_LAST_BEAT_SQL = f"""WITH {DECODED_SQL}, {DEDUP_SQL}, {BEATS_SQL}
SELECT d.machine_name, last_status_change_time AS alarm_time, v.enqueued_time AS last_beat,
       (epoch_us(last_status_change_time) - epoch_us(v.enqueued_time)) / 1e6 AS silent_seconds,
       v.hub, v.partition_id, v.sequence_number, v.txt AS body
FROM dedup d LEFT JOIN valid v ON v.machine_name = d.machine_name AND v.enqueued_time <= last_status_change_time
WHERE status = 'Unhealthy'
QUALIFY row_number() OVER (
  PARTITION BY d.machine_name, last_status_change_time
  ORDER BY v.enqueued_time DESC NULLS LAST, v.hub DESC, v.partition_id DESC, v.sequence_number DESC) = 1"""


def status_feed_sequence_check(spark: SparkSession, base_dir: str) -> DataFrame:
    """Published changes that break the allowed order of statuses."""
    return FD.sequence_violations(status_feed_dedup(spark, base_dir))


STATUS_FEED_SEQUENCE_CHECK_SQL = f"""WITH {DECODED_SQL}, {DEDUP_SQL},
o AS (
  SELECT machine_name, last_status_change_time AS change_time,
         lag(status) OVER (PARTITION BY machine_name ORDER BY last_status_change_time, first_enqueued, status) AS prev_status,
         status
  FROM dedup
)
SELECT * FROM o
WHERE NOT coalesce(
  (prev_status IS NULL AND status = 'Initializing')
  OR (prev_status = 'Initializing' AND status IN ('Healthy', 'Unhealthy'))
  OR (prev_status = 'Healthy' AND status = 'Unhealthy')
  OR (prev_status = 'Unhealthy' AND status = 'Initializing'), false)"""


def status_durations(spark: SparkSession, base_dir: str) -> DataFrame:
    """Time each machine spent in each published status."""
    return FD.status_durations(status_feed_dedup(spark, base_dir))


STATUS_DURATIONS_SQL = f"""WITH {DECODED_SQL}, {DEDUP_SQL},
o AS (
  SELECT machine_name, status, last_status_change_time AS t,
         lead(last_status_change_time) OVER (PARTITION BY machine_name ORDER BY last_status_change_time, first_enqueued, status) AS nxt
  FROM dedup
)
SELECT machine_name, status, count(*) AS changes,
       sum((epoch_us(coalesce(nxt, (SELECT max(last_status_change_time) FROM dedup))) - epoch_us(t)) / 1e6) AS seconds
FROM o GROUP BY machine_name, status"""


def feed_publish_lag(spark: SparkSession, base_dir: str) -> DataFrame:
    """Delay between a status change and its arrival on the status log, per partition."""
    return FD.publish_lag(FD.decode_statuses(status_log(spark, base_dir)))


FEED_PUBLISH_LAG_SQL = f"""WITH {DECODED_SQL},
l AS (SELECT hub, partition_id, (epoch_us(enqueued_time) - epoch_us(last_status_change_time)) / 1e6 AS lag
      FROM decoded WHERE last_status_change_time IS NOT NULL)
SELECT hub, partition_id, count(*) AS messages, min(lag) AS min_lag, avg(lag) AS mean_lag, max(lag) AS max_lag
FROM l GROUP BY hub, partition_id"""


def current_status_published(spark: SparkSession, base_dir: str) -> DataFrame:
    """Each machine's latest valid published change, as an upserted table holds it."""
    return FD.latest_published(FD.decode_statuses(status_log(spark, base_dir)))


LATEST_PUBLISHED_SQL = """
latest AS (
  SELECT machine_name, status, last_status_change_time, hub, partition_id, sequence_number
  FROM decoded
  WHERE machine_name IS NOT NULL AND last_status_change_time IS NOT NULL
    AND status IN ('Initializing', 'Healthy', 'Unhealthy')
  QUALIFY row_number() OVER (PARTITION BY machine_name ORDER BY last_status_change_time DESC, enqueued_time DESC,
                                                              hub DESC, partition_id DESC, sequence_number DESC) = 1
)
"""

CURRENT_STATUS_PUBLISHED_SQL = f"WITH {DECODED_SQL}, {LATEST_PUBLISHED_SQL} SELECT * FROM latest"


def status_reconcile(spark: SparkSession, base_dir: str) -> DataFrame:
    """Published current status against the status the heartbeats imply, machine by machine."""
    feed_current = current_status_published(spark, base_dir)
    beats = valid_beats(beat_log(spark, base_dir)).select("machine_name", "event_time")
    beat_current = R.current_status(R.machine_runs(beats, TIMEOUT_SECONDS))
    return FD.reconcile(feed_current, beat_current)


STATUS_RECONCILE_SQL = f"""WITH {BEATS_SQL}, {RUNS_SQL}, {DECODED_SQL}, {LATEST_PUBLISHED_SQL},
beat_side AS (SELECT machine_name, arg_max(status, change_time) AS status, max(change_time) AS since
              FROM changes GROUP BY machine_name)
SELECT coalesce(f.machine_name, b.machine_name) AS machine_name, f.status AS feed_status,
       f.last_status_change_time AS feed_since, b.status AS beat_status, b.since AS beat_since,
       coalesce(f.status = b.status, false) AS agree
FROM latest f FULL OUTER JOIN beat_side b ON f.machine_name = b.machine_name"""

"""Jobs over the raw heartbeat archive: parsing, quarantine, encoding and log health."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pulsewatch.functions.codec import heartbeat_body
from pulsewatch.operators import logs as L
from pulsewatch.operators.heartbeats import (
    envelope_projection as _envelope_projection,
)
from pulsewatch.operators.heartbeats import (
    machine_times,
    parse_heartbeats,
    quarantine,
)
from pulsewatch.operators.recovery import ingest_archive, recover_quarantine
from pulsewatch.plans.common import BEATS_SQL, beat_log, start_marks
from pulsewatch.session import fresh_folder

# DuckDB: the reason a body yields no machine name (needs BEATS_SQL before it).
REASON_SQL = """
CASE WHEN body IS NULL THEN 'null_body'
     WHEN txt IS NULL THEN 'not_utf8'
     WHEN TRY(json_type(txt::JSON)) IS NULL THEN 'not_json'
     WHEN TRY(json_type(txt::JSON)) <> 'OBJECT' THEN 'not_object'
     ELSE 'no_machine_name' END
"""



def iso_instant_sql(col: str, fraction: str = "{1,9}") -> str:
    """DuckDB: zoned ISO text in ``col`` as a UTC timestamp, fraction cut to microseconds."""
    return rf"""
CASE WHEN regexp_matches({col}, '^[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}}T[0-9]{{2}}:[0-9]{{2}}:[0-9]{{2}}(\.[0-9]{fraction})?(Z|[+-][0-9]{{2}}:[0-9]{{2}})$')
  THEN TRY(make_timestamp(
      epoch_us(make_timestamp(substr({col}, 1, 4)::BIGINT, substr({col}, 6, 2)::BIGINT, substr({col}, 9, 2)::BIGINT,
                              substr({col}, 12, 2)::BIGINT, substr({col}, 15, 2)::BIGINT, substr({col}, 18, 2)::DOUBLE))
      + coalesce(rpad(substr(regexp_extract({col}, '\.([0-9]+)', 1), 1, 6), 6, '0')::BIGINT, 0)
      - CASE WHEN {col} LIKE '%Z' THEN 0
             ELSE (CASE WHEN substr({col}, -6, 1) = '-' THEN -1 ELSE 1 END)
                  * (substr({col}, -5, 2)::BIGINT * 3600 + substr({col}, -2, 2)::BIGINT * 60) * 1000000 END))
END"""


# DuckDB: a sender clock reading (column mt) as a UTC timestamp: zoned ISO text or epoch milliseconds.
SENDER_TIME_SQL = f"""
coalesce({iso_instant_sql("mt")},
         CASE WHEN regexp_matches(mt, '^[0-9]+$') THEN TRY(make_timestamp(TRY_CAST(mt AS BIGINT) * 1000)) END)
"""


def envelope_projection(spark: SparkSession, base_dir: str) -> DataFrame:
    """The envelope columns the tracker needs, with the body as text."""
    return _envelope_projection(beat_log(spark, base_dir))


# Rows whose body is valid UTF-8 (or NULL); other bodies have no fixed text.
ENVELOPE_PROJECTION_UTF8_SQL = """
SELECT sequence_number, enqueued_time, TRY(decode(body)) AS body
FROM beat_log WHERE body IS NULL OR TRY(decode(body)) IS NOT NULL
"""


def heartbeat_parse(spark: SparkSession, base_dir: str) -> DataFrame:
    """Each heartbeat's machine name and event time; unreadable bodies give NULLs."""
    return parse_heartbeats(beat_log(spark, base_dir))


HEARTBEAT_PARSE_SQL = f"""WITH {BEATS_SQL}
SELECT hub, partition_id, sequence_number, enqueued_time AS event_time, machine_name, machine_time FROM beats"""


def bad_beat_quarantine(spark: SparkSession, base_dir: str) -> DataFrame:
    """Messages from which no machine name can be read, with the reason."""
    return quarantine(beat_log(spark, base_dir))


BAD_BEAT_QUARANTINE_SQL = f"""WITH {BEATS_SQL}
SELECT hub, partition_id, sequence_number, enqueued_time, landed_at, {REASON_SQL} AS reason, body
FROM beats WHERE machine_name IS NULL"""


def bad_payload_summary(spark: SparkSession, base_dir: str) -> DataFrame:
    """Unreadable messages per log partition, hour and reason."""
    return L.bad_payload_summary(beat_log(spark, base_dir))


BAD_PAYLOAD_SUMMARY_SQL = f"""WITH {BEATS_SQL}
SELECT hub, partition_id, time_bucket(INTERVAL 1 HOUR, enqueued_time) AS hour, {REASON_SQL} AS reason, count(*) AS rows
FROM beats WHERE machine_name IS NULL GROUP BY ALL"""


def heartbeat_encode(spark: SparkSession, base_dir: str) -> DataFrame:
    """The sender's heartbeat body for each readable beat, as UTF-8 JSON bytes."""
    beats = parse_heartbeats(beat_log(spark, base_dir)).where(F.col("machine_name").isNotNull())
    return beats.select("hub", "partition_id", "sequence_number", heartbeat_body("machine_name", "event_time").alias("body"))


HEARTBEAT_ENCODE_SQL = f"""WITH {BEATS_SQL}
SELECT hub, partition_id, sequence_number,
       encode('{{"machine_name":' || to_json(machine_name)::VARCHAR || ',"machine_time":"'
              || strftime(enqueued_time, '%Y-%m-%dT%H:%M:%S.%f') || 'Z"}}') AS body
FROM valid"""


def machine_time_parse(spark: SparkSession, base_dir: str) -> DataFrame:
    """The sender's own clock of each readable beat, as a UTC timestamp when it states its zone."""
    return machine_times(beat_log(spark, base_dir))


MACHINE_TIME_PARSE_SQL = f"""WITH {BEATS_SQL}
SELECT hub, partition_id, sequence_number, machine_name, machine_time,
       {SENDER_TIME_SQL.replace('mt', 'machine_time')} AS machine_time_utc
FROM valid"""


def beat_log_high_water_marks(spark: SparkSession, base_dir: str) -> DataFrame:
    """First and last position of each heartbeat log partition."""
    return L.high_water_marks(beat_log(spark, base_dir))


BEAT_LOG_HIGH_WATER_MARKS_SQL = """
SELECT hub, partition_id, min(sequence_number) AS first_sequence_number, max(sequence_number) AS last_sequence_number,
       count(DISTINCT sequence_number) AS positions, count(*) AS rows, max(enqueued_time) AS last_enqueued_time
FROM beat_log GROUP BY hub, partition_id"""


def duplicate_deliveries(spark: SparkSession, base_dir: str) -> DataFrame:
    """Messages the archive holds more than once at one position."""
    return L.duplicate_deliveries(beat_log(spark, base_dir))


DUPLICATE_DELIVERIES_SQL = """
SELECT hub, partition_id, sequence_number, count(*) AS copies, max(landed_at) AS landed_at
FROM beat_log GROUP BY ALL HAVING count(*) >= 2"""


def resent_beats(spark: SparkSession, base_dir: str) -> DataFrame:
    """Heartbeats sent again as new messages: identical bodies at different positions."""
    return L.resent_beats(beat_log(spark, base_dir))


RESENT_BEATS_SQL = f"""WITH {BEATS_SQL}
SELECT txt AS body, any_value(machine_name) AS machine_name,
       count(DISTINCT (hub, partition_id, sequence_number)) AS positions,
       min(enqueued_time) AS first_enqueued, max(enqueued_time) AS last_enqueued,
       (epoch_us(max(enqueued_time)) - epoch_us(min(enqueued_time))) / 1e6 AS resend_seconds
FROM valid GROUP BY body, txt HAVING count(DISTINCT (hub, partition_id, sequence_number)) >= 2"""


def sequence_gaps(spark: SparkSession, base_dir: str) -> DataFrame:
    """Holes in each heartbeat log partition's sequence numbers."""
    return L.sequence_gaps(beat_log(spark, base_dir))


SEQUENCE_GAPS_SQL = """
WITH d AS (SELECT DISTINCT hub, partition_id, sequence_number FROM beat_log),
n AS (SELECT *, lag(sequence_number) OVER (PARTITION BY hub, partition_id ORDER BY sequence_number) AS prev FROM d)
SELECT hub, partition_id, prev AS after_sequence, sequence_number AS before_sequence,
       sequence_number - prev - 1 AS missing
FROM n WHERE sequence_number - prev > 1"""


def capture_lag(spark: SparkSession, base_dir: str) -> DataFrame:
    """How long after its messages each archive file landed, flagging late files."""
    return L.capture_lag(beat_log(spark, base_dir))


CAPTURE_LAG_SQL = """
SELECT hub, partition_id, landed_at, count(*) AS rows, min(enqueued_time) AS first_enqueued,
       max(enqueued_time) AS last_enqueued,
       (epoch_us(landed_at) - epoch_us(max(enqueued_time))) / 1e6 AS lag_seconds,
       (epoch_us(landed_at) - epoch_us(max(enqueued_time))) / 1e6 > 600 AS late
FROM beat_log GROUP BY hub, partition_id, landed_at"""


def schema_drift_fields(spark: SparkSession, base_dir: str) -> DataFrame:
    """Sets of top-level fields carried by heartbeat bodies."""
    return L.schema_drift_fields(beat_log(spark, base_dir))


SCHEMA_DRIFT_FIELDS_SQL = f"""WITH {BEATS_SQL}
SELECT list_sort(list_distinct(json_keys(txt::JSON))) AS fields, count(*) AS rows,
       count(machine_name) AS with_machine_name
FROM beats WHERE TRY(json_type(txt::JSON)) = 'OBJECT' GROUP BY 1"""


def late_beat_drops(spark: SparkSession, base_dir: str) -> DataFrame:
    """Heartbeats a 30 s watermark drops when the archive is replayed by landing hour."""
    return L.late_drops(beat_log(spark, base_dir), delay_seconds=30, batch_seconds=3600)


LATE_BEAT_DROPS_SQL = """
WITH b AS (SELECT *, time_bucket(INTERVAL 1 HOUR, landed_at) AS batch_hour FROM beat_log),
hours AS (SELECT batch_hour, max(enqueued_time) AS latest FROM b GROUP BY 1),
t AS (
  SELECT batch_hour,
         max(latest) OVER (ORDER BY batch_hour ROWS BETWEEN UNBOUNDED PRECEDING AND 2 PRECEDING) - INTERVAL 30 SECOND AS threshold
  FROM hours
)
SELECT hub, partition_id, sequence_number, enqueued_time, landed_at, batch_hour, threshold
FROM b JOIN t USING (batch_hour) WHERE enqueued_time <= threshold"""


def tail_rows(beat_log_df: DataFrame, marks: DataFrame) -> DataFrame:
    """Rows after the saved mark of their partition, and all rows of partitions without one."""
    m = marks.select("hub", "partition_id", F.col("sequence_number").alias("_mark"))
    joined = beat_log_df.join(m, ["hub", "partition_id"], "left")
    kept = joined.where(F.col("_mark").isNull() | (F.col("sequence_number") > F.col("_mark")))
    return kept.select("hub", "partition_id", "sequence_number", "enqueued_time", "body", "landed_at")


def beat_archive_ingest(spark: SparkSession, base_dir: str) -> DataFrame:
    """Load the archive into a typed heartbeat table plus a quarantine table; return the typed rows."""
    root = fresh_folder(spark, "beat_archive")
    ingest_archive(beat_log(spark, base_dir), f"{root}/beats", f"{root}/quarantine")
    return spark.read.parquet(f"{root}/beats").select(
        "hub", "partition_id", "sequence_number", "enqueued_time", "landed_at",
        "machine_name", "machine_time", "machine_time_utc", "event_date",
    )


BEAT_ARCHIVE_INGEST_SQL = f"""WITH {BEATS_SQL},
one AS (SELECT * FROM valid QUALIFY row_number() OVER (PARTITION BY hub, partition_id, sequence_number ORDER BY landed_at) = 1)
SELECT hub, partition_id, sequence_number, enqueued_time, landed_at, machine_name, machine_time,
       {SENDER_TIME_SQL.replace('mt', 'machine_time')} AS machine_time_utc,
       CAST(enqueued_time AS DATE) AS event_date
FROM one"""


def quarantine_recovery(spark: SparkSession, base_dir: str) -> DataFrame:
    """Ingest the archive, then move quarantined messages with a legible machine name to the heartbeat table."""
    root = fresh_folder(spark, "recovery")
    ingest_archive(beat_log(spark, base_dir), f"{root}/beats", f"{root}/quarantine")
    return recover_quarantine(spark, f"{root}/beats", f"{root}/quarantine")


QUARANTINE_RECOVERY_SQL = f"""WITH {BEATS_SQL},
set_aside AS (
  SELECT *, {REASON_SQL} AS reason, CASE WHEN hex(body) LIKE 'FFFE%' THEN unhex(substr(hex(body), 5)) ELSE body END AS rest
  FROM beats WHERE machine_name IS NULL
  QUALIFY row_number() OVER (PARTITION BY hub, partition_id, sequence_number) = 1
),
rest_txt AS (SELECT * EXCLUDE (txt, machine_name, machine_time), TRY(decode(rest)) AS txt FROM set_aside),
objects AS (
  SELECT *, CASE TRY(json_type(txt::JSON)) WHEN 'OBJECT' THEN txt
                 WHEN 'ARRAY' THEN CASE WHEN json_array_length(txt) = 1 AND json_type(txt, '$[0]') = 'OBJECT'
                                        THEN json_extract(txt, '$[0]')::VARCHAR END END AS obj
  FROM rest_txt
),
keyed AS (
  SELECT *, list_filter(json_keys(obj), lambda k: translate(k, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz') = 'machine_name') AS keys
  FROM objects WHERE obj IS NOT NULL
),
named AS (
  SELECT *, json_extract_string(obj, '$."' || keys[1] || '"') AS machine_name, json_extract_string(obj, '$.machine_time') AS machine_time
  FROM keyed WHERE len(keys) = 1
)
SELECT hub, partition_id, sequence_number, enqueued_time, landed_at, reason, machine_name, machine_time,
       {SENDER_TIME_SQL.replace('mt', 'machine_time')} AS machine_time_utc, CAST(enqueued_time AS DATE) AS event_date
FROM named WHERE machine_name IS NOT NULL"""


def tail_start_rows(spark: SparkSession, base_dir: str) -> DataFrame:
    """Heartbeat rows after the saved start marks (the backlog skipped)."""
    return tail_rows(beat_log(spark, base_dir), start_marks(spark, base_dir))


TAIL_START_ROWS_SQL = """
SELECT b.hub, b.partition_id, b.sequence_number, b.enqueued_time, b.body, b.landed_at
FROM beat_log b LEFT JOIN start_marks m USING (hub, partition_id)
WHERE m.sequence_number IS NULL OR b.sequence_number > m.sequence_number"""

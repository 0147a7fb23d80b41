"""Jobs about who sends what: latest beats, volumes, spread, gaps and clock skew."""

from pyspark.sql import DataFrame, SparkSession

from pulsewatch.operators import traffic as T
from pulsewatch.plans.archive import SENDER_TIME_SQL
from pulsewatch.plans.common import BEATS_SQL, beat_log


def latest_heartbeat(spark: SparkSession, base_dir: str) -> DataFrame:
    """Each machine's most recent heartbeat with its log position."""
    return T.latest_heartbeat(beat_log(spark, base_dir))


LATEST_HEARTBEAT_SQL = f"""WITH {BEATS_SQL}
SELECT machine_name, enqueued_time AS event_time, machine_time, hub, partition_id, sequence_number
FROM valid
QUALIFY row_number() OVER (PARTITION BY machine_name
                           ORDER BY enqueued_time DESC, hub DESC, partition_id DESC, sequence_number DESC) = 1"""


def machine_directory(spark: SparkSession, base_dir: str) -> DataFrame:
    """One row per machine ever heard from."""
    return T.machine_directory(beat_log(spark, base_dir))


MACHINE_DIRECTORY_SQL = f"""WITH {BEATS_SQL}
SELECT machine_name, min(enqueued_time) AS first_seen, max(enqueued_time) AS last_seen,
       count(DISTINCT (hub, partition_id, sequence_number)) AS beats,
       count(DISTINCT (hub, partition_id)) AS partitions, count(DISTINCT hub) AS hubs
FROM valid GROUP BY machine_name"""


def hot_machines_top_k(spark: SparkSession, base_dir: str) -> DataFrame:
    """The ten machines sending the most heartbeats, with their share."""
    return T.hot_machines(beat_log(spark, base_dir), k=10)


# Distinct valid positions per machine (needs BEATS_SQL before it).
BEAT_COUNTS_SQL = """
counts AS (
  SELECT machine_name, count(*) AS beats
  FROM (SELECT DISTINCT machine_name, hub, partition_id, sequence_number FROM valid) GROUP BY machine_name
)
"""

HOT_MACHINES_TOP_K_SQL = f"""WITH {BEATS_SQL}, {BEAT_COUNTS_SQL}
SELECT CAST(row_number() OVER (ORDER BY beats DESC, machine_name) AS INTEGER) AS rank, machine_name, beats,
       beats / (SELECT sum(beats) FROM counts) AS share
FROM counts ORDER BY beats DESC, machine_name LIMIT 10"""


def top_machines_approx(spark: SparkSession, base_dir: str) -> DataFrame:
    """Machines sending at least one percent of all heartbeats."""
    return T.heavy_hitters(beat_log(spark, base_dir), min_share=0.01)


TOP_MACHINES_APPROX_SQL = f"""WITH {BEATS_SQL}, {BEAT_COUNTS_SQL}
SELECT machine_name, beats / (SELECT sum(beats) FROM counts) AS share_estimate
FROM counts WHERE beats / (SELECT sum(beats) FROM counts) >= 0.01"""


def distinct_machines_approx(spark: SparkSession, base_dir: str) -> DataFrame:
    """Approximate distinct machines per hub and hour."""
    return T.distinct_machines_per_hub_hour(beat_log(spark, base_dir))


DISTINCT_MACHINES_APPROX_SQL = f"""WITH {BEATS_SQL}
SELECT hub, time_bucket(INTERVAL 1 HOUR, enqueued_time) AS hour, count(DISTINCT machine_name)::DOUBLE AS machines_estimate
FROM valid GROUP BY ALL"""


def live_machines_sliding(spark: SparkSession, base_dir: str) -> DataFrame:
    """Distinct machines heard from in each 5-minute window, sliding by one minute."""
    return T.live_machines_sliding(beat_log(spark, base_dir))


LIVE_MACHINES_SLIDING_SQL = f"""WITH {BEATS_SQL},
w AS (
  SELECT machine_name, hub, partition_id, sequence_number,
         unnest(generate_series(0, 4)) AS k, time_bucket(INTERVAL 1 MINUTE, enqueued_time) AS m
  FROM valid
)
SELECT m - k * INTERVAL 1 MINUTE AS window_start, m - k * INTERVAL 1 MINUTE + INTERVAL 5 MINUTE AS window_end,
       count(DISTINCT machine_name) AS machines, count(DISTINCT (hub, partition_id, sequence_number)) AS beats
FROM w GROUP BY 1, 2"""


def beats_per_hub_hour(spark: SparkSession, base_dir: str) -> DataFrame:
    """Hourly traffic of each hub."""
    return T.beats_per_hub_hour(beat_log(spark, base_dir))


BEATS_PER_HUB_HOUR_SQL = f"""WITH {BEATS_SQL}
SELECT hub, time_bucket(INTERVAL 1 HOUR, enqueued_time) AS hour,
       count(DISTINCT (partition_id, sequence_number)) FILTER (WHERE machine_name IS NOT NULL) AS beats,
       count(DISTINCT machine_name) AS machines,
       count(DISTINCT (partition_id, sequence_number)) FILTER (WHERE machine_name IS NULL) AS bad,
       count(*) AS rows
FROM beats GROUP BY ALL"""


def partition_balance(spark: SparkSession, base_dir: str) -> DataFrame:
    """How evenly traffic and machines spread over each hub's partitions."""
    return T.partition_balance(beat_log(spark, base_dir))


PARTITION_BALANCE_SQL = f"""WITH {BEATS_SQL},
p AS (
  SELECT hub, partition_id, count(DISTINCT sequence_number) AS positions, count(DISTINCT machine_name) AS machines
  FROM beats GROUP BY ALL
),
m AS (
  SELECT hub, partition_id, max(n) AS top FROM (
    SELECT hub, partition_id, machine_name, count(DISTINCT sequence_number) AS n FROM valid GROUP BY ALL
  ) GROUP BY ALL
),
h AS (SELECT hub, sum(positions) AS hub_positions FROM p GROUP BY hub)
SELECT p.hub, p.partition_id, positions, positions / hub_positions AS share, machines, top / positions AS top_machine_share
FROM p LEFT JOIN m USING (hub, partition_id) JOIN h USING (hub)"""


def name_variants(spark: SparkSession, base_dir: str) -> DataFrame:
    """Machines reporting under several spellings of one name."""
    return T.name_variants(beat_log(spark, base_dir))


NAME_VARIANTS_SQL = f"""WITH {BEATS_SQL}
SELECT lower(regexp_replace(machine_name, '^\\s+|\\s+$', '', 'g')) AS normal_name,
       list_sort(list_distinct(list(machine_name))) AS spellings,
       count(DISTINCT (hub, partition_id, sequence_number)) AS beats
FROM valid GROUP BY 1 HAVING count(DISTINCT machine_name) >= 2"""


# Gaps between each machine's consecutive distinct beat times (needs BEATS_SQL before it).
GAPS_SQL = """
d AS (SELECT DISTINCT machine_name, enqueued_time AS t FROM valid),
g AS (
  SELECT machine_name, epoch_us(t) - epoch_us(lag(t) OVER (PARTITION BY machine_name ORDER BY t)) AS gap_us FROM d
),
gaps AS (SELECT machine_name, gap_us, gap_us / 1e6 AS gap FROM g WHERE gap_us IS NOT NULL)
"""


def beat_gap_stats(spark: SparkSession, base_dir: str) -> DataFrame:
    """Exact statistics of the time between consecutive heartbeats of each machine."""
    return T.gap_stats(beat_log(spark, base_dir))


BEAT_GAP_STATS_SQL = f"""WITH {BEATS_SQL}, {GAPS_SQL}
SELECT machine_name, count(*) AS gaps, min(gap) AS min_gap, max(gap) AS max_gap, avg(gap) AS mean_gap,
       quantile_disc(gap, 0.5) AS median_gap
FROM gaps GROUP BY machine_name"""


def beat_interval_estimate(spark: SparkSession, base_dir: str) -> DataFrame:
    """Each machine's configured heartbeat interval, estimated from its gaps."""
    return T.interval_estimate(beat_log(spark, base_dir))


BEAT_INTERVAL_ESTIMATE_SQL = f"""WITH {BEATS_SQL}, {GAPS_SQL},
r AS (SELECT machine_name, (gap_us + 500000) // 1000000 AS rounded, count(*) AS c FROM gaps GROUP BY ALL)
SELECT machine_name, arg_max(rounded, (c, -rounded)) AS interval_seconds,
       max(c) / sum(c) AS support, sum(c)::BIGINT AS gaps
FROM r GROUP BY machine_name"""


def beat_gap_quantiles_approx(spark: SparkSession, base_dir: str) -> DataFrame:
    """Approximate 50th, 90th and 99th percentiles of each machine's heartbeat gaps."""
    return T.gap_quantiles_approx(beat_log(spark, base_dir))


def clock_skew_per_machine(spark: SparkSession, base_dir: str) -> DataFrame:
    """How far each machine's clock is from the log's arrival time."""
    return T.clock_skew_stats(beat_log(spark, base_dir))


SKEWS_SQL = f"""
one AS (SELECT DISTINCT hub, partition_id, sequence_number, machine_name, machine_time AS mt, enqueued_time FROM valid),
parsed AS (SELECT machine_name, enqueued_time, {SENDER_TIME_SQL} AS mtu FROM one),
skews AS (SELECT machine_name, (epoch_us(mtu) - epoch_us(enqueued_time)) / 1e6 AS skew FROM parsed WHERE mtu IS NOT NULL)
"""

CLOCK_SKEW_PER_MACHINE_SQL = f"""WITH {BEATS_SQL}, {SKEWS_SQL}
SELECT machine_name, count(*) AS samples, min(skew) AS min_skew, max(skew) AS max_skew, avg(skew) AS mean_skew,
       quantile_disc(skew, 0.5) AS median_skew, abs(quantile_disc(skew, 0.5)) > 60 AS drifting
FROM skews GROUP BY machine_name"""


def clock_skew_quantiles_approx(spark: SparkSession, base_dir: str) -> DataFrame:
    """Approximate spread of each machine's clock skew."""
    return T.clock_skew_quantiles_approx(beat_log(spark, base_dir))


def shared_machine_names(spark: SparkSession, base_dir: str) -> DataFrame:
    """Machine names that several senders use at once, whose outages the tracker cannot see."""
    return T.shared_names(beat_log(spark, base_dir))


SHARED_MACHINE_NAMES_SQL = f"""WITH {BEATS_SQL},
times AS (SELECT DISTINCT machine_name, {SENDER_TIME_SQL.replace('mt', 'machine_time')} AS t FROM valid),
counted AS (
  SELECT machine_name, t, count(*) OVER (PARTITION BY machine_name ORDER BY t
         RANGE BETWEEN CURRENT ROW AND INTERVAL 499999 MICROSECOND FOLLOWING) AS senders
  FROM times WHERE t IS NOT NULL
)
SELECT machine_name, count(*) AS beats, max(senders) AS senders_at_least, min(t) FILTER (WHERE senders > 1) AS first_overlap
FROM counted GROUP BY machine_name"""

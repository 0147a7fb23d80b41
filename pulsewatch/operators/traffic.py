"""Who sends what: per-machine volume, spread, gaps, clock skew and approximate fleet counts."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from pulsewatch.functions.clock import parse_sender_time
from pulsewatch.functions.timeutil import MICROS_PER_SECOND, floor_multiple, floor_time, micros, seconds_between, utc_hour
from pulsewatch.operators.heartbeats import machine_times, with_heartbeat
from pulsewatch.operators.sequences import distribution_stats, neighbour_pairs
from pulsewatch.schemas import POSITION

# Width of the time ranges used to order a machine's beats without one task per machine.
GAP_BUCKET_MICROS = 3600 * MICROS_PER_SECOND
# A sender pauses at least this long after each beat.
SENDER_PAUSE_MICROS = 500_000
# Accuracy of the approximate percentile sketches (relative rank error 1 / accuracy).
PERCENTILE_ACCURACY = 10_000
# Relative standard deviation of the approximate distinct counts.
DISTINCT_RSD = 0.01


def valid_positions(beat_log: DataFrame) -> DataFrame:
    """Readable beats, one row per log position (copies at a position are identical)."""
    parsed = with_heartbeat(beat_log).where(F.col("machine_name").isNotNull())
    return parsed.dropDuplicates(list(POSITION))


def latest_heartbeat(beat_log: DataFrame) -> DataFrame:
    """Each machine's most recent beat; ties go to the larger hub, partition, sequence number."""
    parsed = with_heartbeat(beat_log).where(F.col("machine_name").isNotNull())
    order = F.struct("enqueued_time", "hub", "partition_id", "sequence_number")
    beat = F.struct(
        F.col("enqueued_time").alias("event_time"), "machine_time", "hub", "partition_id", "sequence_number"
    )
    latest = parsed.groupBy("machine_name").agg(F.max_by(beat, order).alias("b"))
    return latest.select("machine_name", "b.*")


def machine_directory(beat_log: DataFrame) -> DataFrame:
    """One row per machine ever heard from: first and last beat, volume and spread.

    Positions are deduplicated once, then counted per (machine, partition)
    and rolled up per machine, so only the hub count needs a distinct
    aggregate, over one row per partition of each machine.
    """
    beats = valid_positions(beat_log)
    per_partition = beats.groupBy("machine_name", "hub", "partition_id").agg(
        F.min("enqueued_time").alias("first_seen"),
        F.max("enqueued_time").alias("last_seen"),
        F.count("*").alias("beats"),
    )
    return per_partition.groupBy("machine_name").agg(
        F.min("first_seen").alias("first_seen"),
        F.max("last_seen").alias("last_seen"),
        F.sum("beats").alias("beats"),
        F.count("*").alias("partitions"),
        F.countDistinct("hub").alias("hubs"),
    )


def beat_counts(beat_log: DataFrame) -> DataFrame:
    """Distinct valid positions per machine: machine_name, beats.

    One row per machine.
    """
    return valid_positions(beat_log).groupBy("machine_name").agg(F.count("*").alias("beats"))


def hot_machines(beat_log: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` machines with the most beats and their share of all beats."""
    counts = beat_counts(beat_log)
    total = counts.agg(F.sum("beats")).scalar()
    top = counts.orderBy(F.col("beats").desc(), F.col("machine_name").asc()).limit(k)
    rank = F.row_number().over(Window.orderBy(F.col("beats").desc(), F.col("machine_name").asc()))
    return top.select(
        rank.cast("int").alias("rank"), "machine_name", "beats", (F.col("beats") / total).alias("share")
    )


def heavy_hitters(beat_log: DataFrame, min_share: float = 0.01) -> DataFrame:
    """Machines sending at least ``min_share`` of all beats, with their share."""
    counts = beat_counts(beat_log)
    total = counts.agg(F.sum("beats")).scalar()
    share = F.col("beats") / total
    return counts.where(share >= F.lit(min_share)).select("machine_name", share.alias("share_estimate"))


def distinct_machines_per_hub_hour(beat_log: DataFrame) -> DataFrame:
    """Approximate distinct machines per hub and hour (HyperLogLog++)."""
    parsed = with_heartbeat(beat_log).where(F.col("machine_name").isNotNull())
    return parsed.groupBy("hub", utc_hour("enqueued_time").alias("hour")).agg(
        F.approx_count_distinct("machine_name", DISTINCT_RSD).cast("double").alias("machines_estimate")
    )


def live_machines_sliding(beat_log: DataFrame, length_minutes: int = 5, slide_minutes: int = 1) -> DataFrame:
    """Distinct machines and beats in each window of ``length_minutes``, sliding by ``slide_minutes``.

    Beats are counted per machine and slot first; only these counts, not
    every beat, are copied into the windows that contain them.
    """
    if length_minutes % slide_minutes:
        raise ValueError("window length must be a multiple of the slide")
    slide = slide_minutes * 60
    steps = length_minutes // slide_minutes
    beats = valid_positions(beat_log).select("machine_name", floor_time("enqueued_time", slide).alias("slot"))

    def windows_of(slot):
        back = F.expr(f"INTERVAL {(steps - 1) * slide} SECONDS")
        return F.explode(F.sequence(slot - back, slot, F.expr(f"INTERVAL {slide} SECONDS")))

    per_slot = beats.groupBy("machine_name", "slot").agg(F.count("*").alias("n"))
    per_machine = (
        per_slot.select("machine_name", windows_of(F.col("slot")).alias("window_start"), "n")
        .groupBy("window_start", "machine_name")
        .agg(F.sum("n").alias("n"))
    )
    windows = per_machine.groupBy("window_start").agg(F.count("*").alias("machines"), F.sum("n").alias("beats"))
    return windows.select(
        "window_start",
        (F.col("window_start") + F.expr(f"INTERVAL {length_minutes * 60} SECONDS")).alias("window_end"),
        "machines",
        "beats",
    )


def _positions(beat_log: DataFrame) -> DataFrame:
    """One row per log position with its copies, parsed machine name and hour (copies are identical)."""
    parsed = with_heartbeat(beat_log)
    return parsed.groupBy(*POSITION).agg(
        F.count("*").alias("copies"),
        F.first("machine_name").alias("machine_name"),
        F.first("enqueued_time").alias("enqueued_time"),
    )


def beats_per_hub_hour(beat_log: DataFrame) -> DataFrame:
    """Hourly traffic per hub: valid beats, distinct machines, unreadable positions, all rows."""
    positions = _positions(beat_log)
    valid = F.col("machine_name").isNotNull()
    return positions.groupBy("hub", utc_hour("enqueued_time").alias("hour")).agg(
        F.count(F.when(valid, F.lit(1))).alias("beats"),
        F.countDistinct("machine_name").alias("machines"),
        F.count(F.when(~valid, F.lit(1))).alias("bad"),
        F.sum("copies").alias("rows"),
    )


def partition_balance(beat_log: DataFrame) -> DataFrame:
    """How evenly traffic and machines spread over the partitions of each hub."""
    positions = _positions(beat_log)
    per_machine = positions.groupBy("hub", "partition_id", "machine_name").agg(F.count("*").alias("n"))
    per_partition = per_machine.groupBy("hub", "partition_id").agg(
        F.sum("n").alias("positions"),
        F.count("machine_name").alias("machines"),
        F.max(F.when(F.col("machine_name").isNotNull(), F.col("n"))).alias("top"),
    )
    share = F.col("positions") / F.sum("positions").over(Window.partitionBy("hub"))
    return per_partition.select(
        "hub",
        "partition_id",
        "positions",
        share.alias("share"),
        "machines",
        (F.col("top") / F.col("positions")).alias("top_machine_share"),
    )


def name_variants(beat_log: DataFrame) -> DataFrame:
    """Machines reporting under several spellings of one name (case, surrounding blanks).

    Beats are counted per exact name first, so only names are gathered.
    """
    normal = F.lower(F.regexp_replace("machine_name", r"(?U)^\s+|\s+$", ""))
    per = beat_counts(beat_log).groupBy(normal.alias("normal_name")).agg(
        F.array_sort(F.collect_list("machine_name")).alias("spellings"),
        F.sum("beats").alias("beats"),
    )
    return per.where(F.size("spellings") >= 2)


def beat_gaps(beat_log: DataFrame) -> DataFrame:
    """Gaps between each machine's consecutive distinct beat times: machine_name, gap (seconds)."""
    parsed = with_heartbeat(beat_log).where(F.col("machine_name").isNotNull())
    pairs = neighbour_pairs(parsed, ["machine_name"], "enqueued_time", GAP_BUCKET_MICROS, is_time=True)
    return pairs.select(
        "machine_name",
        (micros("enqueued_time") - micros("prev")).alias("gap_micros"),
        seconds_between("enqueued_time", "prev").alias("gap"),
    )


def gap_stats(beat_log: DataFrame) -> DataFrame:
    """Exact gap statistics per machine: count, min, max, mean and lower median."""
    stats = distribution_stats(beat_gaps(beat_log), ["machine_name"], "gap")
    return stats.select(
        "machine_name",
        F.col("n").alias("gaps"),
        F.col("min").alias("min_gap"),
        F.col("max").alias("max_gap"),
        F.col("mean").alias("mean_gap"),
        F.col("median").alias("median_gap"),
    )


def interval_estimate(beat_log: DataFrame) -> DataFrame:
    """Each machine's most common gap rounded to whole seconds (halves up), with its support."""
    gaps = beat_gaps(beat_log).withColumn(
        "rounded",
        (floor_multiple(F.col("gap_micros") + F.lit(MICROS_PER_SECOND // 2), MICROS_PER_SECOND)
         / F.lit(MICROS_PER_SECOND)).cast("long"),
    )
    per_value = gaps.groupBy("machine_name", "rounded").agg(F.count("*").alias("c"))
    best = per_value.groupBy("machine_name").agg(
        F.max_by(F.struct("rounded", "c"), F.struct(F.col("c"), -F.col("rounded"))).alias("best"),
        F.sum("c").alias("gaps"),
    )
    return best.select(
        "machine_name",
        F.col("best.rounded").alias("interval_seconds"),
        (F.col("best.c") / F.col("gaps")).alias("support"),
        "gaps",
    )


def gap_quantiles_approx(beat_log: DataFrame) -> DataFrame:
    """Approximate 50th, 90th and 99th gap percentiles per machine (bounded-memory sketch)."""
    gaps = beat_gaps(beat_log)
    per = gaps.groupBy("machine_name").agg(
        F.count("*").alias("gaps"),
        F.percentile_approx("gap", [0.5, 0.9, 0.99], PERCENTILE_ACCURACY).alias("q"),
    )
    return per.select("machine_name", "gaps", *[F.col("q")[i].alias(n) for i, n in enumerate(["p50", "p90", "p99"])])


def clock_skews(beat_log: DataFrame) -> DataFrame:
    """Sender clock minus log arrival time, in seconds, once per position."""
    beats = valid_positions(beat_log).withColumn("machine_time_utc", parse_sender_time("machine_time"))
    return beats.where(F.col("machine_time_utc").isNotNull()).select(
        "machine_name", seconds_between("machine_time_utc", "enqueued_time").alias("skew")
    )


def clock_skew_stats(beat_log: DataFrame, drift_seconds: float = 60.0) -> DataFrame:
    """Exact skew statistics per machine and whether its clock drifts."""
    stats = distribution_stats(clock_skews(beat_log), ["machine_name"], "skew")
    return stats.select(
        "machine_name",
        F.col("n").alias("samples"),
        F.col("min").alias("min_skew"),
        F.col("max").alias("max_skew"),
        F.col("mean").alias("mean_skew"),
        F.col("median").alias("median_skew"),
        (F.abs(F.col("median")) > F.lit(drift_seconds)).alias("drifting"),
    )


def clock_skew_quantiles_approx(beat_log: DataFrame) -> DataFrame:
    """Approximate 5th, 50th and 95th skew percentiles per machine."""
    skews = clock_skews(beat_log)
    per = skews.groupBy("machine_name").agg(
        F.count("*").alias("samples"),
        F.percentile_approx("skew", [0.05, 0.5, 0.95], PERCENTILE_ACCURACY).alias("q"),
    )
    return per.select("machine_name", "samples", *[F.col("q")[i].alias(n) for i, n in enumerate(["p05", "p50", "p95"])])


def shared_names(beat_log: DataFrame, pause_micros: int = SENDER_PAUSE_MICROS) -> DataFrame:
    """How many senders at least use each machine name at once, by the senders' own clocks.

    Beats of one name that lie less than a sender's pause apart come from
    different senders.  Beats are counted within ranges of an hour, so a name
    that thousands of cloned hosts share spreads over many tasks; a beat at the
    start of a range also stands at the end of the one before it.
    """
    beats = machine_times(beat_log).where(F.col("machine_time_utc").isNotNull())
    beats = beats.select("machine_name", "machine_time_utc", micros("machine_time_utc").alias("at")).distinct()
    own = floor_multiple(F.col("at"), GAP_BUCKET_MICROS)
    before = floor_multiple(F.col("at") - pause_micros, GAP_BUCKET_MICROS)
    placed = beats.withColumn("own", own).withColumn("bucket", F.explode(F.array_distinct(F.array(own, before))))
    soon = Window.partitionBy("machine_name", "bucket").orderBy("at").rangeBetween(0, pause_micros - 1)
    counted = placed.withColumn("senders", F.count("*").over(soon)).where(F.col("bucket") == F.col("own"))
    return counted.groupBy("machine_name").agg(
        F.count("*").alias("beats"),
        F.max("senders").alias("senders_at_least"),
        F.min(F.when(F.col("senders") > 1, F.col("machine_time_utc"))).alias("first_overlap"),
    )

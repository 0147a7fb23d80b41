"""Event-clock runs: hand-made boundary cases and a brute-force comparison."""

import datetime as dt
import random
import shutil

from pyspark.sql import functions as F

from pulsewatch.operators.heartbeats import valid_beats
from pulsewatch.operators.incremental import merge_increment
from pulsewatch.operators.runs import status_changes
from pulsewatch.operators import runs as R
from pulsewatch.operators.sequences import neighbour_pairs
from pulsewatch.operators.traffic import shared_names

EPOCH = dt.datetime(1970, 1, 1)


def _ts(seconds: float) -> dt.datetime:
    return EPOCH + dt.timedelta(microseconds=round(seconds * 1_000_000))


def _beats(spark, rows):
    return spark.createDataFrame([(m, _ts(s)) for m, s in rows], "machine_name string, event_time timestamp")


def _secs(t: dt.datetime) -> float:
    return (t - EPOCH).total_seconds()


# Beats and expected changes with timeout 10 s and as_of 200 s (I, H, U = the three statuses).
EVENT_CLOCK_CASES = {
    "a": ([100, 105, 110], [(100, "I"), (105, "H"), (120, "U")]),
    "b": ([100], [(100, "I"), (110, "U")]),
    "c": ([100, 110, 120.000001], [(100, "I"), (110, "H"), (120, "U"), (120.000001, "I"), (130.000001, "U")]),
    "d": ([100, 100], [(100, "I"), (110, "U")]),
    "e": ([185, 190], [(185, "I"), (190, "H")]),
    "f": ([105, 100], [(100, "I"), (105, "H"), (115, "U")]),
    "g": ([205], []),
}
NAMES = {"I": "Initializing", "H": "Healthy", "U": "Unhealthy"}


def test_event_clock_cases(spark):
    rows = [(m, s) for m, (beats, _) in EVENT_CLOCK_CASES.items() for s in beats]
    changes = R.status_changes(_beats(spark, rows), timeout_seconds=10, as_of=F.lit(_ts(200)))
    got = sorted((r.machine_name, round(_secs(r.change_time), 6), r.status) for r in changes.collect())
    want = sorted((m, float(t), NAMES[s]) for m, (_, ch) in EVENT_CLOCK_CASES.items() for t, s in ch)
    assert got == want


def brute_force_runs(rows, timeout, as_of):
    by = {}
    for m, t in rows:
        if t <= as_of:
            by.setdefault(m, set()).add(t)
    out = []
    for m, ts in by.items():
        ts = sorted(ts)
        run = [ts[0]]
        for t in ts[1:]:
            if t - run[-1] > timeout:
                out.append((m, run))
                run = [t]
            else:
                run.append(t)
        out.append((m, run))
    result = []
    for m, run in out:
        silent = run[-1] + timeout
        result.append((m, run[0], run[1] if len(run) > 1 else None, run[-1], len(run), silent if silent < as_of else None))
    return sorted(result, key=lambda r: (r[0], r[1]))


def test_runs_match_brute_force(spark):
    rng = random.Random(7)
    rows = []
    # A hot machine with dense beats, sparse ones with long gaps, and exact-timeout gaps.
    for i in range(3000):
        rows.append(("hot", 1000 + rng.random() * 2000))
    for m in range(20):
        t = rng.random() * 500
        for _ in range(rng.randint(1, 60)):
            t += rng.choice([1, 5, 10, 30, 30, 31, 90, 400]) + rng.choice([0, 0, 0.001])
            rows.append((f"m{m}", t))
            if rng.random() < 0.1:
                rows.append((f"m{m}", t))
    rows = [(m, round(t, 3)) for m, t in rows]
    timeout = 30
    micros = [(m, round(t * 1_000_000)) for m, t in rows]
    as_of = max(t for _, t in micros)
    got = R.machine_runs(_beats(spark, rows), timeout_seconds=timeout)
    got_rows = sorted(
        (
            r.machine_name,
            round(_secs(r.run_start), 3),
            None if r.healthy_at is None else round(_secs(r.healthy_at), 3),
            round(_secs(r.last_beat), 3),
            r.beats,
            None if r.silent_at is None else round(_secs(r.silent_at), 3),
        )
        for r in got.collect()
    )
    def sec(x):
        return None if x is None else round(x / 1_000_000, 3)

    want = [
        (m, sec(a), sec(h), sec(last), n, sec(s))
        for m, a, h, last, n, s in brute_force_runs(micros, timeout * 1_000_000, as_of)
    ]
    assert got_rows == sorted(want)


def test_neighbour_pairs_and_median_match_brute_force(spark):
    rng = random.Random(3)
    rows = [(f"k{rng.randint(0, 4)}", rng.randint(0, 5000)) for _ in range(2000)]
    df = spark.createDataFrame(rows, "k string, v long")
    pairs = neighbour_pairs(df, ["k"], "v", bucket_width=64)
    got = sorted((r.k, r.prev, r.v) for r in pairs.collect())
    want = []
    for k in {k for k, _ in rows}:
        vs = sorted({v for kk, v in rows if kk == k})
        want += [(k, a, b) for a, b in zip(vs, vs[1:])]
    assert got == sorted(want)


def test_incremental_merge_matches_full_rebuild(spark):
    """Increments in any order of arrival, late beats included, give the full history."""
    import json
    import tempfile

    from pulsewatch.operators.incremental import merge_increment
    from pulsewatch.schemas import BEAT_LOG_SCHEMA

    rng = random.Random(9)
    rows = []
    for i in range(400):
        m = f"m{rng.randint(0, 5)}"
        t = round(rng.random() * 3000, 3)
        body = json.dumps({"machine_name": m, "machine_time": "x"}).encode()
        rows.append(("h", "0", i, _ts(t), body, _ts(t)))
    # Landing order differs from beat order: a few increments bring beats older than earlier ones.
    rng.shuffle(rows)
    increments = [rows[i:i + 80] for i in range(0, len(rows), 80)]
    root = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    history = None
    for version, chunk in enumerate(increments):
        history = merge_increment(spark, spark.createDataFrame(chunk, BEAT_LOG_SCHEMA), root, version, timeout_seconds=30)
    first_pass = sorted(tuple(r) for r in history.select("machine_name", "change_time", "status", "run_start").collect())
    again = merge_increment(spark, spark.createDataFrame(increments[-1], BEAT_LOG_SCHEMA), root, len(increments) - 1,
                            timeout_seconds=30)
    beats = [(json.loads(body)["machine_name"], _secs(t)) for _, _, _, t, body, _ in rows]
    full = R.status_changes(_beats(spark, beats), timeout_seconds=30)
    want = sorted(tuple(r) for r in full.select("machine_name", "change_time", "status", "run_start").collect())
    assert first_pass == want
    assert sorted(tuple(r) for r in again.select(*full.columns).collect()) == want


def test_a_run_goes_on_without_reading_its_earlier_beats(spark, tmp_path):
    from pulsewatch.schemas import BEAT_LOG_SCHEMA

    log = lambda *times: spark.createDataFrame([("h", "0", t, _ts(t), b'{"machine_name":"m"}', _ts(t)) for t in times], BEAT_LOG_SCHEMA)
    merge_increment(spark, log(100, 120, 400, 420), str(tmp_path / "first"), 0)
    for table in ("history", "last_beats"):
        shutil.copytree(tmp_path / "first" / table, tmp_path / "moved" / table)
    # 40 s fills no gap but comes before the first run; 470 s extends the last one.
    history = merge_increment(spark, log(40, 470, 600), str(tmp_path / "moved"), 1)
    whole = R.status_changes(_beats(spark, [("m", t) for t in (40, 100, 120, 400, 420, 470, 600)]))
    assert sorted(map(tuple, history.collect())) == sorted(map(tuple, whole.collect()))
    assert history.count() == 7


def test_increments_without_readable_beats_and_far_zones(spark, tmp_path):
    at = lambda h: dt.datetime(2026, 3, 2, h, tzinfo=dt.timezone.utc)
    rows = lambda *beats: spark.createDataFrame(
        [("h", "0", i, t, body, t) for i, (t, body) in enumerate(beats)],
        "hub string, partition_id string, sequence_number long, enqueued_time timestamp, body binary, landed_at timestamp",
    )
    zone = spark.conf.get("spark.sql.session.timeZone")
    spark.conf.set("spark.sql.session.timeZone", "Asia/Tokyo")
    try:
        beat = b'{"machine_name":"m"}'
        steps = [[(at(19), b"unreadable")], [(at(20), beat)], [(at(21), b"unreadable")], [(at(22), beat)]]
        for version, step in enumerate(steps):
            history = merge_increment(spark, rows(*step), str(tmp_path), version)
        whole = status_changes(valid_beats(rows(*[b for s in steps for b in s])).select("machine_name", "event_time"))
        assert sorted(map(tuple, history.collect())) == sorted(map(tuple, whole.collect()))
        assert history.count() == 3
    finally:
        spark.conf.set("spark.sql.session.timeZone", zone)


def test_names_shared_by_senders(spark):
    # Milliseconds around a full hour, at which the counting ranges meet; exactly 500 ms apart is one sender.
    times = {"one": [0, 500, 1000], "clones": [3_599_600, 3_599_900, 3_600_000, 3_600_099, 3_600_100], "resent": [7, 7, 3_600_000]}
    beats = [(name, t) for name, at in times.items() for t in at]
    rows = [("h", "0", i, EPOCH, b'{"machine_name":"%s","machine_time":%d}' % (n.encode(), t), EPOCH) for i, (n, t) in enumerate(beats)]
    log = spark.createDataFrame(rows, "hub string, partition_id string, sequence_number long, enqueued_time timestamp, body binary, landed_at timestamp")
    found = shared_names(log).withColumn("first_overlap", F.unix_millis("first_overlap"))
    assert sorted(map(tuple, found.collect())) == [("clones", 5, 4, 3_599_600), ("one", 3, 1, None), ("resent", 2, 1, None)]

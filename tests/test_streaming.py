"""Streaming trackers on hand-made micro-batches (one file per batch)."""

import datetime as dt
import json
import os
import random
import tempfile
import time

import pytest

from pulsewatch.operators import runs as R
from pulsewatch.schemas import BEAT_LOG_SCHEMA
from pulsewatch.streaming.jobs import start_event_tracker, start_watermark_tracker

EPOCH = dt.datetime(1970, 1, 1)


def _ts(seconds: float) -> dt.datetime:
    return EPOCH + dt.timedelta(microseconds=round(seconds * 1_000_000))


def _body(name):
    if name == "bad":
        return b"not json"  # made up for the test: an unreadable body
    return json.dumps({"machine_name": name, "machine_time": "x"}).encode()


def write_batches(spark, batches, folder):
    """Write each batch (list of (machine, seconds)) as one parquet file with rising mtimes."""
    os.makedirs(folder, exist_ok=True)
    base = time.time() - 1000
    seq = 0
    for i, batch in enumerate(batches):
        rows = []
        for name, sec in batch:
            seq += 1
            rows.append(("hub", "0", seq, _ts(sec), _body(name), _ts(sec)))
        scratch = f"{folder}-part-{i}"
        spark.createDataFrame(rows, BEAT_LOG_SCHEMA).coalesce(1).write.parquet(scratch)
        part = [p for p in os.listdir(scratch) if p.endswith(".parquet")][0]
        dest = f"{folder}/batch-{i:04d}.parquet"
        os.rename(f"{scratch}/{part}", dest)
        os.utime(dest, (base + i, base + i))


def run_watermark(spark, batches):
    root = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    write_batches(spark, batches, f"{root}/in")
    q = start_watermark_tracker(spark, f"{root}/in", f"{root}/out", f"{root}/ckpt")
    q.awaitTermination()
    out = spark.read.parquet(f"{root}/out").collect()
    return sorted(
        (r.batch_id, r.machine_name, r.status, (r.watermark - EPOCH).total_seconds()) for r in out
    )


I, H, U = "Initializing", "Healthy", "Unhealthy"

TRACES = {
    "lifecycle": (
        [[("a", 100), ("b", 100)], [("a", 100.5), ("b", 100.5)], [("a", 101)], [("a", 101.5)], [("a", 102)],
         [("a", 102.5), ("b", 102.5)]],
        [(0, "a", I, 0), (0, "b", I, 0), (1, "a", H, 70), (1, "b", H, 70), (4, "b", U, 71.5), (5, "b", I, 72)],
    ),
    "cold_start": ([[("a", 100)]], [(0, "a", I, 0), (1, "a", U, 70)]),
    "everything_stops": ([[("a", 100)], [("a", 100.5)]], [(0, "a", I, 0), (1, "a", H, 70)]),
    "data_wins_over_timer": (
        [[("a", 100), ("b", 100)], [("a", 100.5), ("b", 100.5)], [("a", 500)], [("a", 500.5), ("b", 500.5)]],
        [(0, "a", I, 0), (0, "b", I, 0), (1, "a", H, 70), (1, "b", H, 70)],
    ),
    "burst_in_first_batch": ([[("a", 100), ("a", 100.5), ("a", 101)]], [(0, "a", I, 0), (1, "a", U, 71)]),
    "late_rows": (
        [[("a", 100)], [("a", 100.5), ("x", 50)], [("a", 101), ("y", 70), ("z", 70.001)]],
        [(0, "a", I, 0), (1, "a", H, 70), (1, "x", I, 70), (2, "z", I, 70.5)],
    ),
    "bad_payloads": ([[("bad", 100)], [("bad", 100.5)]], [(0, None, I, 0), (1, None, H, 70)]),
}


@pytest.mark.parametrize("name", sorted(TRACES))
def test_watermark_clock_traces(spark, name):
    batches, want = TRACES[name]
    got = run_watermark(spark, batches)
    def key(r):
        return (r[0], r[1] or "", r[2])

    assert sorted(got, key=key) == sorted([(b, m, s, float(w)) for b, m, s, w in want], key=key)


def test_event_clock_stream_matches_table_for_any_batching(spark):
    rng = random.Random(11)
    beats = []
    for m in range(6):
        t = rng.random() * 50
        for _ in range(40):
            t += rng.choice([1, 2, 5, 10, 10, 10.001, 25, 60])
            beats.append((f"m{m}", round(t, 3)))
    beats.sort(key=lambda b: b[1])
    timeout = 10
    delay = 30
    final_watermark = max(t for _, t in beats) - delay
    table = R.status_changes(
        spark.createDataFrame([(m, _ts(t)) for m, t in beats], "machine_name string, event_time timestamp"),
        timeout_seconds=timeout,
    )
    want = sorted(
        (r.machine_name, round((r.change_time - EPOCH).total_seconds(), 3), r.status)
        for r in table.collect()
        if (r.change_time - EPOCH).total_seconds() < final_watermark
    )
    for cuts in ([len(beats) // 2], sorted(rng.sample(range(1, len(beats)), 5))):
        bounds = [0, *cuts, len(beats)]
        batches = [beats[a:b] for a, b in zip(bounds, bounds[1:])]
        root = tempfile.mkdtemp(prefix="run-", dir="/tmp")
        write_batches(spark, batches, f"{root}/in")
        q = start_event_tracker(spark, f"{root}/in", f"{root}/out", f"{root}/ckpt", delay_seconds=delay,
                                timeout_seconds=timeout)
        q.awaitTermination()
        out = spark.read.parquet(f"{root}/out").select("machine_name", "change_time", "status").collect()
        got = sorted((r.machine_name, round((r.change_time - EPOCH).total_seconds(), 3), r.status) for r in out)
        assert got == want


def test_event_clock_restart_neither_repeats_nor_loses_changes(spark):
    rng = random.Random(5)
    beats = sorted(((f"m{rng.randint(0, 4)}", round(rng.random() * 600, 3)) for _ in range(300)), key=lambda b: b[1])
    batches = [beats[i:i + 50] for i in range(0, len(beats), 50)]
    single = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    write_batches(spark, batches, f"{single}/in")
    q = start_event_tracker(spark, f"{single}/in", f"{single}/out", f"{single}/ckpt", timeout_seconds=10)
    q.awaitTermination()
    once = sorted(tuple(r) for r in spark.read.parquet(f"{single}/out").select("machine_name", "change_time", "status").collect())

    split = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    write_batches(spark, batches[:3], f"{split}/in")
    q = start_event_tracker(spark, f"{split}/in", f"{split}/out", f"{split}/ckpt", timeout_seconds=10)
    q.awaitTermination()
    first_run = spark.read.parquet(f"{split}/out").count()
    assert first_run > 0
    more = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    write_batches(spark, batches[3:], f"{more}/in")
    for name in sorted(os.listdir(f"{more}/in")):
        index = 3 + int(name.split("-")[1].split(".")[0])
        dest = f"{split}/in/batch-{index:04d}.parquet"
        os.rename(f"{more}/in/{name}", dest)
        os.utime(dest, (time.time() + index, time.time() + index))
    q = start_event_tracker(spark, f"{split}/in", f"{split}/out", f"{split}/ckpt", timeout_seconds=10)
    q.awaitTermination()
    twice = sorted(tuple(r) for r in spark.read.parquet(f"{split}/out").select("machine_name", "change_time", "status").collect())
    assert len(twice) == len(set(twice))
    # The extra batch without data at the stop moves the watermark, which can only drop late beats;
    # these beats arrive in time order, so both runs see the same beats.
    assert twice == once


def test_tracker_runs_until_stopped(spark, tmp_path):
    root = str(tmp_path)
    write_batches(spark, [[("a", 100), ("a", 105)], [("a", 300)]], f"{root}/in")
    q = start_event_tracker(spark, f"{root}/in", f"{root}/out", f"{root}/ckpt", timeout_seconds=10, bounded=False)
    try:
        q.processAllAvailable()
        assert q.isActive
        write_batches(spark, [[("a", 900)]], f"{root}/more")
        later = f"{root}/in/batch-9999.parquet"
        os.rename(f"{root}/more/batch-0000.parquet", later)
        os.utime(later)
        q.processAllAvailable()
    finally:
        q.stop()
    out = spark.read.parquet(f"{root}/out").select("machine_name", "change_time", "status").collect()
    got = sorted(((r.change_time - EPOCH).total_seconds(), r.status) for r in out)
    assert got[:3] == [(100, I), (105, H), (115, U)] and not q.isActive

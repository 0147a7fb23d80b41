"""Tables changed in place: corrections, recovered heartbeats, and the ordered match behind the alarm audit."""

import datetime as dt
import random

import pytest
from pyspark.sql import functions as F
from pulsewatch.operators.sequences import latest_before

DAY = dt.datetime(2026, 3, 2)

# Made-up bodies: readable ones, names that can be recovered, and hopeless ones.
BODIES = {
    b'{"machine_name":"ok"}': None,
    b'{"MACHINE_NAME":"upper","machine_time":"2026-03-02T10:00:00Z"}': "upper",
    b'\xff\xfe{"machine_name":"marked"}': "marked",
    b' [ {"machine_name":"listed","tags":["a","b"]} ] ': "listed",
    b'{"Machine_Name":7,"a":1,"a":2}': "7",
    b'{"MACHINE_NAME":"one","Machine_name":"two"}': None,
    b'{"MACHINE_NAME":null}': None,
    b'[{"machine_name":"x"},{"machine_name":"y"}]': None,
    b'[["machine_name"]]': None,
    b'{"MACHINE_NAME":"cut': None,
    b"": None,
    None: None,
}


def test_latest_before(spark):
    rng = random.Random(2)
    at = lambda: DAY + dt.timedelta(seconds=rng.randint(0, 300))
    events = [(rng.choice("aab"), at(), i) for i in range(60)] + [("c", DAY, 99)]
    points = [(rng.choice("aabcd"), at(), i) for i in range(80)]
    found = latest_before(
        spark.createDataFrame(points, "k string, time timestamp, point int"),
        spark.createDataFrame(events, "k string, time timestamp, n int").select("k", "time", F.struct("time", "n").alias("found")),
        "k",
        20_000_000,
    )
    want = [(k, t, i, max(((u, n) for e, u, n in events if e == k and u <= t), default=None)) for k, t, i in points]
    assert sorted(((r.k, r.time, r.point, r.found and tuple(r.found)) for r in found.collect()), key=lambda r: r[2]) == want

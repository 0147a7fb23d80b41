"""Sinks and codecs: upsert idempotence, strict decoding, publish and broker round trips."""

import datetime as dt
import tempfile

import pytest
from pyspark.errors import PySparkException
from pyspark.sql import functions as F

from pulsewatch.operators.feed import decode_statuses, encode_statuses
from pulsewatch.schemas import STATUS_LOG_SCHEMA
from pulsewatch.sources.archive import read_beat_log
from pulsewatch.sources.broker import envelopes_from_records, records_from_changes
from pulsewatch.streaming.jobs import broker_writer
from pulsewatch.streaming.sinks import BATCH_SEQUENCE_STRIDE, status_messages, write_batch_once
from pulsewatch.streaming.upserts import read_upserted, upsert_writer

T0 = dt.datetime(2026, 3, 2, 10, 0, 0)


def _t(seconds):
    return T0 + dt.timedelta(seconds=seconds)


def test_upsert_keeps_newest_and_is_idempotent(spark):
    path = tempfile.mkdtemp(prefix="run-", dir="/tmp") + "/table"
    write = upsert_writer(path, "machine_name", ["event_time", "seq"])
    schema = "machine_name string, event_time timestamp, seq long"
    first = spark.createDataFrame([("a", _t(10), 1), ("b", _t(5), 2), ("a", _t(3), 3)], schema)
    second = spark.createDataFrame([("a", _t(1), 4), ("b", _t(5), 9), ("c", _t(0), 5)], schema)
    write(first, 0)
    write(second, 1)
    got = sorted(tuple(r) for r in read_upserted(spark, path).collect())
    want = [("a", _t(10), 1), ("b", _t(5), 9), ("c", _t(0), 5)]
    assert got == want
    write(second, 1)
    assert sorted(tuple(r) for r in read_upserted(spark, path).collect()) == want


def test_upsert_leaves_other_buckets_alone(spark, tmp_path):
    path = str(tmp_path / "table")
    write = upsert_writer(path, "machine_name", ["seq"], buckets=8)
    files = lambda: {p: p.stat().st_mtime_ns for p in (tmp_path / "table").rglob("*.parquet")}
    write(spark.createDataFrame([], "machine_name string, seq long"), 0)
    assert read_upserted(spark, path).count() == 0
    write(spark.range(200).selectExpr("concat('m', id) AS machine_name", "id AS seq"), 1)
    before = files()
    write(spark.createDataFrame([("m7", 999)], "machine_name string, seq long"), 2)
    after = files()
    changed = {p.parent for p, _ in set(before.items()) ^ set(after.items())}
    assert len(changed) == 1 and len({p.parent for p in after}) == 8
    rows = dict(map(tuple, read_upserted(spark, path).collect()))
    assert len(rows) == 200 and rows["m7"] == 999 and rows["m8"] == 8


def test_changes_go_to_any_spark_format(spark, tmp_path):
    # A file format stands in for a broker, whose connector may not be installed.
    changes = spark.createDataFrame([("a", _t(0), "Healthy")], "machine_name string, change_time timestamp, status string")
    write = broker_writer(None, "state", "json", {"path": str(tmp_path / "out"), "compression": "gzip"})
    write(changes, 0)
    write(changes, 1)
    assert {p.suffix for p in (tmp_path / "out").glob("part-*")} == {".gz"}
    rows = spark.read.json(str(tmp_path / "out")).selectExpr("cast(unbase64(key) AS string) AS key", "topic").collect()
    assert [tuple(r) for r in rows] == [("a", "state")] * 2


def test_strict_decode_fails_on_bad_body(spark):
    rows = [
        ("s", "0", 1, _t(0), b'{"machine_name":"a","last_status_change_time":"2026-03-02T10:00:00Z","status":"Healthy"}'),
        ("s", "0", 2, _t(1), b"status changed"),  # made up for the test: a body that is not JSON
    ]
    log = spark.createDataFrame(rows, STATUS_LOG_SCHEMA)
    assert decode_statuses(log).count() == 1
    with pytest.raises(PySparkException):
        decode_statuses(log, strict=True).collect()


def test_status_encode_decode_round_trip(spark):
    changes = spark.createDataFrame(
        [("a", _t(1.5), "Healthy"), ("zürich-1", _t(2), "Unhealthy")], "machine_name string, change_time timestamp, status string"
    )
    encoded = encode_statuses(changes).select(
        F.lit("s").alias("hub"), F.lit("0").alias("partition_id"), F.lit(1).cast("long").alias("sequence_number"),
        F.col("change_time").alias("enqueued_time"), "body",
    )
    back = decode_statuses(encoded).select("machine_name", "last_status_change_time", "status")
    assert sorted(tuple(r) for r in back.collect()) == sorted(tuple(r) for r in changes.collect())


def test_broker_mapping(spark):
    records = spark.createDataFrame(
        [(None, b'{"machine_name":"a"}', "beats", 3, 42, _t(0))],
        "key binary, value binary, topic string, partition long, offset long, timestamp timestamp",
    )
    env = envelopes_from_records(records).first()
    assert (env.hub, env.partition_id, env.sequence_number, env.enqueued_time, bytes(env.body)) == (
        "beats", "3", 42, _t(0), b'{"machine_name":"a"}'
    )
    changes = spark.createDataFrame([("a", _t(0), "Healthy")], "machine_name string, change_time timestamp, status string")
    rec = records_from_changes(changes, "state").first()
    assert bytes(rec.key) == b"a" and rec.topic == "state"
    assert bytes(rec.value) == b'{"machine_name":"a","last_status_change_time":"2026-03-02T10:00:00.000Z","status":"Healthy"}'


def test_positions_are_unique_in_a_large_batch(spark):
    changes = spark.range(1_000_000).select(
        F.concat(F.lit("m"), F.col("id") % 5000).alias("machine_name"),
        F.timestamp_millis(F.lit(1_772_000_000_000) + F.col("id") % 600_000).alias("change_time"),
        F.lit("Healthy").alias("status"),
    )
    numbers = status_messages(changes, 3).groupBy("partition_id").agg(
        F.count("*").alias("n"),
        F.countDistinct("sequence_number").alias("distinct"),
        (F.min("sequence_number") - 3 * BATCH_SEQUENCE_STRIDE).alias("first"),
        (F.max("sequence_number") - 3 * BATCH_SEQUENCE_STRIDE).alias("last"),
    )
    rows = numbers.collect()
    assert sum(r.n for r in rows) == 1_000_000
    assert all((r.distinct, r["first"], r.last) == (r.n, 1, r.n) for r in rows)


def test_replayed_batch_adds_no_files(spark, tmp_path):
    rows = spark.createDataFrame([(1,)], "v int")
    write_batch_once(rows, str(tmp_path), 0)
    before = sorted(p.name for p in tmp_path.rglob("*.parquet"))
    write_batch_once(rows, str(tmp_path), 0)
    assert sorted(p.name for p in tmp_path.rglob("*.parquet")) == before


def test_a_log_without_a_column_is_refused(spark, tmp_path):
    spark.createDataFrame([("h", "0", 1)], "hub string, partition_id string, sequence_number long").write.parquet(str(tmp_path / "log"))
    with pytest.raises(ValueError, match="enqueued_time"):
        read_beat_log(spark, str(tmp_path / "log"))

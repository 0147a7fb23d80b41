"""Column functions on small hand-made rows, including malformed payloads."""

import datetime as dt

from pyspark.sql import functions as F

from pulsewatch.functions.clock import parse_iso_instant, parse_sender_time
from pulsewatch.functions.codec import heartbeat_body, status_json, status_struct
from pulsewatch.functions.payload import bad_beat_reason, heartbeat_struct, top_level_fields

UTC = dt.timezone.utc

# (body, machine_name, machine_time, reason when no name) - bodies are made up for the test.
HEARTBEAT_CASES = [
    (b'{"machine_name":"m1","machine_time":"x"}', "m1", "x", None),
    (b'{"machine_name":"m1"}', "m1", None, None),
    (b'{"machine_name":"m1","extra":1}', "m1", None, None),
    (b'{"machine_name":7}', "7", None, None),
    (b'{"machine_name":{"n":1}}', '{"n":1}', None, None),
    (b'{ "machine_time": 1772454001473, "machine_name": "  Z\xc3\xbcrich " }', "  Zürich ", "1772454001473", None),
    (b'{"MACHINE_NAME":"m1"}', None, None, "no_machine_name"),
    (b'{"machine_name":null}', None, None, "no_machine_name"),
    (b'[{"machine_name":"m1"}]', None, None, "not_object"),
    (b"null", None, None, "not_object"),
    (b'"m1"', None, None, "not_object"),
    (b"42", None, None, "not_object"),
    (b'{"machine_name":"m1"', None, None, "not_json"),
    (b"ping", None, None, "not_json"),
    (b"", None, None, "not_json"),
    (b"\t", None, None, "not_json"),
    (b'\xff\xfe{"machine_name":"m1"}', None, None, "not_utf8"),
    (b'{"machine_name":"m\xff1"}', None, None, "not_utf8"),
    (None, None, None, "null_body"),
]


def test_heartbeat_parse_and_reasons(spark):
    df = spark.createDataFrame([(b,) for b, *_ in HEARTBEAT_CASES], "body binary")
    hb = heartbeat_struct("body")
    out = df.select(
        hb.getField("machine_name").alias("n"),
        hb.getField("machine_time").alias("t"),
    ).withColumn("reason", bad_beat_reason(F.lit(None).cast("binary"), "n"))
    rows = df.select(
        hb.getField("machine_name").alias("n"), hb.getField("machine_time").alias("t"), "body"
    ).select("n", "t", bad_beat_reason("body", "n").alias("reason")).collect()
    assert out.count() == len(HEARTBEAT_CASES)
    for (body, name, mtime, reason), row in zip(HEARTBEAT_CASES, rows):
        assert (row.n, row.t, row.reason) == (name, mtime, reason), body


def test_top_level_fields(spark):
    df = spark.createDataFrame(
        [(b'{"b":1,"a":2,"b":3}',), (b"[1]",), (b"nope",), (b"{}",)], "body binary"
    )
    got = [r.f for r in df.select(top_level_fields("body").alias("f")).collect()]
    assert got == [["a", "b"], None, None, []]


def test_sender_time_forms(spark):
    cases = [
        ("2026-03-02T10:00:01.1234567Z", dt.datetime(2026, 3, 2, 10, 0, 1, 123456, tzinfo=UTC)),
        ("2026-03-02T10:00:01Z", dt.datetime(2026, 3, 2, 10, 0, 1, tzinfo=UTC)),
        ("2026-03-02T10:00:01.5+01:30", dt.datetime(2026, 3, 2, 8, 30, 1, 500000, tzinfo=UTC)),
        ("2026-03-02T10:00:01.999999999-00:15", dt.datetime(2026, 3, 2, 10, 15, 1, 999999, tzinfo=UTC)),
        ("1772445601000", dt.datetime(2026, 3, 2, 10, 0, 1, tzinfo=UTC)),
        ("2026-03-02T10:00:01.1234567", None),
        ("~2026-03-02T10:00:01Z", None),
        (" 2026-03-02T10:00:01Z", None),
        ("2026-02-30T10:00:01Z", None),
        ("2026-03-02T10:00:01.1234567890Z", None),
        ("12.5", None),
        ("2026-03-02T10:00:00+19:00", dt.datetime(2026, 3, 1, 15, tzinfo=UTC)),
        ("2026-03-02T10:00:00.5-18:30", dt.datetime(2026, 3, 3, 4, 30, 0, 500000, tzinfo=UTC)),
        ("2026-03-02T10:00:00Z\n", None),
        ("123\n", None),
        (None, None),
    ]
    df = spark.createDataFrame([(c,) for c, _ in cases], "t string")
    got = [r.u for r in df.select(parse_sender_time("t").alias("u")).collect()]
    for (text, want), value in zip(cases, got):
        if want is None:
            assert value is None, text
        else:
            assert value.replace(tzinfo=UTC) == want, text


def test_status_decode_cases(spark):
    # Status bodies are made up for the test.
    bodies = [
        b'{"machine_name":"m1","last_status_change_time":"2026-03-02T10:00:01.123Z","status":"Healthy"}',
        b'{"machine_name":"m1","last_status_change_time":"2026-03-02T10:00:01+02:00","status":"Paused"}',
        b"{}",
        b'{"status":"Unhealthy"}',
        b"null",
        b"status changed",
        b'{"machine_name":"m1","last_status_change_time":"2026-03-02T10:00:01 at 123Z"}',
        b'{"machine_name":"m1","last_status_change_time":12345}',
        b"[]",
        None,
    ]
    df = spark.createDataFrame([(b,) for b in bodies], "body binary")
    rows = df.select(status_struct("body").alias("s")).select("s.*").collect()
    assert [r.decodes for r in rows] == [True, True, True, True, False, False, False, False, False, False]
    assert rows[0].last_status_change_time.replace(tzinfo=UTC) == dt.datetime(2026, 3, 2, 10, 0, 1, 123000, tzinfo=UTC)
    assert rows[1].last_status_change_time.replace(tzinfo=UTC) == dt.datetime(2026, 3, 2, 8, 0, 1, tzinfo=UTC)
    assert (rows[2].machine_name, rows[2].status) == (None, None)
    assert rows[3].status == "Unhealthy"


def test_encode_round_trip(spark):
    t = dt.datetime(2026, 3, 2, 10, 0, 1, 123456)
    # Names are made up for the test, with a quote, a backslash, a control character and non-ASCII text.
    names = ['dbnode-zürich-1', 'a"b\\c', "tab\there", " padded "]
    df = spark.createDataFrame([(n, t) for n in names], "machine_name string, event_time timestamp")
    bodies = df.select(heartbeat_body("machine_name", "event_time").alias("body"))
    back = bodies.select(heartbeat_struct("body").alias("h")).select("h.*").collect()
    assert [r.machine_name for r in back] == names
    assert all(r.machine_time == "2026-03-02T10:00:01.123456Z" for r in back)
    first = bodies.first().body
    assert bytes(first) == '{"machine_name":"dbnode-zürich-1","machine_time":"2026-03-02T10:00:01.123456Z"}'.encode()


def test_status_json_leaves_out_nulls_and_cuts_to_millis(spark):
    t = dt.datetime(2026, 3, 2, 10, 0, 1, 123999)
    df = spark.createDataFrame([("m1", t, "Healthy"), (None, t, "Unhealthy")], "machine_name string, change_time timestamp, status string")
    got = [r.b for r in df.select(status_json().alias("b")).collect()]
    assert got[0] == '{"machine_name":"m1","last_status_change_time":"2026-03-02T10:00:01.123Z","status":"Healthy"}'
    assert got[1] == '{"last_status_change_time":"2026-03-02T10:00:01.123Z","status":"Unhealthy"}'


def test_parse_iso_rejects_bad_offsets(spark):
    df = spark.createDataFrame([("2026-03-02T10:00:01+0100",), ("2026-03-02T10:00:01z",)], "t string")
    assert [r.u for r in df.select(parse_iso_instant("t").alias("u")).collect()] == [None, None]


def test_text_around_a_value_is_not_json(spark):
    # Made-up broken bodies.
    bad = [
        '{"machine_name":"m1"} trailing', '{"machine_name":"m1"}{"machine_name":"m2"}', "{'machine_name':'m1'}",
        '{"machine_name":NaN}', "[1] x", "42 x", '{"machine_name":"m1"},"w":{}',
    ]
    good = ['{"machine_name":"m1"}', ' {"machine_name" : "m1", "x": [1, {"y": null}]} ']
    df = spark.createDataFrame([(b.encode(),) for b in bad + good], "body binary")
    df = df.withColumn("machine_name", heartbeat_struct("body").getField("machine_name"))
    rows = df.select("machine_name", bad_beat_reason().alias("reason"), top_level_fields().alias("fields")).collect()
    assert [r.machine_name for r in rows] == [None] * len(bad) + ["m1"] * 2
    assert [r.reason for r in rows] == ["not_json"] * len(bad) + [None] * 2
    assert [r.fields for r in rows[: len(bad)]] == [None] * len(bad)
    assert not any(r.d for r in df.limit(len(bad)).select(status_struct("body").getField("decodes").alias("d")).collect())

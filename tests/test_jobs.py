"""Every table job against DuckDB SQL stating its expected result, on small and on odd tables."""

import math

import pytest

from pulsewatch.plans import archive, traffic
from tests.compare import duckdb_over, normalize, spark_rows

SCALES = ["odd", "sf0.001"]


@pytest.mark.parametrize("scale", SCALES)
def test_envelope_projection(spark, data_root, scale):
    base = f"{data_root}/{scale}"
    con = duckdb_over(base)
    got = spark_rows(archive.envelope_projection(spark, base))
    assert len(got) == con.execute("SELECT count(*) FROM beat_log").fetchone()[0]
    readable = got[got["body"].isna() | ~got["body"].fillna("").str.contains("\ufffd", regex=False)]
    want = con.execute(archive.ENVELOPE_PROJECTION_UTF8_SQL).df()
    cols = ["sequence_number", "enqueued_time", "body"]
    assert normalize(readable, cols) == normalize(want, cols)


def _exact_quantile(values, q):
    values = sorted(values)
    n = len(values)
    for i, v in enumerate(values):
        if i + 1 >= q * n:
            return v, i
    return values[-1], n - 1


def _within(values, got, q):
    values = sorted(values)
    n = len(values)
    want, rank = _exact_quantile(values, q)
    if math.isclose(got, want, rel_tol=0.1, abs_tol=1e-9):
        return True
    allowed = math.ceil(0.01 * n)
    return any(v == got and abs(i - rank) <= allowed for i, v in enumerate(values))


@pytest.mark.parametrize("scale", SCALES)
def test_approximate_gap_quantiles(spark, data_root, scale):
    base = f"{data_root}/{scale}"
    con = duckdb_over(base)
    from pulsewatch.plans.traffic import BEATS_SQL, GAPS_SQL

    gaps = con.execute(f"WITH {BEATS_SQL}, {GAPS_SQL} SELECT machine_name, gap FROM gaps").df()
    by = gaps.groupby("machine_name")["gap"].apply(list).to_dict()
    got = traffic.beat_gap_quantiles_approx(spark, base).collect()
    assert len(got) == len(by)
    for r in got:
        values = by[r.machine_name]
        assert r.gaps == len(values)
        for q, v in ((0.5, r.p50), (0.9, r.p90), (0.99, r.p99)):
            assert _within(values, v, q), (r.machine_name, q, v)


@pytest.mark.parametrize("scale", SCALES)
def test_approximate_skew_quantiles(spark, data_root, scale):
    base = f"{data_root}/{scale}"
    con = duckdb_over(base)
    from pulsewatch.plans.traffic import BEATS_SQL, SKEWS_SQL

    skews = con.execute(f"WITH {BEATS_SQL}, {SKEWS_SQL} SELECT machine_name, skew FROM skews").df()
    by = skews.groupby("machine_name")["skew"].apply(list).to_dict()
    got = traffic.clock_skew_quantiles_approx(spark, base).collect()
    assert len(got) == len(by)
    for r in got:
        values = by[r.machine_name]
        assert r.samples == len(values)
        for q, v in ((0.05, r.p05), (0.5, r.p50), (0.95, r.p95)):
            assert _within(values, v, q), (r.machine_name, q, v)

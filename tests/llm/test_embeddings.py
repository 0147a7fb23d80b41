"""Near-duplicate embeddings and hard negatives against brute force."""

import math

import numpy as np
import pytest
from pyspark.sql import functions as F

from pulsewatch.llm.hard_negatives import hard_negatives
from pulsewatch.llm.near_vectors import near_vectors

SCHEMA = "vec_id long, embedding array<float>, label int, node long, key string"


@pytest.fixture(scope="module")
def rows():
    """Made-up vectors: a large and a loose family, pairs near the threshold, copies and odd rows."""
    rng = np.random.default_rng(7)
    turn = lambda v, cos: cos * v + math.sqrt(1 - cos * cos) * (o := (r := rng.normal(size=v.size)) - (r @ v) * v) / np.linalg.norm(o)
    some = lambda n=48: (v := rng.normal(size=n)) / np.linalg.norm(v)
    a, b = some(), some()
    vectors = [(turn(a, 0.995), 1) for _ in range(150)] + [(turn(b, 0.97), 2) for _ in range(90)]
    for cos in (0.92, 0.928, 0.932, 0.94, 0.96):
        for _ in range(20):
            v = some()
            vectors += [(3 * v, 3), (turn(v, cos), 3), (v, 4)]
    vectors += [(a, 1), (a, 1), (a, 2), (some(5), 1), (np.zeros(48), 1), (np.array([]), 1), (b, None)]
    vectors += [(np.array([1.0, math.nan]), 1), (np.array([math.inf, 1.0]), 1)]
    rows = [(i, [float(x) for x in v], label, 1, "k") for i, (v, label) in enumerate(vectors)]
    return rows + [(1000, None, 1, 1, None), (1001, [None, 1.0], 1, 1, None), (None, rows[0][1], 1, 1, None), rows[5], rows[300]]


def usable(row):
    return row[2] is not None and row[1] and all(x is not None and math.isfinite(x) for x in row[1])


def test_near_vectors(spark, rows):
    units = [np.float32(r[1]).astype(float) if usable(r) and any(r[1]) else None for r in rows]
    units = [None if v is None else v / np.linalg.norm(v) for v in units]
    alike = lambda i, j: units[i] is not None and units[j] is not None and rows[i][2] == rows[j][2] and len(units[i]) == len(units[j]) and units[i] @ units[j] >= 0.93
    links = [{j for j in range(len(rows)) if i != j and alike(i, j)} for i in range(len(rows))]
    family = list(range(len(rows)))
    for i, others in enumerate(links):
        for j in others:
            family = [family[i] if f == family[j] else f for f in family] if family[i] != family[j] else family
    least = {f: min((rows[i][0] for i, g in enumerate(family) if f == g and rows[i][0] is not None), default=None) for f in family}
    want = sorted((str(r[0]), len(n), least[f], r[0] == least[f]) for r, n, f in zip(rows, links, family))
    found = near_vectors(spark.createDataFrame(rows, SCHEMA))
    assert sorted((str(r.vec_id), r.n_links, r.component_id, r.kept) for r in found.collect()) == want


def test_hard_negatives(spark, rows):
    own = {i: (i, r) for i, r in enumerate(rows) if usable(r) and r[0] is not None}
    whole = {i: np.floor(256 * np.float32(r[1]).astype(float)) for i, r in own.values()}
    want, anchors = [], {r[0]: i for i, r in own.values() if r[0] % 10 == 0}
    for name, a in anchors.items():
        others = [(-int(whole[a] @ whole[i]), r[0], r[2]) for i, r in own.values() if r[0] != name and len(whole[i]) == len(whole[a])]
        others.sort()
        for s, positive, _ in [o for o in others if o[2] == rows[a][2]][:5]:
            fit = [o for o in others if o[2] != rows[a][2] and -80 * s <= -100 * o[0] <= -100 * s][:5]
            want += [(name, positive, k + 1, o[1], -s, -o[0]) for k, o in enumerate(fit)]
    found = hard_negatives(spark.createDataFrame(rows, SCHEMA), F.col("vec_id") % 10 == 0)
    assert len(want) > 100
    assert sorted(map(tuple, found.collect())) == sorted(want)


def test_empty_tables(spark):
    none = spark.createDataFrame([], SCHEMA)
    assert near_vectors(none).count() == 0
    assert hard_negatives(none, F.lit(True)).count() == 0

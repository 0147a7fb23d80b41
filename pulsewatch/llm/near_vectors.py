"""Near-duplicate embeddings of one label, by cosine.

Candidates come from cross-polytope hashing: a vector is turned by fast
Hadamard rotations with random signs, and its hash value is the axis it then
lies closest to.  Vectors at a small angle mostly share that axis or one of the
next closest, so each vector is put into several buckets of every table.

A family of copies would fill whole buckets and make pairs with its square.
So vectors first gather around centres: each joins the first vector of one of
its buckets that lies within half the angle at which two vectors are linked.
Members of one group are then linked with each other without being compared,
and a bucket holds each group once.  Only groups whose angles allow links
between them are compared, in blocks of members.
"""

from collections.abc import Iterator
from itertools import product

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from pulsewatch.llm.graph import components
from pulsewatch.llm.tables import saved
from pulsewatch.llm.vectors import by_length, flat, is_finite, unit
from pulsewatch.llm.words import mix

# Hash tables, and the buckets of each table that a vector is put into.  On random pairs with a
# cosine of 0.93 in 64 dimensions this finds 99.9 % with up to four axes a bucket.
TABLES, PROBES = 8, 8
# Axes that are tried for each part of a bucket's name, closest first.
CLOSEST = 4
ROTATIONS = 3
# Members of a group that are compared at once with as many of another group.
BLOCK = 64
# Angles are rounded; within this of a bound, vectors are compared.
SLACK = 1e-6


def hadamard(rows: np.ndarray) -> np.ndarray:
    """The fast Walsh-Hadamard transform of each row; lengths are kept. Row lengths are powers of two."""
    n, width, half = *rows.shape, 1
    while half < width:
        pairs = rows.reshape(n, -1, 2, half)
        rows = np.stack([pairs[:, :, 0] + pairs[:, :, 1], pairs[:, :, 0] - pairs[:, :, 1]], axis=2).reshape(n, width)
        half *= 2
    return rows / np.sqrt(width)


def closest_axes(rows: np.ndarray, seed: int) -> tuple[np.ndarray, np.ndarray]:
    """The axes closest to each rotated row, and how much less each fits than the first."""
    width = rows.shape[1]
    for turn in range(ROTATIONS):
        bits = mix(np.arange(1, width + 1, dtype=np.uint64) + np.uint64((seed * ROTATIONS + turn + 1) << 32))
        rows = hadamard(rows * np.where(bits >> np.uint64(63), 1.0, -1.0))
    order = np.argsort(-np.abs(rows), axis=1, kind="stable")[:, :CLOSEST]
    fit = np.take_along_axis(rows, order, axis=1)
    return 2 * order + (fit > 0), np.abs(fit[:, :1]) - np.abs(fit)


def bucket_names(matrix: np.ndarray, parts: int) -> np.ndarray:
    """The buckets of each vector over all tables; a bucket's name is made of ``parts`` axes."""
    n, width = matrix.shape
    padded = np.zeros((n, max(2, 1 << (width - 1).bit_length())))
    padded[:, :width] = unit(matrix)
    ranks = np.array(list(product(range(min(CLOSEST, padded.shape[1])), repeat=parts)))
    ranks = ranks[ranks.sum(axis=1) <= CLOSEST]
    names = []
    for table in range(TABLES):
        name, loss = np.full((n, len(ranks)), table + 1, dtype=np.uint64), np.zeros((n, len(ranks)))
        for part in range(parts):
            axes, less = closest_axes(padded, table * parts + part)
            name = mix(name * np.uint64(0x9E3779B97F4A7C15) + axes[:, ranks[:, part]].astype(np.uint64))
            loss += less[:, ranks[:, part]]
        names.append(np.take_along_axis(name, np.argsort(loss, axis=1, kind="stable")[:, :PROBES], axis=1))
    return np.concatenate(names, axis=1)


def name_parts(vectors: int, width: int) -> int:
    """Axes in a bucket's name, so that there are more buckets than entries: unrelated vectors seldom meet."""
    axes, parts = 2 * max(2, width), 1
    while axes**parts < vectors * PROBES:
        parts += 1
    return parts


def buckets(nodes: DataFrame, parts: int) -> DataFrame:
    """One row for each vector and bucket: key, node."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ids, label = batch.column(0).to_numpy(), batch.column(1).to_numpy().view(np.uint64)
            for rows, matrix in by_length(batch.column(2)):
                own = mix(label[rows] + np.uint64(matrix.shape[1]))
                keys = mix(bucket_names(matrix, parts) ^ own[:, None])
                yield pa.record_batch([keys.reshape(-1).view(np.int64), np.repeat(ids[rows], keys.shape[1])], ["key", "node"])

    return nodes.select("node", F.xxhash64("label"), "vector").mapInArrow(run, "key long, node long")


def cosines(a: pa.Array, b: pa.Array) -> pa.Array:
    """Cosines of pairs of vectors; each pair has one length."""
    out = np.zeros(len(a))
    for (rows, x), (_, y) in zip(by_length(a), by_length(b)):
        out[rows] = np.einsum("ij,ij->i", unit(x), unit(y))
    return pa.array(out)


def angle(cos: Column) -> Column:
    return F.acos(F.least(F.greatest(cos, F.lit(-1.0)), F.lit(1.0)))


def compared(pairs: DataFrame, nodes: DataFrame) -> DataFrame:
    """The pairs (a, b) of nodes that have one label and length, with their ``cos``."""
    side = lambda k: nodes.select(F.col("node").alias(k), F.col("label").alias(f"{k}_label"), F.col("vector").alias(f"{k}_vector"))
    both = pairs.join(side("a"), "a").join(side("b"), "b")
    cosine = F.arrow_udf(cosines, "double")
    alike = (F.col("a_label") == F.col("b_label")) & (F.size("a_vector") == F.size("b_vector"))
    return both.where(alike).withColumn("cos", cosine("a_vector", "b_vector")).drop("a_label", "b_label", "a_vector", "b_vector")


def count_links(blocks: DataFrame, least: float) -> DataFrame:
    """Links between the members of two blocks: node, links, and once for each linked pair of groups a, b.

    ``blocks`` has a, b, and for each side the members' nodes, copies and
    vectors (back to back).
    """
    schema = "node long, links long, a long, b long"

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            a, b = batch.column("a").to_pylist(), batch.column("b").to_pylist()
            side = lambda k: (*flat(batch.column(f"{k}_vectors")), *(flat(batch.column(f"{k}_{c}"))[0].astype(np.int64) for c in ("nodes", "copies")), flat(batch.column(f"{k}_nodes"))[1])
            (x, x_at, x_nodes, x_copies, x_rows), (y, y_at, y_nodes, y_copies, y_rows) = map(side, "ab")
            nodes, links, pairs = [], [], []
            for i in range(len(a)):
                left, right = slice(x_rows[i], x_rows[i + 1]), slice(y_rows[i], y_rows[i + 1])
                one = unit(x[x_at[i] : x_at[i + 1]].reshape(left.stop - left.start, -1))
                other = unit(y[y_at[i] : y_at[i + 1]].reshape(right.stop - right.start, -1))
                near = one @ other.T >= least
                if near.any():
                    nodes += [x_nodes[left], y_nodes[right]]
                    links += [near @ y_copies[right], near.T @ x_copies[left]]
                    pairs.append((a[i], b[i]))
            if not pairs:
                continue
            nodes, links = np.concatenate(nodes), np.concatenate(links)
            found, n, m = links > 0, int((links > 0).sum()), len(pairs)
            own = [pa.concat_arrays([pa.array(v[found], pa.int64()), pa.nulls(m, pa.int64())]) for v in (nodes, links)]
            ends = [pa.concat_arrays([pa.nulls(n, pa.int64()), pa.array(v, pa.int64())]) for v in zip(*pairs)]
            yield pa.record_batch([*own, *ends], ["node", "links", "a", "b"])

    return blocks.mapInArrow(run, schema)


def near_vectors(vectors: DataFrame, least: float = 0.93) -> DataFrame:
    """Links between near-duplicate embeddings, one row per input row.

    ``vectors`` has vec_id, embedding and label.  Two rows are linked when
    their labels are equal and the cosine of their embeddings is ``least`` or
    more (0.5 at least).  Columns: vec_id, n_links (other rows linked
    directly), component_id (the smallest vec_id that links lead to, itself
    included) and kept (whether that is its own).

    Rows without a label, and vectors that are null, empty, zero or hold null
    or non-finite components, are linked with nothing; so are vectors of
    different lengths.  Repeated rows are linked.  A null vec_id never names
    a component, unless nothing else does.  Further columns are ignored.
    """
    if not 0.5 <= least < 1:
        raise ValueError("least must be from 0.5 to below 1")
    spark, reach = vectors.sparkSession, float(np.arccos(least))
    takes_part = F.col("label").isNotNull() & is_finite("embedding") & F.exists("embedding", lambda x: x != 0)
    # Equal vectors are one node.  Two hash values stand for its content.
    content = [F.xxhash64("label", "embedding"), F.xxhash64("embedding", F.lit(1), "label")]
    rows = vectors.select(F.col("vec_id").cast("long").alias("vec_id"), "embedding", "label", F.coalesce(takes_part, F.lit(False)).alias("usable"))
    rows = rows.select("*", *[F.when(F.col("usable"), c).alias(k) for k, c in zip(("h1", "h2"), content)])
    nodes = rows.where("usable").groupBy("h1", "h2").agg(F.min("vec_id").alias("smallest"), F.count("*").alias("copies"), F.first("label").alias("label"), F.first("embedding").alias("vector"))
    nodes = saved(nodes.withColumn("node", F.monotonically_increasing_id()), "vector-nodes")
    count, width = nodes.agg(F.count("*"), F.max(F.size("vector"))).first()

    # Groups around centres.
    keys = saved(buckets(nodes, name_parts(count, width or 1)), "vector-buckets")
    first = keys.groupBy("key").agg(F.min("node").alias("b"), F.count("*").alias("n")).where("n > 1").drop("n")
    shared = saved(keys.join(first, "key"), "vector-shared-buckets")
    tight = compared(shared.where("node <> b").select(F.col("node").alias("a"), "b").distinct(), nodes).where(F.col("cos") >= float(np.cos(reach / 2 - SLACK)))
    centres = tight.groupBy("a").agg(F.min(F.struct("b", "cos")).alias("c")).select(F.col("a").alias("node"), "c.b", "c.cos")
    members = nodes.join(centres, "node", "left").select("node", "copies", "smallest", F.coalesce("b", "node").alias("group"), F.coalesce(angle(F.col("cos")), F.lit(0.0)).alias("off"))
    members = saved(members, "vector-members")
    groups = saved(members.groupBy("group").agg(F.sum("copies").alias("weight"), F.count("*").alias("size"), F.min("smallest").alias("smallest"), F.max("off").alias("radius")), "vector-groups")

    # Groups that meet in a bucket and are close enough for links.
    cells = shared.select("key", "node").join(members.select("node", "group"), "node").select("key", "group").distinct()
    meeting = cells.toDF("key", "a").join(cells.toDF("key", "b"), "key").where("a < b").select("a", "b").distinct()
    radius = lambda k: groups.select(F.col("group").alias(k), F.col("radius").alias(f"{k}_radius"))
    close = compared(meeting, nodes).join(radius("a"), "a").join(radius("b"), "b")
    close = saved(close.where(angle(F.col("cos")) <= reach + SLACK + F.col("a_radius") + F.col("b_radius")).select("a", "b"), "vector-close-groups")

    # Compare their members block by block.
    wanted = close.select(F.explode(F.array("a", "b")).alias("group")).distinct().join(groups.select("group", "size"), "group")
    block = F.pmod(F.xxhash64("node"), F.ceil(F.col("size") / BLOCK))
    dealt = members.join(wanted, "group").select("group", block.alias("block"), "node", "copies").join(nodes.select("node", "vector"), "node")
    packed = dealt.groupBy("group", "block").agg(F.collect_list(F.struct("node", "copies", "vector")).alias("m"))
    side = lambda k: packed.select(F.col("group").alias(k), F.col("m.node").alias(f"{k}_nodes"), F.col("m.copies").alias(f"{k}_copies"), F.flatten("m.vector").alias(f"{k}_vectors"))
    found = saved(count_links(close.join(side("a"), "a").join(side("b"), "b"), least), "vector-links")

    linked = saved(components(found.where("a is not null").select("a", "b")), "vector-components")
    families = groups.join(linked.withColumnRenamed("node", "group"), "group", "left").withColumn("family", F.coalesce("component", "group"))
    least_ids = families.groupBy("family").agg(F.min("smallest").alias("component_id"))
    placed = families.join(least_ids, "family").select("group", "weight", "component_id")
    across = found.where("node is not null").groupBy("node").agg(F.sum("links").alias("links"))
    told = members.select("node", "group").join(placed, "group").join(across, "node", "left")
    told = nodes.select("node", "h1", "h2").join(told, "node").select("h1", "h2", (F.col("weight") - 1 + F.coalesce("links", F.lit(0))).alias("n_links"), "component_id")
    return rows.select("vec_id", "h1", "h2").join(told, ["h1", "h2"], "left").select(
        "vec_id",
        F.coalesce("n_links", F.lit(0)).cast("long").alias("n_links"),
        F.coalesce("component_id", "vec_id").alias("component_id"),
        F.coalesce("component_id", "vec_id").eqNullSafe(F.col("vec_id")).alias("kept"),
    )


def vector_families(spark: SparkSession, base_dir: str) -> DataFrame:
    """Near-duplicate families among all of ``embeddings``."""
    return near_vectors(spark.read.parquet(f"{base_dir}/embeddings.parquet"))

"""Near-duplicate documents by exact Jaccard similarity of word shingles.

Similar documents are put into groups, and a matrix of shingles against groups
says which shingles a group's documents use.  Two groups can only hold a
similar pair if they share one of the shingles that such a pair must share, so
the matrix needs just those, and only groups that pass are opened and compared
document by document.

1. Documents with a common least hash value are compared with the plainest of
   them, the one with the smallest share of rare shingles; those found similar
   form the groups.  However large a family of copies is, each copy is compared
   a few times, and with the text that most of the family derives from.
2. Of a document's n shingles, a similar one shares at least 85 % (at the
   default threshold), hence k of the first n - 0.85 n + k in any fixed order.
   Frequent shingles come last in that order, so common passages hardly ever
   make candidates.
3. A shingle's place in that order also bounds how many shingles two documents
   can share from there on.  The matrix keeps the loosest such bound of each
   group.  A copy too far from its family's plainest text has many rare
   shingles first, so its bound keeps the family's group closed.
4. Groups with k shingles in common within the bounds are opened: their
   documents of similar size are compared on the whole sets.
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pulsewatch.llm.graph import components
from pulsewatch.llm.repeats import among, pack, shard_count, unpack
from pulsewatch.llm.tables import document_mark, saved, small_or_plain, text_or_empty
from pulsewatch.llm.words import LOWER, cuts, mix, window_hashes, word_hashes

LEAST_HASHES = 4
# Shingles known to be frequent; the list only sets an order, so its bound never changes results.
FREQUENT_COUNT, MOST_FREQUENT = 8, 500_000
# The k above. Different sets with a similarity of 0.8 share four shingles at least.
SHARED_SHINGLES = 4
# Stands for a null doc_id in joins.
NO_ID = -(1 << 63)


def shingle_sets(text: pa.Array, width: int) -> list[np.ndarray]:
    """The distinct shingles of each text as sorted hashes; a text of fewer words has one, without words none."""
    sets = []
    for a, b in cuts(text):
        words, rows, _ = word_hashes(text.slice(a, b - a), LOWER)
        hashes, starts = window_hashes(words, rows, width)
        spans = np.searchsorted(starts, rows)
        for i in range(b - a):
            found = hashes[spans[i] : spans[i + 1]]
            if not len(found) and rows[i + 1] > rows[i]:
                short = words[rows[i] : rows[i + 1]]
                found = window_hashes(short, np.array([0, len(short)]), len(short))[0]
            sets.append(np.unique(found))
    return sets


def set_name(shingles: np.ndarray) -> int:
    """One number for a whole set; equal sets have equal names."""
    place = np.arange(1, len(shingles) + 1, dtype=np.uint64)
    return int(mix(np.array([np.sum(mix(shingles + place))], dtype=np.uint64)).view(np.int64)[0])


def describe(docs: DataFrame, width: int) -> DataFrame:
    """Facts of each document, and shingles that a batch holds repeatedly.

    Documents: doc_id, size, node (name of the set), least (hash minima).
    Shingles: shingle, count; the other columns are null.
    """
    schema = "doc_id long, size long, node long, least array<long>, shingle long, count long"
    seeds = mix(np.arange(101, 101 + LEAST_HASHES, dtype=np.uint64))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            names, sizes, least, held = [], [], [], []
            for s in shingle_sets(batch.column(1), width):
                sizes.append(len(s))
                names.append(set_name(s) if len(s) else None)
                least.append([int(mix(s ^ x).min().view(np.int64)) for x in seeds] if len(s) else [])
                held.append(s)
            keys, counts = np.unique(np.concatenate([np.zeros(0, dtype=np.uint64), *held]), return_counts=True)
            often = counts > 1
            n, m = len(names), int(often.sum())
            none = pa.nulls(m, pa.int64())
            yield pa.record_batch(
                [
                    pa.concat_arrays([batch.column(0), none]),
                    pa.concat_arrays([pa.array(sizes, pa.int64()), none]),
                    pa.concat_arrays([pa.array(names, pa.int64()), none]),
                    pa.concat_arrays([pa.array(least, pa.list_(pa.int64())), pa.nulls(m, pa.list_(pa.int64()))]),
                    pa.concat_arrays([pa.nulls(n, pa.int64()), pa.array(keys[often].view(np.int64))]),
                    pa.concat_arrays([pa.nulls(n, pa.int64()), pa.array(counts[often])]),
                ],
                schema.replace("array<long>", "").replace(" long", "").replace(" ", "").split(","),
            )

    return docs.mapInArrow(run, schema)


class Frequent:
    """The frequent shingles of a corpus, for asking which of a set's shingles are among them."""

    def __init__(self, shingles: np.ndarray):
        self.known = np.sort(shingles)
        self.maybe = np.zeros(1 << 22, dtype=bool)  # answers most questions without a search
        self.maybe[self.known & np.uint64(len(self.maybe) - 1)] = True

    def holds(self, shingles: np.ndarray) -> np.ndarray:
        found = self.maybe[shingles & np.uint64(len(self.maybe) - 1)]
        found[found] = among(shingles[found], self.known)
        return found


def rare_shares(docs: DataFrame, wanted: DataFrame, frequent: Broadcast, width: int) -> DataFrame:
    """The share of rare shingles in the sets of the documents in ``wanted`` (doc_id): node, rare."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known = Frequent(frequent.value)
        for batch in batches:
            sets = [s for s in shingle_sets(batch.column(0), width) if len(s)]
            rare = [1 - float(known.holds(s).mean()) for s in sets]
            yield pa.record_batch([pa.array(map(set_name, sets), pa.int64()), pa.array(rare, pa.float64())], ["node", "rare"])

    return docs.join(small_or_plain(wanted, 8), "doc_id", "left_semi").select("text").mapInArrow(run, "node long, rare double")


def _sets_of(docs: DataFrame, wanted: DataFrame, width: int) -> DataFrame:
    """Shingle sets of the documents in ``wanted`` (doc_id): node, size, shingles.

    Documents that share an id may give a set twice.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sets = {set_name(s): s for s in shingle_sets(batch.column(1), width) if len(s)}
            columns = [pa.array(list(sets), pa.int64()), pa.array([len(s) for s in sets.values()], pa.int64())]
            yield pa.record_batch([*columns, pa.array([pack(s) for s in sets.values()], pa.binary())], ["node", "size", "shingles"])

    chosen = docs.join(small_or_plain(wanted, 8), "doc_id", "left_semi").select("doc_id", "text")
    return chosen.mapInArrow(run, "node long, size long, shingles binary")


def compare_sets(pairs: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """The pairs (a, b) of set names whose sets are similar, compared element by element.

    ``sets`` has one row per set: node, size, shingles (packed).
    """

    @F.arrow_udf("long")
    def common(size_a: pa.Array, a: pa.Array, size_b: pa.Array, b: pa.Array) -> pa.Array:
        out, last, known = [], None, None
        for n, x, m, y in zip(size_a.to_pylist(), a.to_pylist(), size_b.to_pylist(), b.to_pylist()):
            if y != last:  # pairs come sorted by b, which many can share
                last, known = y, unpack(y, m)
            out.append(int(among(unpack(x, n), known).sum()))
        return pa.array(out, pa.int64())

    named = lambda k: sets.select(F.col("node").alias(k), F.col("size").alias(f"size_{k}"), F.col("shingles").alias(f"set_{k}"))
    both = pairs.join(named("a"), "a").join(named("b"), "b")
    shared = both.select("a", "b", "size_a", "size_b", common("size_a", "set_a", "size_b", "set_b").alias("shared"))
    return shared.where(100 * F.col("shared") >= percent * (F.col("size_a") + F.col("size_b") - F.col("shared"))).select("a", "b")


def similar_pairs(docs: DataFrame, nodes: DataFrame, pairs: DataFrame, width: int, percent: int) -> DataFrame:
    """The similar ones among ``pairs``; ``nodes`` names a document for each set."""
    pairs = saved(pairs, "near-copies-pairs")
    wanted = pairs.select(F.explode(F.array("a", "b")).alias("node")).distinct().join(nodes, "node").select("doc_id")
    sets = saved(_sets_of(docs, saved(wanted, "near-copies-wanted"), width), "near-copies-sets")
    return compare_sets(pairs, sets, percent)


def sizes_allow(a: str, b: str, percent: int):
    """Whether two sizes allow the similarity."""
    return 100 * F.least(a, b) >= percent * F.greatest(a, b)


def group_cells(keys: np.ndarray, groups: np.ndarray, rest: np.ndarray, size: np.ndarray) -> tuple[np.ndarray, ...]:
    """One entry per shingle and group, in this order, with the greatest ``rest`` and the least ``size``."""
    order = np.lexsort((groups, keys))
    keys, groups = keys[order], groups[order]
    heads = np.flatnonzero(np.concatenate([[True], (keys[1:] != keys[:-1]) | (groups[1:] != groups[:-1])]))
    return keys[heads], groups[heads], np.maximum.reduceat(rest[order], heads), np.minimum.reduceat(size[order], heads)


def matrix_rows(docs: DataFrame, groups: DataFrame, frequent: Broadcast, width: int, percent: int, shards: int) -> DataFrame:
    """The shingle-group matrix: per shard, packed shingles, the groups that use them, and bounds.

    A bound holds how many shingles a document of the group has from this one
    on (upper half), and the size of its smallest document (lower half).
    """
    schema = "shard int, size long, shingles binary, groups binary, bounds binary"

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known = Frequent(frequent.value)
        for batch in batches:
            parts = []
            for s, node, group in zip(shingle_sets(batch.column(0), width), batch.column(1).to_pylist(), batch.column(2).to_pylist()):
                if len(s):
                    late = known.holds(s)
                    first = len(s) - (percent * len(s) + 99) // 100 + SHARED_SHINGLES
                    keys = np.concatenate([s[~late][:first], s[late][: max(0, first - int((~late).sum()))]])
                    name = set_name(s)
                    owner = group if name == node else name
                    parts.append((keys, np.full(len(keys), owner), len(s) - np.arange(len(keys)), np.full(len(keys), len(s))))
            if not parts:
                continue
            keys, owners, rest, size = group_cells(*map(np.concatenate, zip(*parts)))
            bounds = rest << 32 | size
            shard = (keys % np.uint64(shards)).astype(np.int64)
            order = np.argsort(shard, kind="stable")
            starts = np.flatnonzero(np.diff(shard[order], prepend=-1))
            dealt = [order[a:b] for a, b in zip(starts, [*starts[1:], len(order)])]
            heads = [pa.array([int(shard[p[0]]) for p in dealt], pa.int32()), pa.array([len(p) for p in dealt], pa.int64())]
            packed = [pa.array([pack(x[p]) for p in dealt], pa.binary()) for x in (keys, owners, bounds)]
            yield pa.record_batch([*heads, *packed], ["shard", "size", "shingles", "groups", "bounds"])

    placed = docs.join(small_or_plain(groups, 24), "doc_id", "left").select("text", "node", "component")
    return placed.mapInArrow(run, schema)


def groups_to_open(matrix: DataFrame, percent: int) -> DataFrame:
    """Pairs of groups (g, h), g < h, that share ``SHARED_SHINGLES`` shingles of the matrix within their bounds."""

    def run(table: pa.Table) -> pa.Table:
        rows = table.to_pylist()
        keys = np.concatenate([unpack(r["shingles"], r["size"]) for r in rows])
        owners, bounds = (np.concatenate([unpack(r[c], r["size"], np.int64) for r in rows]) for c in ("groups", "bounds"))
        keys, owners, rest, size = group_cells(keys, owners, bounds >> 32, bounds & 0xFFFFFFFF)
        left, right, gap, at = [np.zeros(0, dtype=np.int64)], [np.zeros(0, dtype=np.int64)], 1, np.arange(len(keys))
        while len(at := at[at + gap < len(keys)]) and len(at := at[keys[at] == keys[at + gap]]):
            to = at + gap
            # What two documents can share if this is at most the SHARED_SHINGLES-th shingle that both have.
            most = SHARED_SHINGLES - 1 + np.minimum(rest[at], rest[to])
            near = (100 + percent) * most >= percent * (size[at] + size[to])
            left.append(owners[at[near]])
            right.append(owners[to[near]])
            gap += 1
        both = np.rec.fromarrays([np.concatenate(left), np.concatenate(right)], names="g,h")
        pairs, counts = np.unique(both, return_counts=True)
        return pa.table({"g": np.ascontiguousarray(pairs["g"]), "h": np.ascontiguousarray(pairs["h"]), "n": counts})

    shared = matrix.groupBy("shard").applyInArrow(run, "g long, h long, n long").groupBy("g", "h").agg(F.sum("n").alias("n"))
    return shared.where(F.col("n") >= SHARED_SHINGLES).select("g", "h")


def near_copies(docs: DataFrame, width: int = 4, percent: int = 85) -> DataFrame:
    """The near-duplicate family of every document, one row per input row.

    Texts are compared by their distinct shingles of ``width`` words, A-Z
    taken as a-z; a text with fewer words is one shingle.  Two documents are
    linked when their shared shingles are at least ``percent`` % of all they
    have; ``percent`` is 80 at least.  Columns: doc_id, n_shingles, component_id (the smallest doc_id
    that links lead to, itself included).

    Texts without words (null, empty, blank) are linked with nothing.
    Repeated rows are linked.  Further columns of ``docs`` are ignored.
    """
    if percent < 80:
        raise ValueError("percent must be 80 or more; less similar texts would be missed")
    spark, real = docs.sparkSession, lambda c: F.when(F.col(c) != NO_ID, F.col(c))
    owned = docs.select(F.coalesce(F.col("doc_id").cast("long"), F.lit(NO_ID)).alias("doc_id"), text_or_empty().alias("text"))
    described = saved(describe(owned, width), "near-copies-facts")
    facts = described.where("size is not null").drop("shingle", "count")
    nodes = facts.where("node is not null").groupBy("node").agg(F.min("doc_id").alias("doc_id"), F.min(real("doc_id")).alias("smallest"), F.first("size").alias("size"), F.first("least").alias("least"))
    nodes = saved(nodes, "near-copies-nodes")
    often = described.where("shingle is not null").groupBy("shingle").agg(F.sum("count").alias("count")).where(F.col("count") >= FREQUENT_COUNT)
    frequent = often.orderBy(F.desc("count"), "shingle").limit(MOST_FREQUENT).select("shingle").toArrow()
    frequent = spark.sparkContext.broadcast(frequent.column(0).to_numpy().view(np.uint64))

    # Groups: compare every set with the plainest one that has the same least hash value.
    ids = nodes.select("node", "doc_id")
    members = nodes.select("node", "size", F.posexplode("least"))
    shared = members.groupBy("pos", "col").agg(F.count("*").alias("n")).where("n > 1").drop("n")
    members = saved(members.join(shared, ["pos", "col"]), "near-copies-members")
    wanted = saved(members.select("node").distinct().join(ids, "node").select("doc_id"), "near-copies-wanted")
    rare = saved(rare_shares(owned, wanted, frequent, width).groupBy("node").agg(F.min("rare").alias("rare")), "near-copies-rare")
    firsts = members.join(rare, "node").groupBy("pos", "col").agg(F.min(F.struct("rare", "node", "size")).alias("first"))
    pairs = members.join(firsts, ["pos", "col"]).where(F.col("node") != F.col("first.node")).select("node", "size", "first.node", "first.size")
    pairs = pairs.toDF("a", "a_size", "b", "b_size").where(sizes_allow("a_size", "b_size", percent)).select("a", "b").distinct()
    links = saved(similar_pairs(owned, ids, pairs, width, percent), "near-copies-links")
    groups = saved(components(links).join(nodes.select("node", "doc_id", "size"), "node"), "near-copies-groups")

    # Open the groups that can hold a similar pair, and compare their members.
    matrix = matrix_rows(owned, groups.select("doc_id", "node", "component"), frequent, width, percent, shard_count(spark))
    open_groups = saved(groups_to_open(matrix, percent), "near-copies-open")
    grouped = nodes.join(groups.select("node", "component"), "node", "left").select(F.coalesce("component", "node").alias("group"), "node", "size")
    side = lambda g, k: grouped.toDF(g, k, f"{k}_size")
    opened = open_groups.join(side("g", "a"), "g").join(side("h", "b"), "h").where(sizes_allow("a_size", "b_size", percent)).select("a", "b").distinct()
    more = similar_pairs(owned, ids, opened, width, percent)
    families = saved(components(links.union(more)), "near-copies-families")
    first = nodes.join(families, "node").groupBy("component").agg(F.min("smallest").alias("component_id"))
    named = nodes.join(families.join(first, "component"), "node", "left").select("node", F.coalesce("component_id", "smallest").alias("component_id"))
    return facts.join(named, "node", "left").select(
        real("doc_id").alias("doc_id"),
        F.col("size").alias("n_shingles"),
        F.coalesce("component_id", real("doc_id")).alias("component_id"),
    )


def keep_one_per_family(docs: DataFrame, width: int = 5, percent: int = 80) -> DataFrame:
    """The document with the smallest ``doc_id`` of each near-duplicate family, with the columns of ``docs``.

    Null ids come last.  Of rows that agree in id and text one stays.
    Documents without words are families of their own.
    """
    marked = docs.withColumn("_mark", document_mark())
    ids = saved(marked.groupBy("_mark").agg(F.first("doc_id").alias("id"), F.count("*").alias("rows")), "family-marks")
    families = near_copies(marked.select(F.col("_mark").alias("doc_id"), "text"), width, percent).distinct()
    members = families.join(ids, F.col("doc_id") == F.col("_mark"))
    best = members.groupBy("component_id").agg(F.min(F.struct(F.col("id").isNull(), "id", "_mark", "rows")).alias("best"))
    best = saved(best.select("best._mark", "best.rows"), "family-heads")
    chosen = lambda rows: marked.join(small_or_plain(saved(best.where(rows).select("_mark"), "family-kept"), 8), "_mark", "left_semi")
    return chosen("rows = 1").union(chosen("rows > 1").dropDuplicates(["_mark"])).select(*docs.columns)


def document_families(spark: SparkSession, base_dir: str) -> DataFrame:
    """Near-duplicate families among all of ``documents``."""
    return near_copies(spark.read.parquet(f"{base_dir}/documents.parquet"))

"""Hard negatives for contrastive training: rows of other labels that score almost as high as a positive.

Scores are inner products of vectors in whole numbers, so they are exact and
ties are real ties.  The anchors of a table are set against all its rows.

Anchors form spanning trees of short edges that start at the zero vector, whose
scores are all 0.  By the Cauchy-Schwarz inequality, a row's score with an
anchor differs from its score with the parent by at most the length of the edge
times the length of the row.  So a parent's scores bound its children's, and
only rows whose bounds reach into an anchor's window are scored with it.

Each task keeps the best rows of every anchor while it reads its part of the
table and hands them on at its end.  Anchors are taken in parts of bounded
size; each part reads the table twice: for the positives, whose scores set the
windows, and for the negatives.
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from pulsewatch.llm.tables import saved
from pulsewatch.llm.vectors import by_length, is_finite

# Memory for the anchors that are set against the table at once, and anchors in one tree.
PART_BYTES, TREE_SIZE = 16 << 20, 256
# Components are held to this after scaling; scores then stay exact in vectors of up to 8192 components.
LARGEST = 1 << 20
RESULT = "anchor_id long, positive_id long, rank int, negative_id long, positive_score long, negative_score long"
# Rounding of distances never closes a window wrongly.
SLACK = 1e-3


def whole_numbers(matrix: np.ndarray, scale: int) -> np.ndarray:
    return np.clip(np.floor(scale * matrix), -LARGEST, LARGEST)


def spanning_tree(points: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The shortest tree over the points and the zero vector, from there on: order, parents (-1 for zero), edges."""
    n = len(points)
    edge, parent, waiting = np.linalg.norm(points, axis=1), np.full(n, -1), np.ones(n, dtype=bool)
    order, parents, edges = [], [], []
    for _ in range(n):
        new = int(np.argmin(np.where(waiting, edge, np.inf)))
        waiting[new] = False
        order.append(new)
        parents.append(parent[new])
        edges.append(edge[new])
        apart = np.linalg.norm(points - points[new], axis=1)
        nearer = waiting & (apart < edge)
        edge[nearer], parent[nearer] = apart[nearer], new
    return np.array(order), np.array(parents), np.array(edges)


def anchor_trees(anchors: DataFrame, scale: int) -> DataFrame:
    """The anchors of each part in trees of one label and length: part, tree, place, vec_id, label, vector, parent, edge.

    ``parent`` is a place in the same tree, -1 for the zero vector.  Anchors
    with the same largest components come into the same tree.
    """

    def run(group: pa.Table) -> pa.Table:
        group, out = group.combine_chunks(), []
        ids, labels, part = group["vec_id"].to_numpy(), group["label"].to_numpy(), group["part"][0].as_py()
        for rows, matrix in by_length(group["embedding"].chunk(0)):
            points = whole_numbers(matrix, scale)
            axes = np.argsort(-np.abs(points), axis=1, kind="stable")[:, :3]
            order = np.lexsort((ids[rows], *axes.T[::-1], labels[rows]))
            rows, points = rows[order], points[order]
            starts = np.flatnonzero(np.diff(labels[rows], prepend=np.nan))
            for a, b in zip(starts, [*starts[1:], len(rows)]):
                for first in range(a, b, TREE_SIZE):
                    chosen = slice(first, min(first + TREE_SIZE, b))
                    order, parents, edges = spanning_tree(points[chosen])
                    places = np.concatenate([np.argsort(order), [-1]])
                    own = rows[chosen][order]
                    vectors = pa.array(list(points[chosen][order]), pa.list_(pa.float64()))
                    head = [np.full(len(own), part), np.full(len(own), int(own.min())), np.arange(len(own)), ids[own], labels[own]]
                    out.append(pa.table([*map(pa.array, head), vectors, places[parents], edges], names))
        return pa.concat_tables(out).cast(pa.schema(kinds))

    kinds = {"part": pa.int64(), "tree": pa.int64(), "place": pa.int64(), "vec_id": pa.int64(), "label": pa.int64(), "vector": pa.list_(pa.float64()), "parent": pa.int64(), "edge": pa.float64()}
    names = list(kinds)
    schema = "part long, tree long, place long, vec_id long, label long, vector array<double>, parent long, edge double"
    return anchors.groupBy("part").applyInArrow(run, schema)


class Best:
    """The best rows of one anchor so far, for each of its windows of scores."""

    def __init__(self, windows: np.ndarray, keep: int):
        self.windows, self.keep = windows.copy(), keep  # lowest and highest score; the lowest rises
        self.found = [(np.zeros(0), np.zeros(0, dtype=np.int64)) for _ in windows]
        self.reach()

    def reach(self) -> None:
        self.low, self.high = self.windows[:, 0].min(initial=np.inf), self.windows[:, 1].max(initial=-np.inf)

    def offer(self, scores: np.ndarray, ids: np.ndarray) -> None:
        inside = (scores >= self.low) & (scores <= self.high)
        scores, ids = scores[inside], ids[inside]
        for i, (low, high) in enumerate(self.windows if len(ids) else []):
            new = (scores >= low) & (scores <= high)
            if new.any():
                s, v = np.concatenate([self.found[i][0], scores[new]]), np.concatenate([self.found[i][1], ids[new]])
                first = np.lexsort((v, -s))[: self.keep]
                self.found[i] = s[first], v[first]
                if len(first) == self.keep:
                    self.windows[i, 0] = s[first[-1]]
        self.reach()


def score_tree(tree: dict, best: list[Best], rows: np.ndarray, ids: np.ndarray, fits: np.ndarray) -> None:
    """Offer the rows that fit to each anchor of a tree whose windows their bounds reach."""
    size, n = len(tree["ids"]), len(rows)
    length = np.sqrt(np.einsum("ij,ij->i", rows, rows))
    low, high = np.zeros((size + 1, n)), np.zeros((size + 1, n))  # the last is the zero vector
    for i in range(size):
        off = tree["edge"][i] * length + SLACK
        np.subtract(low[tree["parent"][i]], off, out=low[i])
        np.add(high[tree["parent"][i]], off, out=high[i])
        reached = np.flatnonzero(fits & (high[i] >= best[i].low) & (low[i] <= best[i].high))
        if len(reached):
            anchor = tree["vectors"][i]
            scores = (rows @ anchor)[reached] if 8 * len(reached) > n else rows[reached] @ anchor
            low[i, reached] = high[i, reached] = scores
            other = ids[reached] != tree["ids"][i]
            best[i].offer(scores[other], ids[reached][other])


def best_rows(rows: DataFrame, trees: list[dict], same_label: bool, keep: int, scale: int) -> DataFrame:
    """For each anchor and window the ``keep`` best rows of its own label, or of others: anchor, slot, id, score, rank.

    Higher scores come first, ties by smaller id.
    """
    shared = rows.sparkSession.sparkContext.broadcast(trees)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        trees = shared.value
        best = [[Best(w, keep) for w in tree["windows"]] for tree in trees]
        for batch in batches:
            ids, labels = batch.column(0).to_numpy(), batch.column(1).to_numpy()
            for chosen, matrix in by_length(batch.column(2)):
                points = whole_numbers(matrix, scale)
                for tree, own in zip(trees, best):
                    fits = (labels[chosen] == tree["label"]) == same_label
                    if tree["vectors"].shape[1] == points.shape[1] and fits.any():
                        score_tree(tree, own, points, ids[chosen], fits)
        for tree, own in zip(trees, best):
            found = [(a, slot, v, s) for a, b in zip(tree["ids"].tolist(), own) for slot, (s, v) in enumerate(b.found) if len(v)]
            if found:
                each = [len(f[2]) for f in found]
                columns = [np.repeat([f[0] for f in found], each), np.repeat([f[1] for f in found], each), *(np.concatenate([f[k] for f in found]).astype(np.int64) for k in (2, 3))]
                yield pa.record_batch([pa.array(c, pa.int64()) for c in columns], ["anchor", "slot", "id", "score"])

    found = rows.select("vec_id", "label", "embedding").mapInArrow(run, "anchor long, slot long, id long, score long")
    place = F.row_number().over(Window.partitionBy("anchor", "slot").orderBy(F.desc("score"), "id"))
    return found.withColumn("rank", place).where(F.col("rank") <= keep)


def read_trees(table: DataFrame) -> list[dict]:
    """One part of ``anchor_trees`` as arrays, tree by tree."""
    table = table.orderBy("tree", "place").toArrow().combine_chunks()
    tree = table["tree"].to_numpy()
    starts = np.flatnonzero(np.diff(tree, prepend=-1))
    trees = []
    for a, b in zip(starts, [*starts[1:], len(tree)]):
        own = table.slice(a, b - a)
        vectors = own["vector"].combine_chunks().flatten().to_numpy().reshape(b - a, -1)
        trees.append({"ids": own["vec_id"].to_numpy(), "label": own["label"][0].as_py(), "vectors": vectors, "parent": own["parent"].to_numpy(), "edge": own["edge"].to_numpy()})
    return trees


def hard_negatives(vectors: DataFrame, is_anchor: Column, positives: int = 5, negatives: int = 5, percent: int = 80, scale: int = 256) -> DataFrame:
    """Hard negatives of each anchor and positive: anchor_id, positive_id, rank, negative_id, positive_score, negative_score.

    ``vectors`` has vec_id, embedding and a whole-number label.  Components x
    count as floor(``scale`` * x), and two rows score their inner product.
    The positives of an anchor are its ``positives`` best other rows of its
    label.  For each, the ``negatives`` best rows of other labels that score
    from ``percent`` % of the positive's score up to that score are returned;
    ``rank`` starts at 1.  Higher scores come first, ties by smaller vec_id.

    Rows without a vec_id or label, and vectors that are null, empty or hold
    null or non-finite components, take no part; neither do rows of another
    length than the anchor.  Rows that share the anchor's vec_id are not its
    partners; among anchors with one vec_id the least label and vector counts.
    Repeated rows are partners of their own.  Further columns are ignored.
    """
    spark = vectors.sparkSession
    rows = vectors.where(is_finite("embedding") & (F.size("embedding") > 0) & F.col("label").isNotNull() & F.col("vec_id").isNotNull())
    anchors = rows.where(is_anchor).select(F.col("vec_id").cast("long").alias("vec_id"), F.col("label").cast("long").alias("label"), "embedding")
    anchors = saved(anchors.groupBy("vec_id").agg(F.min(F.struct("label", "embedding")).alias("a")).select("vec_id", "a.*"), "anchors")
    rows = rows.select(F.col("vec_id").cast("long").alias("vec_id"), F.col("label").cast("long").alias("label"), "embedding")
    size = 8 * (anchors.agg(F.sum(F.size("embedding"))).first()[0] or 0)
    parts = -(-size // PART_BYTES)
    trees = saved(anchor_trees(anchors.withColumn("part", F.pmod(F.xxhash64("vec_id"), F.lit(max(1, parts)))), scale), "anchor-trees")
    mined = spark.createDataFrame([], RESULT)
    for part in range(parts):
        own = read_trees(trees.where(F.col("part") == part))
        for tree in own:
            tree["windows"] = np.tile([-np.inf, np.inf], (len(tree["ids"]), 1, 1))
        first = saved(best_rows(rows, own, True, positives, scale).select("anchor", "rank", "id", "score"), "positives")
        found = first.toArrow()
        scores = dict(zip(zip(found["anchor"].to_pylist(), found["rank"].to_pylist()), found["score"].to_pylist()))
        window = lambda s: (np.inf, -np.inf) if s is None else (-(-percent * s // 100), s)
        for tree in own:
            tree["windows"] = np.array([[window(scores.get((a, k))) for k in range(1, positives + 1)] for a in tree["ids"].tolist()], dtype=float)
        last = best_rows(rows, own, False, negatives, scale).select("anchor", (F.col("slot") + 1).alias("place"), "rank", F.col("id").alias("negative_id"), F.col("score").alias("negative_score"))
        of = first.select("anchor", F.col("rank").alias("place"), F.col("id").alias("positive_id"), F.col("score").alias("positive_score"))
        both = last.join(of, ["anchor", "place"]).withColumnRenamed("anchor", "anchor_id")
        mined = mined.union(saved(both.select(*mined.columns), "negatives"))
    return mined

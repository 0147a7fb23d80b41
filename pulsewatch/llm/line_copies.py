"""Removing lines that are nearly equal to an earlier line anywhere in the corpus.

An exact set-similarity join over lines.  A line is its set of words, ordered
by rarity.  Similar lines must share a word among the first few in that order,
and the word's places in both lines, the lines' lengths and 64-bit signatures
of their words bound how much they can share.  Pairs within these bounds are
compared in full, and of two similar lines the later one goes.

Families of similar lines can be large.  Most members are settled by comparing
them with the earliest line that has the same least word hash; settled lines
only serve as earlier partners for the others.
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from pulsewatch.llm.graph import components
from pulsewatch.llm.near_copies import NO_ID, compare_sets, sizes_allow
from pulsewatch.llm.repeats import pack, shard_count, unpack
from pulsewatch.llm.tables import document_mark, let, saved, small_or_plain, text_or_empty, word_count
from pulsewatch.llm.words import cuts, mix, text_bytes, word_hashes

# Smaller sets are similar only when equal, so they are grouped but never compared.
LEAST_COMPARED = 4
# Words whose frequency is known; the list only sets an order, so its bound never changes results.
FREQUENT_COUNT, MOST_FREQUENT = 4, 500_000
SEEDS = mix(np.arange(7, 9, dtype=np.uint64))


def line_sets(text: pa.Array):
    """The distinct words of each line that has any.

    Returns the words' hashes (in order within a line), line offsets, and each
    line's row, number in its text (0-based) and name (equal sets, equal names).
    """
    data, row_bytes = text_bytes(text)
    words, rows, where = word_hashes(text)
    ends = np.flatnonzero(data == 10)
    row = np.repeat(np.arange(len(rows) - 1), np.diff(rows))
    number = np.searchsorted(ends, where) - np.searchsorted(ends, row_bytes)[row]
    new = np.ones(len(words), dtype=bool)
    new[1:] = (row[1:] != row[:-1]) | (number[1:] != number[:-1])
    heads = np.flatnonzero(new)
    row, number = row[heads], number[heads]
    # Sort by line and word in one number; only words that agree in its bits need the slower sort.
    line = np.cumsum(new).astype(np.uint64)
    key = line << np.uint64(40) | words >> np.uint64(24)
    order = np.argsort(key)
    if ((key[order][1:] == key[order][:-1]) & (words[order][1:] != words[order][:-1])).any():
        order = np.lexsort((words, line))
    words = words[order]
    fresh = new.copy()
    fresh[1:] |= words[1:] != words[:-1]
    words, offsets = words[fresh], np.flatnonzero(new[fresh])
    names = mix(np.add.reduceat(mix(words), offsets)) if len(words) else words
    return words, np.append(offsets, len(words)), row, number, names.view(np.int64)


def describe_lines(docs: DataFrame) -> DataFrame:
    """Facts of each line, and words that a partition holds repeatedly.

    Lines: doc_id, mark, line, node (name of the word set), size, least_0,
    least_1.  Words: word, count; the other columns are null.
    """
    names = "doc_id mark line node size least_0 least_1 word count".split()

    def table(columns: list, first: int, rows: int) -> pa.RecordBatch:
        missing = [pa.nulls(rows, pa.int64())] * len(names)
        missing[first : first + len(columns)] = [x if isinstance(x, pa.Array) else pa.array(x) for x in columns]
        return pa.record_batch(missing, names)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        seen = np.zeros(0, dtype=np.uint64), np.zeros(0, dtype=np.int64)
        for batch in batches:
            for a, b in cuts(batch.column(2)):
                part = batch.slice(a, b - a)
                words, offsets, row, number, node = line_sets(part.column(2))
                least = [np.minimum.reduceat(mix(words ^ s), offsets[:-1]).view(np.int64) if len(node) else node for s in SEEDS]
                owner = [part.column(c).take(pa.array(row)) for c in (0, 1)]
                yield table([*owner, number, node, np.diff(offsets), *least], 0, len(node))
                found, counts = np.unique(words, return_counts=True)
                keys, which = np.unique(np.concatenate([seen[0], found]), return_inverse=True)
                seen = keys, np.bincount(which, np.concatenate([seen[1], counts])).astype(np.int64)
        often = seen[1] > 1
        yield table([seen[0][often].view(np.int64), seen[1][often]], 7, int(often.sum()))

    return docs.select("doc_id", "mark", "text").mapInArrow(run, ", ".join(f"{n} long" for n in names))


def signatures(words: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """64 bits for each set, of which every word flips one.

    Two sets differ in at least as many words as their signatures do in bits.
    """
    return np.bitwise_xor.reduceat(np.uint64(1) << (mix(words) >> np.uint64(58)), offsets[:-1]) if len(words) else words


def _wanted_sets(docs: DataFrame, wanted: DataFrame) -> DataFrame:
    """Word sets of the lines in ``wanted`` (mark, line, node): node, size, shingles (packed)."""

    @F.arrow_udf("binary")
    def packed(text: pa.Array) -> pa.Array:
        words, offsets, *_ = line_sets(text)
        return pa.array([pack(words[a:b]) for a, b in zip(offsets, offsets[1:])], pa.binary())

    asked = wanted.groupBy("mark").agg(F.collect_list(F.struct("line", "node", "size")).alias("asked"))
    chosen = docs.join(small_or_plain(saved(asked, "lines-wanted"), 64, "asked"), "mark")
    lines = let(F.split("text", "\n"), lambda x: F.transform("asked", lambda a: a.withField("text", F.get(x, a["line"].cast("int")))))
    return chosen.select(F.inline(lines)).select("node", "size", packed("text").alias("shingles"))


def _similar_lines(docs: DataFrame, nodes: DataFrame, pairs: DataFrame, percent: int) -> DataFrame:
    """The similar ones among the pairs (a, b) of sets."""
    pairs = saved(pairs, "lines-pairs")
    wanted = pairs.select(F.explode(F.array("a", "b")).alias("node")).distinct().join(nodes, "node")
    sets = saved(_wanted_sets(docs, wanted.select("place.mark", "place.line", "node", "size")).dropDuplicates(["node"]), "lines-sets")
    return compare_sets(pairs, sets, percent)


def _meetings(at: np.ndarray, first: np.ndarray, end: np.ndarray) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Each place ``at`` with every place from its ``first`` to before its ``end``, a bounded array at a time."""
    while len(left := np.flatnonzero(first < end)):
        at, first, end = at[left], first[left], end[left]
        yield at, first
        first = first + 1


def candidate_pairs(docs: DataFrame, known: DataFrame, frequent: tuple[np.ndarray, np.ndarray], percent: int, shards: int, classes: bool) -> DataFrame:
    """Pairs (a, b) of sets that may be similar and whose comparison can still tell something.

    ``known`` has what is known of each document's sets (mark, sets: node,
    class, done).  A set is done once a similar earlier one is found, and needs
    no further partner.  With ``classes``, sets of different classes are
    paired even if both are done.  ``frequent`` has the known words in order
    and their ranks, most frequent last.
    """
    shared = docs.sparkSession.sparkContext.broadcast(frequent)
    columns = ["words", "nodes", "places", "signs", "ids", "classes"]
    schema = "shard int, size long, " + ", ".join(f"{c} binary" for c in columns)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        listed, ranks = shared.value
        for batch in batches:
            for a, b in cuts(batch.column(0)):
                part = batch.slice(a, b - a)
                words, offsets, row, _, node = line_sets(part.column(0))
                if not len(node):
                    continue
                size = np.diff(offsets)
                line = np.repeat(np.arange(len(size)), size)
                at = np.minimum(np.searchsorted(listed, words), len(listed) - 1)
                rank = np.where(listed[at] == words, ranks[at], 0)
                order = np.argsort(line << 20 | rank, kind="stable")  # rarest first, then by hash
                place = np.arange(len(words)) - offsets[line]
                # Of similar sets, each has a word of the other among so many of its first.
                used = np.where(size < LEAST_COMPARED, 0, size - (percent * size + 99) // 100 + 1)
                first = place < used[line]
                told = part.column(1).flatten()
                names, kinds, done = (told.field(k).to_numpy(zero_copy_only=False) for k in range(3))
                by = np.argsort(names, kind="stable")
                names, kinds, done = (np.append(x[by], x.dtype.type(0)) for x in (names, kinds, done.astype(bool)))
                at = np.searchsorted(names[:-1], node)
                found = (names[at] == node) & (at < len(names) - 1)
                kind = np.where(found, kinds[at], node) if classes else np.zeros_like(node)
                ids = part.column(2).fill_null(NO_ID).to_numpy()[row]
                keys, line, place = words[order][first] & np.uint64(0xFFFFFFFF), line[first], place[first]
                info = size[line] << 32 | place << 1 | (found & done[at])[line]
                # Mostly zeros, which take no room when packed.
                values = keys, node[line], info, signatures(words, offsets)[line], ids[line], (kind ^ node if classes else kind)[line]
                shard = (keys % np.uint64(shards)).astype(np.int64)
                by = np.argsort(shard, kind="stable")
                starts = np.flatnonzero(np.diff(shard[by], prepend=-1))
                rows = [by[i:j] for i, j in zip(starts, [*starts[1:], len(by)])]
                heads = [pa.array([int(shard[r[0]]) for r in rows], pa.int32()), pa.array([len(r) for r in rows], pa.int64())]
                packed = [pa.array([pack(x[r]) for r in rows], pa.binary()) for x in values]
                yield pa.record_batch([*heads, *packed], ["shard", "size", *columns])

    def match(table: pa.Table) -> pa.Table:
        rows = table.to_pylist()
        read = lambda c, kind: np.concatenate([unpack(r[c], r["size"], kind) for r in rows])
        keys, nodes, info, ids, kinds = (read(c, np.int64) for c in ("words", "nodes", "places", "ids", "classes"))
        signs = read("signs", np.uint64)
        kinds = kinds ^ nodes if classes else kinds
        done = info & 1
        order = np.lexsort((ids, nodes, done, kinds, keys))  # a set's first document comes first
        keys, nodes, kinds = keys[order], nodes[order], kinds[order]
        fresh = np.concatenate([[True], (keys[1:] != keys[:-1]) | (nodes[1:] != nodes[:-1])])
        keys, nodes, kinds = keys[fresh], nodes[fresh], kinds[fresh]
        info, ids, signs, done = (x[order][fresh] for x in (info, ids, signs, done.astype(bool)))
        size, rest = info >> 32, (info >> 32) - ((info & 0xFFFFFFFF) >> 1)

        def ends(new: np.ndarray) -> np.ndarray:
            heads = np.flatnonzero(np.concatenate([[True], new]))
            return np.repeat(np.append(heads[1:], len(keys)), np.diff(heads, append=len(keys)))

        key_end = ends(keys[1:] != keys[:-1])
        kind_end = ends((keys[1:] != keys[:-1]) | (kinds[1:] != kinds[:-1]))
        found = [np.zeros((0, 2), dtype=np.int64)]

        def keep(at: np.ndarray, to: np.ndarray) -> None:
            both = size[at] + size[to]
            # What both can share if this is the first word that they have in common.
            near = (100 + percent) * np.minimum(rest[at], rest[to]) >= percent * both
            at, to, both = at[near], to[near], both[near]
            near = (100 + percent) * np.bitwise_count(signs[at] ^ signs[to]).astype(np.int64) <= (100 - percent) * both
            pair = np.stack([nodes[at[near]], nodes[to[near]]], axis=1)
            found.append(np.sort(pair, axis=1))

        open_sets = np.flatnonzero(~done)
        for at, to in _meetings(open_sets, open_sets + 1, kind_end[open_sets]):
            useful = ~done[to] | (ids[to] <= ids[at])  # only an earlier set can settle this one
            keep(at[useful], to[useful])
        for at, to in _meetings(np.arange(len(keys)), kind_end, key_end):
            keep(at, to)
        pairs = np.unique(np.concatenate(found).view("i8,i8"))
        return pa.table({"a": pairs["f0"].copy(), "b": pairs["f1"].copy()})

    told = docs.join(small_or_plain(saved(known, "lines-known"), 64, "sets"), "mark", "left").select("text", "sets", "doc_id")
    return told.mapInArrow(run, schema).groupBy("shard").applyInArrow(match, "a long, b long").distinct()


def corpus_lines(docs: DataFrame) -> tuple[DataFrame, DataFrame, DataFrame, tuple[np.ndarray, np.ndarray]]:
    """Documents with their marks, facts of each line, one row per word set, and the frequent words with their ranks."""
    owned = docs.select(F.col("doc_id").cast("long"), document_mark().alias("mark"), text_or_empty().alias("text"))
    described = saved(describe_lines(owned), "lines-facts")
    facts = described.where("node is not null").drop("word", "count")
    often = described.where("word is not null").groupBy("word").agg(F.sum("count").alias("count")).where(F.col("count") >= FREQUENT_COUNT)
    often = often.orderBy(F.desc("count"), "word").limit(MOST_FREQUENT).toArrow()
    words = np.append(often.column(0).to_numpy().view(np.uint64), np.uint64(0))
    frequent = np.sort(words), (len(words) - np.arange(len(words)))[np.argsort(words)]
    place = F.struct("doc_id", "mark", "line").alias("place")
    nodes = facts.groupBy("node").agg(F.min(place).alias("place"), *[F.first(c).alias(c) for c in ("size", "least_0", "least_1")])
    return owned, facts, saved(nodes, "lines-nodes"), frequent


def similar_lines(docs: DataFrame, percent: int, classes: bool) -> tuple[DataFrame, DataFrame, DataFrame, DataFrame]:
    """Documents, facts of their lines, word sets with an earlier similar one, and the links found.

    Every set that has a similar earlier one gets at least one such link.  With
    ``classes``, links also connect all sets that similarity connects.  Not
    every similar pair is listed, as their number grows with the square of a family.

    Sets: node, place (where it is first), earlier (where a similar set is first, or null).
    """
    if percent < 80:
        raise ValueError("percent must be 80 or more; less similar lines would be missed")
    owned, facts, nodes, frequent = corpus_lines(docs)
    least = F.posexplode(F.array(*[f"least_{k}" for k in range(len(SEEDS))]))
    members = nodes.where(F.col("size") >= LEAST_COMPARED).select("node", "place", "size", least)
    firsts = members.groupBy("pos", "col").agg(F.min(F.struct("place", "node", "size")).alias("first"), F.count("*").alias("n")).where("n > 1")
    pairs = members.join(firsts, ["pos", "col"]).where(F.col("node") != F.col("first.node"))
    pairs = pairs.select(F.col("node").alias("a"), F.col("size").alias("a_size"), F.col("first.node").alias("b"), F.col("first.size").alias("b_size"))
    pairs = pairs.where(sizes_allow("a_size", "b_size", percent)).select("a", "b").distinct()
    links = saved(_similar_lines(owned, nodes, pairs, percent), "lines-links")

    known = links.select(F.col("a").alias("node"), F.lit(True).alias("done")).distinct()
    if classes:
        known = components(links).join(known, "node", "left").select("node", "component", F.coalesce("done", F.lit(False)).alias("done"))
    else:
        known = known.select("node", F.lit(0).cast("long").alias("component"), "done")
    by_doc = facts.join(known, "node").groupBy("mark").agg(F.collect_set(F.struct("node", "component", "done")).alias("sets"))
    maybe = candidate_pairs(owned, by_doc, frequent, percent, shard_count(docs.sparkSession), classes)
    links = saved(links.union(_similar_lines(owned, nodes, maybe, percent)), "lines-links")

    side = lambda k: nodes.select(F.col("node").alias(k), F.col("place").alias(f"{k}_place"))
    placed = links.join(side("a"), "a").join(side("b"), "b")
    later = F.when(F.col("a_place") < F.col("b_place"), F.col("b")).otherwise(F.col("a"))
    earlier = placed.groupBy(later.alias("node")).agg(F.min(F.least("a_place", "b_place")).alias("earlier"))
    return owned, facts, nodes.select("node", "place").join(earlier, "node", "left"), links


def _is_first() -> Column:
    """Whether this line is where its word set is first, and no earlier set is similar."""
    return F.col("earlier").isNull() & F.col("place").eqNullSafe(F.struct("doc_id", "mark", "line"))


def repeated_lines(docs: DataFrame, percent: int = 80) -> DataFrame:
    """Which lines of each document have a similar line before them: doc_id, mark, n_lines, repeated.

    Lines come in the order of ``doc_id`` (nulls first), then of their place
    in the text.  Two lines are similar when the distinct words they share are
    at least ``percent`` % of all they have.  ``repeated`` lists 0-based line
    numbers; ``percent`` is 80 at least; ``n_lines`` counts lines that have words.

    ``mark`` names the pair of id and text: rows that agree in both are one
    document.  Documents without words (null, empty, blank) have no row.
    """
    _, facts, sets, _ = similar_lines(docs, percent, classes=False)
    # Rows that share id and text describe the same lines.
    judged = facts.join(sets, "node").groupBy("doc_id", "mark", "line").agg(F.min(~_is_first()).alias("again"))
    repeated = F.array_sort(F.collect_list(F.when(F.col("again"), F.col("line"))))
    return judged.groupBy("doc_id", "mark").agg(F.count("*").alias("n_lines"), repeated.alias("repeated"))


def remove_repeated_lines(docs: DataFrame, percent: int = 80, least_left: int = 0) -> DataFrame:
    """``docs`` without lines that have a similar line before them (see ``repeated_lines``).

    Documents of which no word is left are dropped, among them those that had
    none, and so are documents that lose lines and keep less than
    ``least_left`` % of their words.  Columns are those of ``docs``; ``n_chars``, where present, follows
    the text.
    """
    found = saved(repeated_lines(docs, percent).where(F.size("repeated") > 0).select(F.col("mark").alias("_mark"), "repeated"), "lines-repeated")
    marked = docs.withColumn("_mark", document_mark()).join(found, "_mark", "left")
    if least_left:
        marked = marked.withColumn("_words", F.when(F.col("repeated").isNotNull(), word_count(F.col("text"))))
    left = F.filter(F.split("text", "\n"), lambda x, i: ~F.array_contains("repeated", i.cast("long")))
    cut = marked.withColumn("text", F.when(F.col("repeated").isNull(), F.col("text")).otherwise(F.array_join(left, "\n")))
    if least_left:
        scrap = F.col("repeated").isNotNull() & (100 * word_count(F.col("text")) < least_left * F.col("_words"))
        cut = cut.where(~scrap)
    if "n_chars" in docs.columns:
        cut = cut.withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType))
    return cut.where(F.col("text").rlike(r"[^\x20\x09-\x0D]")).select(*docs.columns)


def line_classes(docs: DataFrame, percent: int = 80) -> DataFrame:
    """The repeated lines of every document, with their classes and an earlier similar line of each.

    Columns: doc_id, n_lines and repeated as in ``repeated_lines``, and in the
    order of ``repeated``: ``classes`` (lines that similarity connects, also
    through others, share one), ``earlier_docs`` and ``earlier_lines`` (id and
    0-based line number of an earlier line that is similar or equal).

    One row per document; those without words have no lines.
    """
    owned, facts, sets, links = similar_lines(docs, percent, classes=True)
    told = sets.join(components(links), "node", "left").withColumn("class", F.coalesce("component", "node"))
    lines = facts.select("doc_id", "mark", "line", "node").distinct().join(told, "node")
    match = F.coalesce("earlier", "place")
    found = F.when(~_is_first(), F.struct("line", "class", match["doc_id"].alias("earlier_doc"), match["line"].alias("earlier_line")))
    judged = lines.groupBy("mark").agg(F.count("*").alias("n_lines"), F.array_sort(F.collect_list(found)).alias("found"))
    listed = lambda name: F.coalesce(F.col("found")[name], F.array().cast("array<long>"))
    return owned.select("doc_id", "mark").distinct().join(judged, "mark", "left").select(
        "doc_id",
        F.coalesce("n_lines", F.lit(0)).alias("n_lines"),
        listed("line").alias("repeated"),
        listed("class").alias("classes"),
        listed("earlier_doc").alias("earlier_docs"),
        listed("earlier_line").alias("earlier_lines"),
    )


def document_lines(spark: SparkSession, base_dir: str) -> DataFrame:
    """The repeated lines of each of ``documents``, with their classes and earlier similar lines."""
    return line_classes(spark.read.parquet(f"{base_dir}/documents.parquet"))

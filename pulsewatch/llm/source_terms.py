"""How the wording of sources differs: distances between sources and the terms each overuses.

Only terms in enough documents of a language count, and most different terms
are in too few.  They are sorted out by their first bytes, before anything is
counted for them: each level counts the documents that hold a prefix, drops
prefixes in too few documents, and looks at twice as many bytes of the terms
that are left.  A term that ends within a level's length is counted there, so
each level reads only longer terms than the one before.

Prefixes that stay are marked in a bitmap of fixed size, which every task
gets.  Two prefixes may share a mark; that only keeps a prefix for longer, as
the counts of whole terms decide.
"""

import re
import zlib
from collections import Counter, defaultdict
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from pulsewatch.llm.tables import saved

# Terms are made of letters A-Z, which count as a-z, and all characters beyond ASCII.
TERM_BYTES = bytes(b + 32 if 65 <= b <= 90 else b if 97 <= b <= 122 or b >= 128 else 32 for b in range(256))
# Bytes of the first level's prefixes; every level doubles them.
FIRST_BYTES = 6
# Bits that mark prefixes (16 MB), and different terms that a task counts before it hands them on.
MARKS, HELD = 1 << 27, 300_000
# Shares are in units of 1e-9, each count raised by this.
SHARE, RAISED = 1_000_000_000, 5


def count_level(docs: DataFrame, above: int, length: int, marks: np.ndarray | None) -> DataFrame:
    """Documents and occurrences of the terms of ``above`` + 1 to ``length`` bytes, and documents of longer terms' prefixes.

    ``docs`` has lang, source and text (binary).  Only terms whose first
    ``above`` bytes are marked count.  Columns: lang, source (empty for
    prefixes), term, whole, docs, count.
    """
    schema = "lang string, source string, term binary, whole boolean, docs long, count long"
    shared = docs.sparkSession.sparkContext.broadcast(marks)
    longer = re.compile(rb"[^ ]{%d,}" % (above + 1))

    def rows(lang: str, source: str, whole: bool, docs: Counter, counts: Counter) -> pa.RecordBatch:
        start, marks = zlib.crc32(lang.encode() + b"\0"), shared.value
        terms = list(docs)
        if marks is not None:
            places = np.array([zlib.crc32(t[:above], start) for t in terms], dtype=np.int64) % MARKS
            kept = (marks[places >> 3] >> (places & 7)) & 1
            terms = [t for t, keep in zip(terms, kept.tolist()) if keep]
        n = len(terms)
        columns = [pa.array([lang] * n, pa.string()), pa.array([source] * n, pa.string()), pa.array(terms, pa.binary()), pa.array([whole] * n, pa.bool_())]
        columns += [pa.array([c[t] for t in terms], pa.int64()) for c in (docs, counts)]
        return pa.record_batch(columns, ["lang", "source", "term", "whole", "docs", "count"])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        whole, prefixes, held = defaultdict(lambda: (Counter(), Counter())), defaultdict(Counter), 0

        def hand_on() -> Iterator[pa.RecordBatch]:
            for (lang, source), (docs, counts) in whole.items():
                yield rows(lang, source, True, docs, counts)
            for lang, docs in prefixes.items():
                yield rows(lang, "", False, docs, docs)
            whole.clear()
            prefixes.clear()

        for batch in batches:
            for lang, source, text in zip(*(batch.column(k).to_pylist() for k in range(3))):
                text = text.translate(TERM_BYTES)
                terms = longer.findall(text) if above else text.split()
                different = set(terms)
                long = {t for t in different if len(t) > length}
                docs, counts = whole[lang, source]
                before = len(docs) + len(prefixes[lang])
                docs.update(different - long if long else different)
                counts.update([t for t in terms if len(t) <= length] if long else terms)
                prefixes[lang].update({t[:length] for t in long})
                held += len(docs) + len(prefixes[lang]) - before
                if held > HELD:
                    yield from hand_on()
                    held = 0
        yield from hand_on()

    return docs.mapInArrow(run, schema)


def mark(prefixes: DataFrame) -> np.ndarray | None:
    """The bitmap of prefixes (lang, term); None without prefixes."""
    place = F.crc32(F.concat(F.col("lang").cast("binary"), F.lit(b"\0"), "term")) % MARKS
    bits = prefixes.select(place.alias("place")).groupBy(F.shiftright("place", 3).alias("byte")).agg(F.bit_or(F.expr("shiftleft(1, cast(place & 7 AS int))")).alias("bits"))
    found = bits.select(F.col("byte").cast("int"), F.col("bits").cast("short")).toArrow()
    if not len(found):
        return None
    marks = np.zeros(MARKS // 8, dtype=np.uint8)
    marks[found["byte"].to_numpy()] = found["bits"].to_numpy().astype(np.uint8)
    return marks


def frequent_terms(docs: DataFrame, least: int) -> DataFrame:
    """The terms in at least ``least`` documents of a language: lang, source, term, count (occurrences).

    ``docs`` has lang, source and text without nulls; sources without the term are left out.
    """
    docs = docs.withColumn("text", F.col("text").cast("binary"))
    above, length, marks, levels = 0, FIRST_BYTES, None, []
    while above == 0 or marks is not None:
        counted = count_level(docs, above, length, marks).groupBy("whole", "lang", "source", "term").agg(F.sum("docs").alias("docs"), F.sum("count").alias("count"))
        counted = saved(counted, "term-level")
        levels.append(counted.where("whole"))
        marks = mark(counted.where("not whole").where(F.col("docs") >= least))
        above, length = length, 2 * length
    whole = levels[0]
    for level in levels[1:]:
        whole = whole.union(level)
    kept = whole.groupBy("lang", "term").agg(F.sum("docs").alias("docs")).where(F.col("docs") >= least).drop("docs")
    return whole.join(kept, ["lang", "term"]).select("lang", "source", F.col("term").cast("string").alias("term"), "count")


def share(count: Column, total: Column, terms: Column) -> Column:
    """1 + floor(1e9 * (count + 5) / (total + 5 * terms)), exact for any counts; null without terms."""
    exact = lambda c: c.cast("decimal(19,0)")
    return F.when(terms > 0, F.call_function("div", F.lit(SHARE).cast("decimal(10,0)") * exact(count + RAISED), exact(total + RAISED * terms)) + 1)


def source_divergence(docs: DataFrame, least_docs: int = 30, top: int = 50) -> DataFrame:
    """Distances between the sources of a language, and the terms that each source overuses.

    Terms are runs of letters and of characters beyond ASCII, A-Z taken as
    a-z; those in at least ``least_docs`` documents of the language count.  A
    source's share of a term is its number of occurrences plus 5, by the sum
    of these, in 1e-9, rounded down, plus 1.  Columns: lang, source, part,
    item, value, rank (from 1, highest value first, ties by item).

    * part ``pair``: item is another source of the language, value the sum of
      the differences between their shares of all terms (0 without terms).
    * part ``term``: item is a term whose share in the source is above that in
      the language, value the difference; the first ``top``.

    Null texts, languages and sources count as empty.  Repeated rows count
    each time.  A source alone in its language has no pairs.  Further columns
    are ignored.
    """
    docs = docs.select(*[F.coalesce(F.col(c).cast("string"), F.lit("")).alias(c) for c in ("lang", "source", "text")])
    counts = saved(frequent_terms(docs, least_docs), "frequent-terms")
    terms = counts.groupBy("lang", "term").agg(F.sum("count").alias("all"))
    langs = terms.groupBy("lang").agg(F.count("*").alias("terms"), F.sum("all").alias("lang_total"))
    totals = counts.groupBy("lang", "source").agg(F.sum("count").alias("total"))
    sources = docs.select("lang", "source").distinct().join(totals, ["lang", "source"], "left").join(langs, "lang", "left")
    sources = sources.fillna(0, ["total", "terms", "lang_total"])
    # What a source has of each term that it lacks.
    sources = saved(sources.withColumn("none", share(F.lit(0), F.col("total"), F.col("terms"))), "sources")
    used = counts.join(sources, ["lang", "source"]).withColumn("p", share(F.col("count"), F.col("total"), F.col("terms")))
    used = saved(used.select("lang", "source", "term", "p", "none", "terms", "lang_total"), "term-shares")

    # All terms as if both sources lacked them, put right for terms that one has and for terms that both have.
    a, b = (sources.select("lang", F.col("source").alias(k), F.col("none").alias(f"{k}_none"), "terms") for k in "ab")
    apart = F.abs(F.col("a_none") - F.col("b_none"))
    both = a.join(b.drop("terms"), "lang").where("a <> b")
    lacking = both.select("lang", "a", "b", F.coalesce(F.col("terms") * apart, F.lit(0)).alias("value"))
    equal = used.groupBy("lang", F.col("source").alias("a"), F.col("none").alias("a_none"), "p").agg(F.count("*").alias("n"))
    one = equal.join(b, "lang").where("a <> b").groupBy("lang", "a", "b").agg(F.sum(F.col("n") * (F.abs(F.col("p") - F.col("b_none")) - apart)).alias("value"))
    x, y = (used.select("lang", "term", F.col("source").alias(k), F.col("p").alias(f"{k}_p"), F.col("none").alias(f"{k}_none")) for k in "ab")
    gap = lambda m, n: F.abs(F.col(m) - F.col(n))
    shared = x.join(y, ["lang", "term"]).where("a < b").groupBy("lang", "a", "b").agg(F.sum(gap("a_p", "b_p") - gap("a_p", "b_none") - gap("a_none", "b_p") + apart).alias("value"))
    turned = lambda df: df.select("lang", F.col("b").alias("a"), F.col("a").alias("b"), "value")
    pairs = lacking.union(one).union(turned(one)).union(shared).union(turned(shared)).groupBy("lang", "a", "b").agg(F.sum("value").alias("value"))
    pairs = pairs.select("lang", F.col("a").alias("source"), F.lit("pair").alias("part"), F.col("b").alias("item"), "value")

    overused = used.join(terms, ["lang", "term"]).withColumn("value", F.col("p") - share(F.col("all"), F.col("lang_total"), F.col("terms")))
    overused = overused.where("value > 0").select("lang", "source", F.lit("term").alias("part"), F.col("term").alias("item"), "value")
    rank = F.row_number().over(Window.partitionBy("lang", "source").orderBy(F.desc("value"), "item"))
    first = overused.withColumn("rank", rank).where(F.col("rank") <= top)
    return pairs.withColumn("rank", rank).union(first)


def document_sources(spark: SparkSession, base_dir: str) -> DataFrame:
    """The sources of all ``documents`` against each other."""
    return source_divergence(spark.read.parquet(f"{base_dir}/documents.parquet"))

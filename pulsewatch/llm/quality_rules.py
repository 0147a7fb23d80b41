"""Quality rules: repetition inside a text, and lines that many documents of a host share.

A line found in many documents of one host is boilerplate.  Such lines are
removed, and a document of which too few words or too small a share remain is
rejected.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from pulsewatch.llm.tables import SPACES, let, saved, text_or_empty, word_count

# Lines in more different documents of one host than this are removed.
MAX_DOCUMENTS_PER_LINE = 50
# A document that lost lines is depleted when fewer words than this remain, or a smaller share of its words.
LEAST_WORDS = 10
LEAST_PERCENT_LEFT = 10
WINDOW = 5


def text_words(text: Column) -> Column:
    return F.filter(F.split(text, SPACES), lambda w: w != "")


def repeated_words(words: Column, window: int = WINDOW) -> Column:
    """Number of words inside runs of ``window`` words that a text holds more than once, first ones included."""
    count = F.size(words)
    runs = let(
        F.transform(words, lambda w: F.xxhash64(w)),
        lambda h: F.transform(
            F.sequence(F.lit(0), count - window), lambda i: F.xxhash64(*[F.get(h, i + k) for k in range(window)])
        ),
    )

    def covered(h: Column) -> Column:
        placed = F.sort_array(F.transform(h, lambda x, i: F.struct(x.alias("run"), i.alias("at"))))

        def starts(s: Column) -> Column:
            run = lambda i: F.get(s, i)["run"]
            same = lambda x, i: F.coalesce(x["run"] == run(i - 1), F.lit(False)) | F.coalesce(x["run"] == run(i + 1), F.lit(False))
            return F.sort_array(F.transform(F.filter(s, same), lambda x: x["at"]))

        nothing = F.struct(F.lit(0).alias("words"), F.lit(-window).alias("last"))
        step = lambda a, at: F.struct((a["words"] + F.least(F.lit(window), at - a["last"])).alias("words"), at.alias("last"))
        return F.aggregate(let(placed, starts), nothing, step, lambda a: a["words"])

    # Most texts repeat nothing, and comparing counts is cheaper than sorting.
    found = let(runs, lambda h: F.when(F.size(F.array_distinct(h)) == F.size(h), 0).otherwise(covered(h)))
    return F.when(count < window, 0).otherwise(found).cast("long")


def text_measures(text: Column) -> dict[str, Column]:
    """Counts of one text: words, their characters, symbols, repeated lines and repeated words."""
    lines = F.filter(F.split(text, "\n"), lambda line: line.rlike(r"[^\x20\x09-\x0D]"))
    return {
        "n_words": word_count(text),
        "word_chars": F.length(F.translate(text, " \t\n\x0b\f\r", "")).cast("long"),
        "n_symbols": (F.length(text) - F.length(F.translate(text, "#*$%&|<>", ""))).cast("long"),
        "n_dup_lines": let(lines, lambda x: F.size(x) - F.size(F.array_distinct(x))).cast("long"),
        "n_repeat_words": let(text_words(text), repeated_words),
    }


def line_key(host: Column, line: Column) -> Column:
    """One number for a line of a host; letter case, digits and spacing don't matter."""
    plain = F.regexp_replace(F.regexp_replace(F.trim(F.lower(line)), r"\d+", "0"), SPACES, " ")
    return F.xxhash64(host.isNull(), F.coalesce(host, F.lit("")), plain)


def text_id(text: Column) -> Column:
    """One number for a text; exact copies share it, whatever their spacing."""
    return F.xxhash64(F.regexp_replace(text, SPACES, " "))


def frequent_lines(keyed: DataFrame, max_documents: int = MAX_DOCUMENTS_PER_LINE) -> DataFrame:
    """Keys of lines that more than ``max_documents`` different documents of a host hold.

    ``keyed`` has each document's line keys in the array column ``keys`` and
    its ``text_id``.  Exact copies of a document count once.
    """
    lines = keyed.select("text_id", F.explode(F.array_distinct("keys")).alias("key")).distinct()
    return lines.groupBy("key").count().where(F.col("count") > max_documents).select("key")


def judge_documents(docs: DataFrame, host: str = "source", max_documents: int = MAX_DOCUMENTS_PER_LINE) -> DataFrame:
    """Measures and verdict for every document, one row per input row.

    Columns: doc_id, the counts of ``text_measures``, ``base_failed`` (fewer
    than 10 words, or over a fifth of them in repeated runs), ``n_left``
    (words outside the host's frequent lines) and ``kept`` (neither failed
    nor depleted by the loss of frequent lines).

    Null and empty texts have no words and are not kept.  A null host is a
    host of its own.  Repeated rows are judged each.  Further columns of
    ``docs`` are ignored.
    """
    text = text_or_empty()
    lines = F.filter(F.split(text, "\n"), lambda line: line.rlike(r"[^\x20\x09-\x0D]"))
    facts = docs.select(
        F.monotonically_increasing_id().alias("row"),
        "doc_id",
        *[c.alias(name) for name, c in text_measures(text).items()],
        text_id(text).alias("text_id"),
        let(lines, lambda x: F.transform(x, lambda line: line_key(F.col(host), line))).alias("keys"),
        let(lines, lambda x: F.transform(x, lambda line: word_count(line).cast("int"))).alias("sizes"),
    )
    facts = saved(facts, "quality-measures")
    frequent = frequent_lines(facts, max_documents)
    spots = facts.select("row", F.inline(F.arrays_zip("keys", "sizes"))).withColumnRenamed("keys", "key")
    removed = spots.join(frequent, "key", "left_semi").groupBy("row").agg(F.sum("sizes").alias("removed"))
    left = F.col("n_words") - F.coalesce(F.col("removed"), F.lit(0))
    failed = (F.col("n_words") < LEAST_WORDS) | (100 * F.col("n_repeat_words") > 20 * F.col("n_words"))
    few = (left < LEAST_WORDS) | (100 * left < LEAST_PERCENT_LEFT * F.col("n_words"))
    depleted = F.col("removed").isNotNull() & few
    return facts.join(removed, "row", "left").select(
        "doc_id", *text_measures(text), failed.alias("base_failed"), left.alias("n_left"), (~failed & ~depleted).alias("kept")
    )


def without_frequent_lines(docs: DataFrame, host: str = "source", max_documents: int = MAX_DOCUMENTS_PER_LINE) -> DataFrame:
    """``docs`` with each host's frequent lines cut out of ``text``; all rows and columns stay.

    Null texts stay null.  Columns other than ``text`` are unchanged.
    """
    keys = F.transform(F.split("text", "\n"), lambda line: line_key(F.col(host), line))
    rows = docs.withColumn("_keys", keys).withColumn("_row", F.xxhash64(host, "text"))
    blank = line_key(F.col(host), F.lit(""))
    keyed = rows.select(text_id(F.col("text")).alias("text_id"), F.filter("_keys", lambda k: k != blank).alias("keys"))
    frequent = frequent_lines(keyed, max_documents)
    hits = rows.select("_row", F.explode("_keys").alias("key")).join(frequent, "key", "left_semi")
    drop = hits.groupBy("_row").agg(F.collect_set("key").alias("_drop"))
    stay = F.filter(F.split("text", "\n"), lambda x, i: ~F.array_contains("_drop", F.get("_keys", i)))
    cut = F.when(F.col("_drop").isNull(), F.col("text")).otherwise(F.array_join(stay, "\n"))
    return rows.join(drop, "_row", "left").withColumn("text", cut).select(*docs.columns)


def document_rules(spark: SparkSession, base_dir: str) -> DataFrame:
    """Quality measures and verdict for each of ``documents``; a document's source is its host."""
    return judge_documents(spark.read.parquet(f"{base_dir}/documents.parquet"))

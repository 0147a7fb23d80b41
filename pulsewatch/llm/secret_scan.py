"""Finding leaked secrets: tokens in text, judged by a random forest.

Every long word part with a digit is a candidate, and so is any value, short
or without digits, that follows a word such as password, secret or token.
Most are harmless: checksums, identifiers, file names, plain words.  A forest
trained on labelled findings tells them apart by the candidate itself and by
what stands around it.
"""

from pyspark.ml import PipelineModel
from pyspark.ml.classification import RandomForestClassifier
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.ml.pipeline import Pipeline
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pulsewatch.llm.quality_rules import text_words
from pulsewatch.llm.tables import let, saved, text_or_empty

LEAST_LENGTH = 16
CANDIDATE = r"[A-Za-z0-9+/_\-]{16,}={0,2}"
# A value between quotes, brackets and separators, without the full stop or question mark that ends a sentence.
_ENDS = r"""\s"'`<>(){}\[\]&|;,:="""
VALUE = rf"[^{_ENDS}]*[^{_ENDS}.?](?:={{1,2}}(?![^{_ENDS}]))?"
# How many earlier parts of its word, and how much of the text between them, count as what stands before a candidate.
PARTS_BEFORE, GAP_BEFORE = 3, 60
# Words that names and paths are made of, for telling them from random characters.
DICTIONARY = (
    "the and for with from that this not all get set put add new old key map list file path name user data value type "
    "test main base core util index page site home lib src bin log tmp http https www com org html json xml time date "
    "size count number string order item group account service server client request response version release build "
    "python java node package module class function object config default public private static local remote backup "
    "image video report invoice document table column query update delete create insert select event message"
).split()
ABOUT_SECRETS = r"(?i)passw|pwd|secret|token|api.?key|auth|credential|private|access.?key"
ABOUT_NAMES = r"(?i)commit|sha\d*|md5|checksum|digest|uuid|etag|revision|hash|order|invoice|example|sample|file|build|\bid\b"
TEST_PATH = r"(?i)test|example|sample|mock|fixture|doc"
FEATURES = (
    "length digit_share upper_share changes vowel_changes variety hex coverage about_secrets about_names test_path quoted assigned"
).split()


def word_parts(word: Column, before: Column, pattern: str) -> Column:
    """All matches of ``pattern`` in a word, each with what stands before it: array of (candidate, lead)."""
    # Each match starts where the last one ended, so a long word is read once.
    pieces = lambda group: F.regexp_extract_all(word, F.lit(rf"(?s)\G(.*?)({pattern})"), F.lit(group))
    matches = F.arrays_zip(pieces(1).alias("gap"), pieces(2).alias("candidate"))

    def with_leads(m: Column) -> Column:
        gap = lambda x: F.substring(x["gap"], -GAP_BEFORE, GAP_BEFORE)
        tail = lambda x: F.when(F.length(x["gap"]) > GAP_BEFORE, gap(x)).otherwise(x["gap"])

        def lead(x: Column, i: Column) -> Column:
            first = F.greatest(i - PARTS_BEFORE, F.lit(0))
            earlier = F.transform(F.slice(m, first + 1, i - first), lambda e: F.concat(tail(e), F.substring(e["candidate"], 1, GAP_BEFORE)))
            inside = F.concat(F.array_join(earlier, ""), tail(x))
            return F.when(first == 0, F.concat_ws(" ", before, inside)).otherwise(inside)

        return F.transform(m, lambda x, i: F.struct(x["candidate"].alias("candidate"), lead(x, i).alias("lead")))

    return let(matches, with_leads)


def candidates(docs: DataFrame, path: str = "source") -> DataFrame:
    """Candidates of every text with their features; further columns of ``docs`` are kept.

    New columns: ``word_index`` (0-based), ``candidate``, ``FEATURES``; they
    replace columns of these names.  A word gives a row for each of its
    candidates.  Texts that are null, empty or without candidates give no row.
    """
    # The columns travel under names that no step uses.
    kept = {f"kept_{i}": c for i, c in enumerate(docs.columns) if c not in ("word_index", "candidate", *FEATURES)}
    docs = docs.select(text_or_empty().alias("text"), F.col(path).alias("path"), *[F.col(f"`{c}`").alias(k) for k, c in kept.items()])
    words = text_words(F.col("text"))

    def telling(w: Column) -> Column:
        """Words that may hold candidates, with their neighbours."""

        def told(about: Column) -> Column:
            near = lambda i: F.coalesce(F.get(about, i), F.lit(False))
            word = lambda x, i: F.struct(
                i.alias("word_index"),
                x.alias("word"),
                F.concat_ws(" ", F.get(w, i - 2), F.get(w, i - 1)).alias("before"),
                F.coalesce(F.get(w, i + 1), F.lit("")).alias("after"),
                (near(i - 2) | near(i - 1) | near(i)).alias("named"),
            )
            long = lambda x: (F.length(x) >= LEAST_LENGTH) & x.rlike(r"\d") & x.rlike(CANDIDATE)
            chosen = lambda x, i: F.when(near(i - 2) | near(i - 1) | near(i) | long(x), word(x, i))
            return F.filter(F.transform(w, chosen), lambda x: x.isNotNull())

        return let(F.transform(w, lambda x: x.rlike(ABOUT_SECRETS)), told)

    long = F.filter(word_parts(F.col("word"), F.col("before"), CANDIDATE), lambda x: x["candidate"].rlike(r"\d"))
    values = F.filter(word_parts(F.col("word"), F.col("before"), VALUE), lambda x: x["lead"].rlike(ABOUT_SECRETS) & x["candidate"].rlike(r"[\p{L}\p{N}]"))
    new = lambda found: F.filter(values, lambda x: ~F.exists(found, lambda y: y["candidate"] == x["candidate"]))
    parts = F.when(F.col("named"), let(long, lambda found: F.concat(found, new(found)))).otherwise(long)
    found = docs.select("path", *kept, F.inline(let(words, telling)))
    found = found.select("path", *kept, "word_index", "word", "after", F.inline(parts))
    c = F.col("candidate")
    share = lambda pattern: F.regexp_count(c, F.lit(pattern)) / F.length(c)
    parts = F.transform(F.regexp_extract_all(c, F.lit(r"([A-Z]?[a-z]{2,}|[A-Z]{3,})"), F.lit(1)), F.lower)
    known = F.filter(parts, lambda p: p.isin(*DICTIONARY))
    lead = F.col("lead")
    return (
        found.withColumn("length", F.length(c).cast("double"))
        .withColumn("digit_share", share("[0-9]"))
        .withColumn("upper_share", share("[A-Z]"))
        .withColumn("changes", share("(?<=[a-z])(?=[0-9])|(?<=[0-9])(?=[A-Za-z])|(?<=[A-Z])(?=[0-9])"))
        .withColumn("vowel_changes", share("(?i)[aeiou](?=[b-df-hj-np-tv-z])"))
        .withColumn("variety", F.size(F.array_distinct(F.split(c, ""))) / F.length(c))
        .withColumn("hex", c.rlike("^[0-9a-f]+$").cast("double"))
        .withColumn("coverage", F.aggregate(known, F.lit(0), lambda a, p: a + F.length(p)) / F.length(c))
        .withColumn("about_secrets", lead.rlike(ABOUT_SECRETS).cast("double"))
        .withColumn("about_names", F.concat_ws(" ", lead, "after").rlike(ABOUT_NAMES).cast("double"))
        .withColumn("test_path", F.coalesce(F.col("path").rlike(TEST_PATH), F.lit(False)).cast("double"))
        .withColumn("quoted", F.col("word").rlike("[\"']").cast("double"))
        .withColumn("assigned", lead.rlike("[=:]").cast("double"))
        .select(*[F.col(k).alias(c) for k, c in kept.items()], "word_index", "candidate", *FEATURES)
    )


def train_scanner(findings: DataFrame, trees: int = 30, depth: int = 7, seed: int = 3) -> PipelineModel | None:
    """A forest from labelled findings: text, source, finding (the token) and is_secret (boolean).

    Rows whose finding is not among the text's candidates teach nothing.
    Without examples of both kinds there is no forest, and None is returned.
    """
    labelled = candidates(findings).where(F.col("candidate") == F.col("finding"))
    labelled = labelled.withColumn("label", F.col("is_secret").cast("double")).na.drop(subset=["label"])
    labelled = saved(labelled.select("label", *FEATURES), "labelled-findings")  # training reads it many times
    if labelled.select("label").distinct().count() < 2:
        return None
    forest = RandomForestClassifier(numTrees=trees, maxDepth=depth, seed=seed)
    return Pipeline(stages=[VectorAssembler(inputCols=FEATURES, outputCol="features"), forest]).fit(labelled)


def scan(docs: DataFrame, model: PipelineModel | None, threshold: float = 0.5) -> DataFrame:
    """Every candidate in ``docs`` with the forest's verdict.

    Columns: doc_id, word_index, candidate, secret_probability, is_secret;
    the last two are null without a forest.
    """
    found = candidates(docs.select("doc_id", "text", "source")).drop("text")
    probability = F.lit(None).cast("double") if model is None else vector_to_array("probability")[1]
    judged = found if model is None else model.transform(found)
    return judged.select(
        "doc_id", "word_index", "candidate", probability.alias("secret_probability"), (probability >= threshold).alias("is_secret")
    )

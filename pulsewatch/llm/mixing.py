"""Mixing sources to target weights by weighted sampling without replacement.

Every source gets a share of the mix by its weight.  A source whose target
exceeds its size first gives complete epochs (each document once per epoch);
the rest is a weighted sample: each document draws an exponential key whose
rate is its quality weight, and documents are taken in ascending key order
until their words fill the remaining budget.  Better documents tend to have
smaller keys, and keys come from a hash, so a rerun gives the same mix.

A source may hold most of the corpus, so its documents are never sorted in
one task: keys fall into ordered buckets, sums per bucket give each bucket's
starting position, and only documents of one bucket are sorted together.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from pulsewatch.llm.tables import SPACES, saved, text_or_empty, word_count

SOURCE_WEIGHTS = (5.0, 2.0, 1.0)
# Buckets for each e-fold of the keys.
BUCKETS_PER_FOLD = 1024


def quality_weight(text: Column) -> Column:
    """Sampling weight of a text in [0.05, 1]: the share of characters that are not symbols, squared."""
    symbols = F.length(text) - F.length(F.translate(text, "#*$%&|<>!{}[]\\~^=", ""))
    share = 1 - F.least(F.lit(1.0), 4 * symbols / F.greatest(F.length(text), F.lit(1)))
    return F.greatest(F.lit(0.05), share * share)


def key_bucket(key: Column) -> Column:
    """The bucket of an exponential key; buckets are ordered as their keys.

    A document's weight only shifts the logarithm of its key.  So equal steps
    of the logarithm hold at most 0.04 % of a source each, whatever the weights.
    """
    return F.floor(F.log(key) * BUCKETS_PER_FOLD).cast("int")


def source_targets(
    sizes: DataFrame, weights: Sequence[float] = SOURCE_WEIGHTS, total: float = 1.5, max_epochs: float = 2.0
) -> DataFrame:
    """Words each source should give: source, source_size, target.

    ``sizes`` has one row per source (source, source_size).  Sources in code
    point order, null last, take ``weights`` in turn and share ``total`` times
    all words.  No target exceeds ``max_epochs`` times the source's size; what
    is cut off goes to the others by weight until none exceeds its limit.
    That fixed point is found in one ordered pass: sources reach their limits
    in the order of limit / weight.
    """
    by_name = Window.orderBy(F.col("source").asc_nulls_last())
    turn = F.array(*[F.lit(float(w)) for w in weights])
    weighed = sizes.withColumn("weight", F.get(turn, (F.row_number().over(by_name) - 1) % len(weights))).withColumn(
        "limit", F.col("source_size") * F.lit(float(max_epochs))
    )
    filling = Window.orderBy(F.col("limit") / F.col("weight"), F.col("source").asc_nulls_last())
    before = filling.rowsBetween(Window.unboundedPreceding, -1)
    everyone = Window.partitionBy(F.lit(1))
    budget = F.sum("source_size").over(everyone) * F.lit(float(total))
    left = budget - F.coalesce(F.sum("limit").over(before), F.lit(0.0))
    weight_left = F.sum("weight").over(everyone) - F.coalesce(F.sum("weight").over(before), F.lit(0.0))
    levels = weighed.withColumn("level", F.greatest(F.lit(0.0), left / weight_left)).withColumn(
        "open", F.col("limit") > F.col("level") * F.col("weight")
    )
    # The first source below its limit fixes the words per unit of weight for all after it.
    level = F.min(F.when(F.col("open"), F.struct(F.col("limit") / F.col("weight"), F.col("level")))).over(everyone)["level"]
    target = F.least(F.col("limit"), F.coalesce(level * F.col("weight"), F.col("limit")))
    return levels.select("source", "source_size", target.alias("target"))


def mix_sources(
    docs: DataFrame,
    weights: Sequence[float] = SOURCE_WEIGHTS,
    total: float = 1.5,
    max_epochs: float = 2.0,
    seed: int = 17,
    weight: Column | None = None,
) -> DataFrame:
    """How much of each document the mix takes, one row per input row.

    Columns: the input's ``doc_id`` and ``source``, ``size`` (words),
    ``source_size``, ``target``, ``taken`` (words taken, repeats counted) and
    ``epochs`` (complete copies).  The document at the edge of a source's
    budget gives only its first words, so a source's words sum to its target
    but for rounding.  ``weight`` is a document's sampling weight (default
    ``quality_weight``).

    A null text has size 0; a null source is a source of its own.  Repeated
    rows count as separate documents.  An empty table gives an empty result.
    Further columns of ``docs`` are ignored.
    """
    text = text_or_empty()
    rate = quality_weight(text) if weight is None else weight
    # Uniform in (0, 1) from 52 bits of a hash; identical rows share it and are interchangeable.
    draw = (F.shiftrightunsigned(F.xxhash64(F.lit(seed), "doc_id", text), 12) + 0.5) / F.lit(float(1 << 52))
    key = -F.log(draw) / rate
    sized = saved(docs.select("doc_id", "source", word_count(text).alias("size"), key.alias("key")), "mixing-sizes")
    sized = sized.withColumn("bucket", key_bucket(F.col("key")))
    parts = sized.groupBy("source", "bucket").agg(F.sum("size").alias("words"))
    parts = saved(parts, "mixing-buckets")
    targets = source_targets(parts.groupBy("source").agg(F.sum("words").alias("source_size")), weights, total, max_epochs)
    earlier = Window.partitionBy("source").orderBy("bucket").rowsBetween(Window.unboundedPreceding, -1)
    starts = parts.withColumn("start", F.coalesce(F.sum("words").over(earlier), F.lit(0)))
    t = targets.withColumnRenamed("source", "t_source")
    plan = starts.join(t, F.col("source").eqNullSafe(F.col("t_source"))).select(
        F.col("source").alias("p_source"), F.col("bucket").alias("p_bucket"), "start", "source_size", "target"
    )
    placed = sized.join(plan, F.col("source").eqNullSafe(F.col("p_source")) & (F.col("bucket") == F.col("p_bucket")))
    within = Window.partitionBy("source", "bucket").orderBy("key", "doc_id", "size")
    before = F.col("start") + F.coalesce(F.sum("size").over(within.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
    epochs = F.when(F.col("source_size") > 0, F.floor(F.col("target") / F.col("source_size"))).otherwise(0).cast("long")
    sampled = F.round(F.col("target") - epochs * F.col("source_size")).cast("long")
    part = F.greatest(F.lit(0).cast("long"), F.least(F.col("size"), sampled - before))
    return placed.select(
        "doc_id",
        "source",
        "size",
        "source_size",
        "target",
        (epochs * F.col("size") + part).alias("taken"),
        epochs.alias("epochs"),
    )


def mixed_documents(docs: DataFrame, **options) -> DataFrame:
    """The mix itself: rows of ``docs``, repeated for each complete copy, the last one cut to the words taken.

    ``options`` are those of ``mix_sources``.  Columns are those of ``docs``;
    ``n_chars``, where present, follows the text.  Documents without words
    are never taken.  The amounts are found per (doc_id, source, text), so
    repeated rows share theirs evenly.
    """
    mark = F.xxhash64("doc_id", F.col("source").isNull(), "source", "text")
    marked = docs.withColumn("_mark", mark)
    taken = mix_sources(marked.withColumn("doc_id", F.col("_mark")), **options)
    taken = taken.groupBy(F.col("doc_id").alias("_mark")).agg((F.sum("taken") / F.count("*")).cast("long").alias("_taken"), F.first("size").alias("_size"))
    copies = marked.join(taken.where("_taken > 0"), "_mark").withColumn(
        "_part", F.explode(F.sequence(F.lit(0).cast("long"), F.col("_taken") - 1, F.greatest("_size", F.lit(1).cast("long"))))
    )
    words = F.least("_size", F.col("_taken") - F.col("_part"))
    cut = F.array_join(F.slice(F.filter(F.split("text", SPACES), lambda w: w != ""), F.lit(1), words.cast("int")), " ")
    text = F.when(words == F.col("_size"), F.col("text")).otherwise(cut)
    mixed = copies.withColumn("text", text)
    if "n_chars" in docs.columns:
        mixed = mixed.withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType))
    return mixed.select(*docs.columns)


def source_mix(spark: SparkSession, base_dir: str) -> DataFrame:
    """The default mix over ``documents``: which share of every document goes into training."""
    return mix_sources(spark.read.parquet(f"{base_dir}/documents.parquet"))

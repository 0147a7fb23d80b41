"""Packing documents into batches with little padding.

A batch pads its sequences of token ids to one length.  Sequence lengths are
counted over the whole corpus, and dynamic programming over that histogram picks the
bucket lengths with the least total padding.  Inside a bucket, as many
sequences form a batch as the token budget holds.
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from pulsewatch.llm.tables import WORD, document_mark, saved
from pulsewatch.llm.token_store import END_ID, tokenizer_path, word_tokenizer

# Sequences of one bucket are numbered in this many independent shares.
SHARES = 256


def bucket_lengths(counts: dict[int, int], buckets: int) -> list[int]:
    """At most ``buckets`` lengths that minimise the padding of sequences with ``counts`` per length.

    Every sequence is padded to the smallest chosen length that holds it.
    best[i] is the least number of padded tokens for the i shortest lengths,
    with a boundary at the i-th; each round allows one bucket more.
    """
    lengths = np.array(sorted(n for n, c in counts.items() if c > 0), dtype=np.int64)
    if not len(lengths):
        return []
    before = np.concatenate([[0], np.cumsum([counts[int(n)] for n in lengths])]).astype(np.float64)
    best = np.concatenate([[0.0], lengths * before[1:]])
    chosen = []
    for _ in range(min(buckets, len(lengths)) - 1):
        after, cut = best.copy(), np.zeros(len(best), dtype=np.int64)
        for i in range(1, len(best)):
            costs = best[:i] + lengths[i - 1] * (before[i] - before[:i])
            cut[i] = costs.argmin()
            after[i] = costs[cut[i]]
        best = after
        chosen.append(cut)
    ends, i = [], len(lengths)
    for cut in reversed(chosen):
        ends.append(int(lengths[i - 1]))
        i = int(cut[i])
        if i == 0:  # fewer buckets do as well
            return ends[::-1]
    return [int(lengths[i - 1]), *ends[::-1]]


def token_sequences(docs: DataFrame, definition: str, end_id: int, max_length: int) -> DataFrame:
    """Each text's ids and ``end_id``, cut after every ``max_length`` ids: doc_id, mark, first_token, n_tokens, ids.

    ``definition`` is the content of the tokenizer's file.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        ids_of = word_tokenizer(definition)
        for batch in batches:
            for a in range(0, len(batch), 500):
                part = batch.slice(a, 500)
                ids = [np.append(x, end_id).astype(np.int32) for x in ids_of(part.column(2).to_pylist())]
                firsts = [np.arange(0, len(x), max_length) for x in ids]
                owner = np.repeat(np.arange(len(ids)), [len(x) for x in firsts])
                first = np.concatenate(firsts)
                before = np.cumsum([0, *[len(x) for x in ids]])
                cuts = np.append(before[owner] + first, before[-1])
                sequences = pa.ListArray.from_arrays(pa.array(cuts, pa.int32()), pa.array(np.concatenate(ids)))
                owners = [part.column(c).take(pa.array(owner)) for c in (0, 1)]
                yield pa.record_batch(
                    [*owners, pa.array(first, pa.int64()), pa.array(np.diff(cuts), pa.int64()), sequences],
                    ["doc_id", "mark", "first_token", "n_tokens", "ids"],
                )

    texts = docs.where(F.col("text").rlike(WORD)).select(
        F.col("doc_id").cast("long"), document_mark().alias("mark"), F.col("text").cast("binary")
    )
    return texts.mapInArrow(run, "doc_id long, mark long, first_token long, n_tokens long, ids array<int>")


def pack_documents(
    docs: DataFrame,
    tokenizer_file: str,
    end_id: int = END_ID,
    buckets: int = 16,
    max_length: int = 2048,
    token_budget: int = 65_536,
) -> DataFrame:
    """Sequences of all documents with their batch, one row per sequence.

    A document is its token ids followed by ``end_id``; one longer than
    ``max_length`` ids gives several sequences.  Columns: doc_id, first_token
    (0-based), n_tokens, bucket_length, batch (text, ``bucket_length-number``),
    slot, padding, and ``ids``, the sequence's own token ids, so that batches
    can be filled from the result alone.

    Texts without words (null, empty or blank) give no sequence.  Repeated
    rows are packed each.  Further columns of ``docs`` are ignored.
    """
    with open(tokenizer_file, encoding="utf-8") as f:
        definition = f.read()
    pieces = saved(token_sequences(docs, definition, end_id, max_length), "packing-sequences")
    pieces = pieces.withColumn("share", F.pmod(F.xxhash64("mark", "first_token"), F.lit(SHARES)).cast("int"))
    # At most max_length rows reach the driver.
    histogram = {r["n_tokens"]: r["count"] for r in pieces.groupBy("n_tokens").count().collect()}
    ends = bucket_lengths(histogram, buckets) or [max_length]
    bounds = F.array(*[F.lit(n).cast("long") for n in ends])
    placed = pieces.withColumn("bucket_length", F.get(F.filter(bounds, lambda b: b >= F.col("n_tokens")), F.lit(0)))
    # Number a bucket's sequences from the sizes of its shares, so no task sees a whole bucket.
    earlier = Window.partitionBy("bucket_length").orderBy("share").rowsBetween(Window.unboundedPreceding, -1)
    shares = placed.groupBy("bucket_length", "share").agg(F.count("*").alias("n"))
    starts = shares.select("bucket_length", "share", F.coalesce(F.sum("n").over(earlier), F.lit(0)).alias("start"))
    own = Window.partitionBy("bucket_length", "share").orderBy("doc_id", "first_token", "mark")
    # One row per bucket and share: at most buckets x SHARES.
    numbered = placed.join(F.broadcast(starts), ["bucket_length", "share"]).withColumn(
        "number", F.col("start") + F.row_number().over(own) - 1
    )
    rows = F.greatest(F.lit(1).cast("long"), F.floor(F.lit(token_budget) / F.col("bucket_length")))
    return numbered.select(
        "doc_id",
        "first_token",
        "n_tokens",
        "bucket_length",
        F.concat_ws("-", "bucket_length", F.floor(F.col("number") / rows)).alias("batch"),
        (F.col("number") % rows).cast("int").alias("slot"),
        (F.col("bucket_length") - F.col("n_tokens")).alias("padding"),
        "ids",
    )


def packed_sequences(spark: SparkSession, base_dir: str, tokenizer_dir: str | None = None) -> DataFrame:
    """All of ``documents`` packed into token-budget batches (``tokenizer_dir`` as in ``tokenizer_path``)."""
    return pack_documents(spark.read.parquet(f"{base_dir}/documents.parquet"), tokenizer_path(tokenizer_dir))

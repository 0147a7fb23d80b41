"""Exact duplicate documents, found with counting quotient filters.

A fingerprint's high bits (the quotient) choose a run, its low bits (the
remainder) are stored in the run in order, with a count.  Every partition
builds such a filter of its documents.  Filters merge without loss, range of
quotients by range, because sorted runs can be merged.  Only documents whose
fingerprint counts more than one are then compared byte by byte.
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from pulsewatch.llm.tables import SPACES, saved, small_or_plain, text_or_empty

FILTER_SCHEMA = "range int, runs binary, remainders binary, counts binary"


def normalized(text: Column) -> Column:
    """The text with each run of white space replaced by one space."""
    return F.regexp_replace(text, SPACES, " ")


def build_filter(fingerprints: np.ndarray, quotient_bits: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Run lengths per quotient, remainders in order, and how often each fingerprint was added."""
    keys, counts = np.unique(fingerprints, return_counts=True)
    return pack_runs(keys, counts.astype(np.uint32), 0, quotient_bits, quotient_bits)


def pack_runs(keys: np.ndarray, counts: np.ndarray, first: int, bits: int, quotient_bits: int):
    """Filter of sorted distinct ``keys`` whose quotients lie in the 2**bits ones from ``first``."""
    rest = np.uint64(64 - quotient_bits)
    runs = np.bincount((keys >> rest).astype(np.int64) - first, minlength=1 << bits).astype(np.uint32)
    return runs, keys & ((np.uint64(1) << rest) - np.uint64(1)), counts


def unpack_runs(runs: np.ndarray, remainders: np.ndarray, first: int, quotient_bits: int) -> np.ndarray:
    """The fingerprints of a filter, in order."""
    quotients = np.repeat(np.arange(first, first + len(runs), dtype=np.uint64), runs)
    return quotients << np.uint64(64 - quotient_bits) | remainders


def merge_filters(filters: list[tuple[np.ndarray, np.ndarray]]) -> tuple[np.ndarray, np.ndarray]:
    """Distinct fingerprints in order, with their counts added up."""
    keys = np.concatenate([f[0] for f in filters])
    counts = np.concatenate([f[1] for f in filters]).astype(np.int64)
    order = np.argsort(keys, kind="stable")
    keys = keys[order]
    starts = np.flatnonzero(np.concatenate([[True], keys[1:] != keys[:-1]])) if len(keys) else np.zeros(0, dtype=np.int64)
    return keys[starts], np.add.reduceat(counts[order], starts) if len(starts) else counts


def repeated_fingerprints(fingerprints: DataFrame) -> DataFrame:
    """Values of the long column ``fingerprint`` that occur more than once, as one column of that name."""
    partitions = int(fingerprints.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    range_bits = max(4, (4 * partitions - 1).bit_length())
    run_bits = 6
    quotient_bits = range_bits + run_bits

    def build(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        seen = [np.zeros(0, dtype=np.int64), *(b.column(0).to_numpy(zero_copy_only=False) for b in batches)]
        runs, remainders, counts = build_filter(np.concatenate(seen).view(np.uint64), quotient_bits)
        ends = np.concatenate([[0], np.cumsum(runs.reshape(-1, 1 << run_bits).sum(1, dtype=np.int64))])
        rows = [
            (r, runs[r << run_bits : (r + 1) << run_bits].tobytes(), remainders[a:b].tobytes(), counts[a:b].tobytes())
            for r, (a, b) in enumerate(zip(ends[:-1], ends[1:]))
            if b > a
        ]
        columns = zip(*rows) if rows else [[], [], [], []]
        types = (pa.int32(), pa.binary(), pa.binary(), pa.binary())
        yield pa.record_batch([pa.array(c, t) for c, t in zip(columns, types)], ["range", "runs", "remainders", "counts"])

    def merge(group: pa.Table) -> pa.Table:
        filters = []
        for r, runs, remainders, counts in zip(*(group.column(c).to_pylist() for c in group.column_names)):
            stored = np.frombuffer(runs, np.uint32), np.frombuffer(remainders, np.uint64)
            filters.append((unpack_runs(*stored, r << run_bits, quotient_bits), np.frombuffer(counts, np.uint32)))
        keys, counts = merge_filters(filters)
        return pa.table({"fingerprint": keys[counts > 1].view(np.int64)})

    filters = fingerprints.select("fingerprint").mapInArrow(build, FILTER_SCHEMA)
    return filters.groupBy("range").applyInArrow(merge, "fingerprint long")


def find_copies(docs: DataFrame) -> DataFrame:
    """Which documents are copies of which, one row per input row.

    Texts are equal when they are after replacing runs of white space by one
    space.  Of equal texts the row with the smallest ``doc_id`` stays (null
    ids last; of rows sharing id and text, one).  Columns: doc_id, keep_id,
    group_size, kept, text_sha256.  A null text counts as empty.  Further
    columns of ``docs`` are ignored.
    """
    text = normalized(text_or_empty())
    marks = docs.select("doc_id", text.alias("text")).select(
        F.monotonically_increasing_id().alias("row"),
        "doc_id",
        F.xxhash64("text").alias("fingerprint"),
        F.sha2("text", 256).alias("text_sha256"),
    )
    marks = saved(marks, "copies-marks")
    repeated = saved(repeated_fingerprints(marks), "copies-repeated")
    suspects = docs.select(text.alias("text")).withColumn("fingerprint", F.xxhash64("text"))
    suspects = suspects.join(small_or_plain(repeated, 8), "fingerprint", "left_semi")
    # Grouping by the text itself compares bytes; copies are counted before they are shuffled.
    equal = suspects.groupBy("text").agg(F.count("*").alias("copies")).where("copies > 1")
    equal = equal.select(F.sha2("text", 256).alias("text_sha256"), F.col("copies").alias("group_size"))
    first = marks.join(small_or_plain(repeated, 8), "fingerprint", "left_semi")
    first = first.groupBy("text_sha256").agg(F.min(F.struct(F.col("doc_id").isNull(), "doc_id", "row")).alias("first"))
    groups = equal.join(first, "text_sha256")
    alone = F.col("first").isNull()
    return marks.join(groups, "text_sha256", "left").select(
        "doc_id",
        F.when(alone, F.col("doc_id")).otherwise(F.col("first.doc_id")).alias("keep_id"),
        F.coalesce("group_size", F.lit(1).cast("long")).alias("group_size"),
        (alone | (F.col("row") == F.col("first.row"))).alias("kept"),
        "text_sha256",
    )


def document_copies(spark: SparkSession, base_dir: str) -> DataFrame:
    """Exact copies among all of ``documents``."""
    return find_copies(spark.read.parquet(f"{base_dir}/documents.parquet"))

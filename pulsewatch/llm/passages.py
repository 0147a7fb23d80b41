"""Removing long passages that occur elsewhere, found by recompression.

Recompression rewrites a text as ever longer symbols.  A round names each run
of one repeated word, later rounds name pairs: symbols are split into left and
right ones by their name, and a left symbol joins a right one that follows.
Names are hashes of what they stand for, so equal passages get equal symbols
everywhere in the corpus, except near the passage's ends, where a symbol may
reach outside.  Which symbols are safe from that follows from the passage's
own words.

A window of words can only be repeated if all its safe symbols are.  These
few windows are then compared as a whole.
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pulsewatch.llm.repeats import SHARD_SCHEMA, among, occurrences, shard_count, tell_owners, told_keys
from pulsewatch.llm.tables import saved, small_or_plain, text_or_empty
from pulsewatch.llm.words import cuts, mix, window_hashes, word_hashes

WINDOW = 35
ROUNDS = 6


def safe_symbols(words: np.ndarray, rows: np.ndarray, starts: np.ndarray, window: int = WINDOW, rounds: int = ROUNDS):
    """Symbols of a batch of texts, and which of them each window can rely on.

    ``starts`` are the first words of the windows.  Returns the symbols'
    names and, for every window, the range of its safe symbols (empty where
    first >= last).
    """
    n = len(words)
    new_row = np.zeros(n + 1, dtype=bool)
    new_row[rows] = True
    begins = np.flatnonzero(np.concatenate([[True], (words[1:] != words[:-1]) | new_row[1:n]]))
    length = np.diff(begins, append=n).astype(np.uint64)
    names = np.where(length > 1, mix(words[begins] + length * np.uint64(0xA24BAED4963EE407)), words[begins])
    run = np.cumsum(np.bincount(begins, minlength=n)) - 1
    ends = np.append(begins, n)
    # A run at the window's edge may go on outside, so safety starts behind the first and ends before the last.
    low, high = ends[run[starts] + 1], begins[run[starts + window - 1]]
    at = np.zeros(n + 1, dtype=np.int64)
    for r in range(rounds):
        m = len(names)
        at[begins], at[n] = np.arange(m), m
        side = (mix(names + np.uint64(r + 1)) & np.uint64(1)).astype(bool)  # True: left
        left = np.append(side, True)
        ends = np.append(begins, n)
        safe = low < high  # else the window stays without safe symbols
        first, last = at[low[safe]], at[high[safe]] - 1
        low[safe] = np.where(left[first], low[safe], ends[first + 1])
        high[safe] = np.where(left[last], begins[last], high[safe])
        joins = np.flatnonzero(side[:-1] & ~side[1:] & ~new_row[begins[1:]])
        names[joins] = mix(names[joins] * np.uint64(0x9FB21C651E98DF25) + mix(names[joins + 1]))
        keep = np.ones(m, dtype=bool)
        keep[joins + 1] = False
        names, begins = names[keep], begins[keep]
    at[begins], at[n] = np.arange(len(names)), len(names)
    safe = low < high
    return names, np.where(safe, at[low], 0), np.where(safe, at[high], 0)


def _windows(text: pa.Array, window: int):
    words, rows, _ = word_hashes(text)
    hashes, starts = window_hashes(words, rows, window)
    return words, rows, hashes, starts


def _owners(rows: np.ndarray, places: np.ndarray, owners: np.ndarray) -> np.ndarray:
    return owners[np.searchsorted(rows, places, side="right") - 1]


def symbol_keys(text: pa.Array, owners: np.ndarray, window: int) -> tuple[np.ndarray, np.ndarray]:
    """Names of all safe symbols, and the hashes of windows that have none, with their documents."""
    words, rows, hashes, starts = _windows(text, window)
    if not len(starts):
        return hashes, np.zeros(0, dtype=np.int64)
    names, first, last = safe_symbols(words, rows, starts, window)
    bare = first >= last
    spans = np.bincount(first[~bare], minlength=len(names) + 1) - np.bincount(last[~bare], minlength=len(names) + 1)
    used = np.cumsum(spans)[:-1] > 0
    # A symbol belongs to the document of any window that relies on it.
    owner_of = np.zeros(len(names), dtype=np.int64)
    owner_of[first[~bare]] = _owners(rows, starts[~bare], owners)
    filled = np.zeros(len(names), dtype=np.int64)
    filled[first[~bare]] = first[~bare]
    owner_of = owner_of[np.maximum.accumulate(filled)]
    keys = np.concatenate([names[used], hashes[bare]])
    return keys, np.concatenate([owner_of[used], _owners(rows, starts[bare], owners)])


def candidate_windows(text: pa.Array, owners: np.ndarray, known: np.ndarray, window: int) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of the windows that may be repeated, given all repeated symbols."""
    words, rows, hashes, starts = _windows(text, window)
    if not len(starts):
        return hashes, np.zeros(0, dtype=np.int64)
    names, first, last = safe_symbols(words, rows, starts, window)
    single = np.concatenate([[0], np.cumsum(~among(names, known))])
    bare = first >= last
    maybe = np.where(bare, among(hashes, known), single[np.maximum(first, last)] == single[first])
    return hashes[maybe], _owners(rows, starts[maybe], owners)


def remove_repeated_passages(docs: DataFrame, window: int = WINDOW) -> DataFrame:
    """What remains of each text without passages that occur elsewhere, one row per input row.

    Every word is removed that lies in a window of ``window`` words whose
    word sequence also starts at another place, in the same text or another.
    Windows are judged on the input texts.  Columns: doc_id, n_words,
    n_removed, kept (the words left, joined by one space).

    A null text has no words.  Repeated rows are copies of each other and so
    lose all windows.  Further columns of ``docs`` are ignored.
    """
    shards = shard_count(docs.sparkSession)
    owned = docs.select(F.coalesce(F.col("doc_id").cast("long"), F.lit(-1).cast("long")).alias("_owner"), "doc_id", text_or_empty().alias("text"))

    def symbols(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held = []
        for batch in batches:
            for a, b in cuts(batch.column(1)):
                part = batch.slice(a, b - a)
                held.append(symbol_keys(part.column(1), part.column(0).to_numpy(), window))
            if sum(len(k) for k, _ in held) > 2_000_000:
                yield occurrences(*map(np.concatenate, zip(*held)), shards)
                held = []
        if held:
            yield occurrences(*map(np.concatenate, zip(*held)), shards)

    def windows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            held = []
            for a, b in cuts(batch.column(1)):
                part = batch.slice(a, b - a)
                known = told_keys(part.column(2), part.column(3))
                held.append(candidate_windows(part.column(1), part.column(0).to_numpy(), known, window))
            if held:
                yield occurrences(*map(np.concatenate, zip(*held)), shards)

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for a, b in cuts(batch.column(1)):
                part = batch.slice(a, b - a)
                words, rows, hashes, starts = _windows(part.column(1), window)
                # Owners can share an id, so each text looks for its own windows among what its id was told.
                hit = starts[among(hashes, told_keys(part.column(2), part.column(3)))]
                edges = np.bincount(hit, minlength=len(words) + 1) - np.bincount(hit + window, minlength=len(words) + 1)[: len(words) + 1]
                gone = np.cumsum(edges)[:-1] > 0
                removed = np.diff(np.concatenate([[0], np.cumsum(gone)])[rows])
                kept = []
                for i, text in enumerate(part.column(1).to_pylist()):
                    split = text.encode().split()
                    if removed[i]:
                        split = [w for w, g in zip(split, gone[rows[i] : rows[i + 1]]) if not g]
                    kept.append(b" ".join(split).decode())
                yield pa.record_batch([part.column(0), pa.array(np.diff(rows)), pa.array(removed), pa.array(kept, pa.string())], ["doc_id", "n_words", "n_removed", "kept"])

    told = saved(tell_owners(owned.select("_owner", "text").mapInArrow(symbols, SHARD_SCHEMA), shards), "passages-symbols")
    suspects = owned.join(told.withColumnRenamed("owner", "_owner"), "_owner")
    sent = suspects.select("_owner", "text", "size", "keys").mapInArrow(windows, SHARD_SCHEMA)
    repeated = saved(tell_owners(sent, shards), "passages-windows")
    repeated = repeated.withColumnRenamed("owner", "_owner")
    hit = small_or_plain(repeated.select("_owner"), 8)
    touched = owned.join(hit, "_owner", "left_semi").join(repeated, "_owner").select("doc_id", "text", "size", "keys")
    nothing = [F.lit(None).cast("long").alias("size"), F.lit(None).cast("binary").alias("keys")]
    final = touched.union(owned.join(hit, "_owner", "left_anti").select("doc_id", "text", *nothing))
    return final.mapInArrow(cut, "doc_id long, n_words long, n_removed long, kept string")


def document_passages(spark: SparkSession, base_dir: str) -> DataFrame:
    """How much of each of ``documents`` is found elsewhere, with a digest of what remains."""
    left = remove_repeated_passages(spark.read.parquet(f"{base_dir}/documents.parquet"))
    return left.select("doc_id", "n_words", "n_removed", F.sha2("kept", 256).alias("kept_sha256"))

"""Tokenized corpora on disk: ids in document order, in compressed blocks that decode in parallel.

A store is a folder of Parquet files with one row per block of whole
documents, in ascending ``doc_id`` order, beside the shared frequency table.
"""

import os
import zlib
from collections.abc import Callable, Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from pulsewatch.llm.range_coder import FrequencyTable, decode, encode
from pulsewatch.llm.tables import saved, text_or_empty
from pulsewatch.session import fresh_folder

# The tokenizer's id for the end of a text.
END_ID = 2
BLOCK_IDS = 1 << 20
MEMO_WORDS = 600_000
# Words that the tokenizer gets as one text.
WORDS_TOGETHER = 50
BLOCK_COLUMNS_ARROW = pa.schema(
    {
        "part": pa.int64(),
        "first": pa.int64(),
        "doc_ids": pa.list_(pa.int64()),
        "lengths": pa.list_(pa.int64()),
        "code": pa.binary(),
        "states": pa.binary(),
        "positions": pa.list_(pa.int64()),
        "checksum": pa.int64(),
    }
)
BLOCK_COLUMNS = BLOCK_COLUMNS_ARROW.names
BLOCK_SCHEMA = (
    "part long, first long, doc_ids array<long>, lengths array<long>, "
    "code binary, states binary, positions array<long>, checksum long"
)


def tokenizer_path(tokenizer_dir: str | None = None) -> str:
    """The file ``word_bpe_49k.json`` in ``tokenizer_dir`` (default: the environment's TOKENIZER_DIR)."""
    return os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")


@lru_cache(maxsize=1)  # a worker process keeps its words from task to task
def word_tokenizer(definition: str) -> Callable[[list[bytes]], list[np.ndarray]]:
    """A function from UTF-8 texts to the ids of each.

    For tokenizers whose tokens never span white space; ``definition`` is the
    content of the tokenizer's file.  The ids of up to ``MEMO_WORDS`` words
    are remembered, because most of a text's words have been seen before.
    """
    encode, memo = word_encoder(definition), {}

    def ids_of(texts: list[bytes]) -> list[np.ndarray]:
        split = [t.split() for t in texts]
        new = list(set().union(*split).difference(memo))
        memo.update(encode(new))
        ids = [np.frombuffer(b"".join(map(memo.__getitem__, words)), "<u4") for words in split]
        for w in new[: max(0, len(memo) - MEMO_WORDS)]:
            del memo[w]
        return ids

    return ids_of


def word_encoder(definition: str) -> Callable[[list[bytes]], dict[bytes, bytes]]:
    """A function from words to the ids of each on its own, as bytes.

    A call to the tokenizer costs more than a word does, so words go in
    together, kept apart by a special token, at which tokenizers cut a text
    before anything else.
    """
    from tokenizers import Tokenizer

    os.environ["TOKENIZERS_PARALLELISM"] = "false"
    tokenizer = Tokenizer.from_str(definition)
    added = tokenizer.get_added_tokens_decoder().items()
    cuts = [(i, t.content) for i, t in added if t.special and not (t.normalized or t.single_word or t.lstrip or t.rstrip)]

    def ids(texts: list[str]) -> list[np.ndarray]:
        return [np.array(e.ids, "<u4") for e in tokenizer.encode_batch_fast(texts, add_special_tokens=False)]

    def encode(words: list[bytes]) -> dict[bytes, bytes]:
        size, found = WORDS_TOGETHER if cuts else 1, {}
        cut_id, cut = cuts[0] if cuts else (None, "")
        groups = [words[a : a + size] for a in range(0, len(words), size)]
        for group, x in zip(groups, ids([cut.join(map(bytes.decode, g)) for g in groups])):
            ends = (4 * np.flatnonzero(x == cut_id)).tolist() if cuts else []
            if len(ends) == len(group) - 1:
                data = x.tobytes()
                found.update(zip(group, [data[a:b] for a, b in zip([0, *[e + 4 for e in ends]], [*ends, len(data)])]))
            else:  # a word holds the special token itself
                found.update(zip(group, [y.tobytes() for y in ids([w.decode() for w in group])]))
        return found

    return encode


def tokenize(docs: DataFrame, definition: str, end_id: int, id_type: str = "<u4") -> DataFrame:
    """The ids of each whole text followed by ``end_id``: doc_id, ids (numbers of ``id_type`` as bytes)."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        ids_of = word_tokenizer(definition)
        for batch in batches:
            for a in range(0, len(batch), 500):
                part = batch.slice(a, 500)
                ids = [np.append(x, end_id).astype(id_type).tobytes() for x in ids_of(part.column(1).to_pylist())]
                yield pa.record_batch([part.column(0), pa.array(ids, pa.binary())], ["doc_id", "ids"])

    text = text_or_empty().cast("binary").alias("text")
    return docs.select(F.col("doc_id").cast("long"), text).mapInArrow(run, "doc_id long, ids binary")


def count_ids(ids: DataFrame, size: int, id_type: str) -> np.ndarray:
    """How often each id below ``size`` occurs; at most ``size`` rows reach the driver."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = np.zeros(size, dtype=np.int64)
        for batch in batches:
            for x in batch.column(0):
                counts += np.bincount(np.frombuffer(x.as_py(), id_type), minlength=size)
        seen = np.flatnonzero(counts)
        yield pa.record_batch([pa.array(seen), pa.array(counts[seen])], ["id", "n"])

    found = ids.select("ids").mapInArrow(run, "id long, n long").groupBy("id").agg(F.sum("n").alias("n")).toPandas()
    counts = np.zeros(size, dtype=np.int64)
    counts[found["id"].to_numpy(dtype=np.int64)] = found["n"]
    return counts


def write_store(docs: DataFrame, path: str, tokenizer_file: str, end_id: int) -> None:
    """Tokenize all ``docs`` and write their ids to a new store at ``path``.

    Documents come in ascending ``doc_id`` order, null ids first; rows that
    share an id are ordered by their ids' bytes.  A null text gives only the
    end id.  Further columns of ``docs`` are ignored.
    """
    from tokenizers import Tokenizer

    spark = docs.sparkSession
    with open(tokenizer_file, encoding="utf-8") as f:
        definition = f.read()
    size = max(Tokenizer.from_str(definition).get_vocab_size(), end_id + 1)
    id_type = "<u2" if size <= 1 << 16 else "<u4"
    ids = saved(tokenize(docs, definition, end_id, id_type), "token-ids")
    counts = count_ids(ids, size, id_type)
    shared = spark.sparkContext.broadcast(counts)  # one number per vocabulary entry

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        table, part = FrequencyTable.from_counts(shared.value), TaskContext.get().partitionId()
        held, names, length, first = [], [], 0, 0

        def block() -> pa.RecordBatch:
            code, states, positions, checksum = encode(np.concatenate(held), table)
            row = [part, first, names, [len(x) for x in held], code, states, positions, checksum]
            return pa.RecordBatch.from_pylist([dict(zip(BLOCK_COLUMNS, row))], BLOCK_COLUMNS_ARROW)

        for batch in batches:
            for name, x in zip(batch.column(0).to_pylist(), batch.column(1)):
                held.append(np.frombuffer(x.as_py(), id_type))
                names.append(name)
                length += len(held[-1])
                if length >= BLOCK_IDS:
                    yield block()
                    first += length
                    held, names, length = [], [], 0
        if held:
            yield block()

    parts = int(spark.conf.get("spark.sql.shuffle.partitions"))
    ordered = ids.repartitionByRange(parts, "doc_id").sortWithinPartitions("doc_id", "ids")
    ordered.mapInArrow(run, BLOCK_SCHEMA).write.parquet(f"{path}/blocks")
    frequencies = spark.createDataFrame([(counts.astype("<i8").tobytes(),)], "counts binary")
    frequencies.coalesce(1).write.parquet(f"{path}/frequencies")


def read_store(spark: SparkSession, path: str, digest: Callable[[np.ndarray], int], name: str = "digest") -> DataFrame:
    """Decode a store, block by block: doc_id, start, n_tokens, and ``digest`` of each document's ids.

    ``start`` is the number of ids before the document in the whole store.
    """
    blocks = spark.read.schema(BLOCK_SCHEMA).parquet(f"{path}/blocks")
    shared = spark.sparkContext.broadcast(spark.read.parquet(f"{path}/frequencies").first()["counts"])
    columns = ["part", "doc_id", "place", "n_tokens", name]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        table = FrequencyTable.from_counts(np.frombuffer(shared.value, "<i8"))
        for batch in batches:
            for i in range(len(batch)):
                b = batch.slice(i, 1).to_pylist()[0]
                lengths = np.array(b["lengths"], dtype=np.int64)
                ids = decode(b["code"], b["states"], b["positions"], b["checksum"], int(lengths.sum()), table)
                ends = np.cumsum(lengths)
                found = [digest(ids[e - n : e]) for e, n in zip(ends, lengths)]
                rows = [np.full(len(lengths), b["part"]), b["doc_ids"], b["first"] + ends - lengths, lengths, found]
                yield pa.record_batch([pa.array(r, pa.int64()) for r in rows], columns)

    read = blocks.mapInArrow(run, f"part long, doc_id long, place long, n_tokens long, {name} long")
    sizes = blocks.groupBy("part").agg(F.sum(F.aggregate("lengths", F.lit(0).cast("long"), lambda a, n: a + n)).alias("n"))
    earlier = Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    starts = sizes.select("part", F.coalesce(F.sum("n").over(earlier), F.lit(0)).alias("before"))
    # One row per written file.
    placed = read.join(F.broadcast(starts), "part")
    return placed.select("doc_id", (F.col("before") + F.col("place")).alias("start"), "n_tokens", name)


def ids_checksum(ids: np.ndarray) -> int:
    """Unsigned CRC-32 of the ids as little-endian 32-bit numbers."""
    return zlib.crc32(ids.astype("<u4").tobytes())


def stored_tokens(spark: SparkSession, base_dir: str, tokenizer_dir: str | None = None) -> DataFrame:
    """Write all of ``documents`` to a token store, read it back, and list where each document lies.

    ``tokenizer_dir`` is that of ``tokenizer_path``.
    """
    path = fresh_folder(spark, "token-store")
    write_store(spark.read.parquet(f"{base_dir}/documents.parquet"), path, tokenizer_path(tokenizer_dir), END_ID)
    return read_store(spark, path, ids_checksum, "ids_crc32")

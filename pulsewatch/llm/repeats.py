"""Finding 64-bit keys that occur more than once in a corpus, and telling the documents that hold them.

Keys travel in packed arrays, dealt to shards by their value.  A key that one
batch already holds twice is known to be repeated: its documents are told at
once and a single mark goes to its shard, so a key that half the corpus
shares adds one entry per batch and never gathers in one task.
"""

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

SHARD_SCHEMA = "shard int, kind int, size long, keys binary, owners binary"
ARROW_SCHEMA = pa.schema(
    {"shard": pa.int32(), "kind": pa.int32(), "size": pa.int64(), "keys": pa.binary(), "owners": pa.binary()}
)
# An occurrence to be matched; a key known to be repeated; a repeated key for its owner.
SEEN, KNOWN, TOLD = 0, 1, 2


def shard_count(spark: SparkSession) -> int:
    """One shard per shuffle partition, so their size follows the cluster's settings."""
    return int(spark.conf.get("spark.sql.shuffle.partitions"))


def pack(values: np.ndarray) -> bytes:
    """64-bit numbers, compressed byte plane by byte plane."""
    return pa.compress(np.ascontiguousarray(values.view(np.uint8).reshape(-1, 8).T).tobytes(), "zstd", asbytes=True)


def unpack(data: bytes, size: int, kind: type = np.uint64) -> np.ndarray:
    planes = np.frombuffer(pa.decompress(data, 8 * size, "zstd"), dtype=np.uint8).reshape(8, size)
    return np.ascontiguousarray(planes.T).reshape(-1).view(kind)


def _dealt(shard: np.ndarray, kind: int, keys: np.ndarray, owners: np.ndarray) -> list[tuple]:
    order = np.argsort(shard, kind="stable")
    cuts = np.flatnonzero(np.diff(shard[order], prepend=-1))
    rows = []
    for a, b in zip(cuts, [*cuts[1:], len(order)]):
        part = order[a:b]
        rows.append((int(shard[part[0]]), kind, b - a, pack(keys[part]), pack(owners[part])))
    return rows


def _batch(rows: list[tuple]) -> pa.RecordBatch:
    columns = list(zip(*rows)) if rows else [[]] * 5
    return pa.record_batch([pa.array(c, f.type) for c, f in zip(columns, ARROW_SCHEMA)], schema=ARROW_SCHEMA)


def _owner_shard(owners: np.ndarray, shards: int) -> np.ndarray:
    spread = owners.view(np.uint64) * np.uint64(0x9E3779B97F4A7C15)
    return ((spread >> np.uint64(32)) % np.uint64(shards)).astype(np.int64)


def occurrences(keys: np.ndarray, owners: np.ndarray, shards: int) -> pa.RecordBatch:
    """Rows to send for the keys that one batch of documents holds; ``owners`` names each key's document."""
    order = np.lexsort((owners, keys))
    keys, owners = keys[order], owners[order]
    again = np.concatenate([[False], keys[1:] == keys[:-1]]) if len(keys) else np.zeros(0, dtype=bool)
    repeated = again | np.concatenate([again[1:], [False]]) if len(keys) else again
    shard = (keys % np.uint64(shards)).astype(np.int64)
    mark = repeated & ~again
    other = np.concatenate([[True], owners[1:] != owners[:-1]]) if len(keys) else again
    told = repeated & (other | ~again)
    rows = _dealt(shard[~repeated], SEEN, keys[~repeated], owners[~repeated])
    rows += _dealt(shard[mark], KNOWN, keys[mark], owners[mark])
    rows += _dealt(_owner_shard(owners[told], shards), TOLD, keys[told], owners[told])
    return _batch(rows)


def tell_owners(sent: DataFrame, shards: int) -> DataFrame:
    """For each owner with repeated keys, these keys: owner, size, keys (packed)."""

    def match(group: pa.Table) -> pa.Table:
        kind = group.column("kind").to_numpy()
        forward = group.filter(pa.array(kind == TOLD))
        rows = group.filter(pa.array(kind != TOLD)).to_pylist()
        if not rows:
            return forward
        keys = np.concatenate([unpack(r["keys"], r["size"]) for r in rows])
        owners = np.concatenate([unpack(r["owners"], r["size"], np.int64) for r in rows])
        known = np.repeat([r["kind"] == KNOWN for r in rows], [r["size"] for r in rows])
        _, which, counts = np.unique(keys, return_inverse=True, return_counts=True)
        counts[which[known]] = 2
        hit = (counts[which] > 1) & ~known
        found = _dealt(_owner_shard(owners[hit], shards), TOLD, keys[hit], owners[hit])
        return pa.concat_tables([forward, pa.Table.from_batches([_batch(found)])])

    def gather(group: pa.Table) -> pa.Table:
        rows = group.to_pylist()
        keys = np.concatenate([unpack(r["keys"], r["size"]) for r in rows])
        owners = np.concatenate([unpack(r["owners"], r["size"], np.int64) for r in rows])
        order = np.lexsort((keys, owners))
        keys, owners = keys[order], owners[order]
        cuts = np.flatnonzero(np.concatenate([[True], owners[1:] != owners[:-1]]))
        ends = [*cuts[1:], len(owners)]
        packed = [pack(keys[a:b]) for a, b in zip(cuts, ends)]
        return pa.table({"owner": owners[cuts], "size": np.array(ends) - cuts, "keys": pa.array(packed, pa.binary())})

    matched = sent.groupBy("shard").applyInArrow(match, SHARD_SCHEMA)
    return matched.groupBy("shard").applyInArrow(gather, "owner long, size long, keys binary")


def told_keys(sizes: pa.Array, keys: pa.Array) -> np.ndarray:
    """All keys told to a batch of owners, in order; null where an owner was told nothing."""
    parts = [unpack(k, n) for n, k in zip(sizes.to_pylist(), keys.to_pylist()) if k is not None]
    return np.unique(np.concatenate([np.zeros(0, dtype=np.uint64), *parts]))


def among(values: np.ndarray, known: np.ndarray) -> np.ndarray:
    """Which values are among the sorted ``known``."""
    if not len(known):
        return np.zeros(len(values), dtype=bool)
    return known[np.minimum(np.searchsorted(known, values), len(known) - 1)] == values


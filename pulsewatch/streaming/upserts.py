"""Keyed tables kept current from a stream by upsert, and small tables kept batch by batch.

An upserted table holds one row per key, dealt to buckets by the key.  A
micro-batch folds its rows into the buckets that it has keys of: per key, the
row that is newest by an ordering wins, so an older row never replaces a newer
one and applying a batch twice changes nothing.  Files of other buckets stay.

Small tables of a few rows, such as where each log partition ends, are kept as
one snapshot per micro-batch.  A replayed batch starts from the one before it.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pulsewatch.session import path_exists
from pulsewatch.sources.stored import BUCKET, bucket_of_key, change_parts, read_parts, start_parts

SNAPSHOT_PREFIX = "snapshot="


def _fs(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    return p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), p


def snapshot_ids(spark: SparkSession, path: str) -> list[int]:
    """Batch ids of the complete snapshots under ``path``, in rising order."""
    fs, root = _fs(spark, path)
    if not fs.exists(root):
        return []
    ids = []
    for status in fs.listStatus(root):
        name = status.getPath().getName()
        if status.isDirectory() and name.startswith(SNAPSHOT_PREFIX):
            if fs.exists(spark.sparkContext._jvm.org.apache.hadoop.fs.Path(status.getPath(), "_SUCCESS")):
                ids.append(int(name[len(SNAPSHOT_PREFIX):]))
    return sorted(ids)


def read_table(spark: SparkSession, path: str, before: int | None = None) -> DataFrame | None:
    """The latest complete snapshot (older than batch ``before`` when given), or None."""
    ids = [i for i in snapshot_ids(spark, path) if before is None or i < before]
    if not ids:
        return None
    return spark.read.parquet(f"{path.rstrip('/')}/{SNAPSHOT_PREFIX}{ids[-1]:012d}")


def newest_per_key(rows: DataFrame, key: str, order: list[str]) -> DataFrame:
    """Per key, the row that is greatest by ``order`` (a hash aggregate, combined map-side)."""
    values = [c for c in rows.columns if c != key]
    best = rows.groupBy(key).agg(F.max_by(F.struct(*values), F.struct(*order)).alias("_row"))
    return best.select(key, *[F.col(f"_row.{c}").alias(c) for c in values])


def upsert_writer(path: str, key: str, order: list[str], buckets: int = 16):
    """A ``foreachBatch`` function upserting each batch into the keyed table at ``path``.

    A table keeps its number of buckets for life.
    """

    def write(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        incoming = newest_per_key(batch, key, order).withColumn(BUCKET, bucket_of_key(key, buckets)).persist()
        merge = lambda old: newest_per_key(old.unionByName(incoming), key, order)
        try:
            if not path_exists(spark, path):
                start_parts(incoming, path, BUCKET)
            else:
                change_parts(spark, path, BUCKET, incoming, merge)
        finally:
            incoming.unpersist()

    return write


def read_upserted(spark: SparkSession, path: str) -> DataFrame:
    """The rows of an upserted table."""
    return read_parts(spark, path, BUCKET).drop(BUCKET)

"""Micro-batch sinks that deliver every change once.

Each micro-batch is written to its own ``batch_id=N`` folder.  A batch that is
replayed after a failure is skipped if its folder is already complete, and
replaces what a broken attempt left otherwise.  So neither a reader of the
whole folder nor a stream that follows it sees a change twice.  An output
folder belongs to one checkpoint, which numbers its batches.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from pulsewatch.functions.codec import status_json

# Gap between the sequence numbers of consecutive micro-batches in one log partition.
BATCH_SEQUENCE_STRIDE = 100_000_000_000


def write_batch_once(rows: DataFrame, path: str, batch_id: int) -> None:
    """Write a micro-batch to its folder under ``path`` unless a complete copy is there."""
    spark, folder = rows.sparkSession, f"{path.rstrip('/')}/batch_id={int(batch_id)}"
    done = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(folder, "_SUCCESS")
    if not done.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).exists(done):
        rows.write.mode("overwrite").parquet(folder)


def number_within(df: DataFrame, group: str, order: list[str], bucket: Column) -> DataFrame:
    """Add ``position`` 1..n within each ``group``, rising with ``order``.

    ``bucket`` must rise with ``order`` and cut a group into parts that one
    task can sort.  Rows per bucket (a small table) give each bucket's first
    position, so no group is numbered in a single task, and positions depend
    on the rows alone, not on how Spark spreads them.
    """
    placed = df.withColumn("_bucket", F.coalesce(bucket.cast("long"), F.lit(-(1 << 63))))
    sizes = placed.groupBy(F.col(group).alias("_group"), F.col("_bucket").alias("_part")).agg(F.count("*").alias("_n"))
    earlier = Window.partitionBy("_group").orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    starts = sizes.select("_group", "_part", F.coalesce(F.sum("_n").over(earlier), F.lit(0)).alias("_before"))
    located = placed.join(starts, F.col(group).eqNullSafe(F.col("_group")) & (F.col("_bucket") == F.col("_part")))
    own = F.row_number().over(Window.partitionBy(group, "_bucket").orderBy(*order))
    return located.withColumn("position", F.col("_before") + own).drop("_group", "_part", "_bucket", "_before")


def status_messages(changes: DataFrame, batch_id: int, hub: str = "status", partitions: int = 4) -> DataFrame:
    """Changes of one micro-batch as status log messages (plus their typed columns).

    A machine always lands in the same log partition, so its changes stay in
    order there; sequence numbers rise with the batch and, within it, with
    the change time.
    """
    partition = F.pmod(F.xxhash64("machine_name"), F.lit(int(partitions))).cast("string")
    keyed = changes.withColumn("partition_id", partition)
    seconds = F.floor(F.unix_micros("change_time") / 1_000_000)
    keyed = number_within(keyed, "partition_id", ["change_time", "machine_name", "status"], seconds)
    return keyed.select(
        F.lit(hub).alias("hub"),
        "partition_id",
        (F.lit(int(batch_id) * BATCH_SEQUENCE_STRIDE) + F.col("position")).cast("long").alias("sequence_number"),
        F.current_timestamp().alias("enqueued_time"),
        status_json("machine_name", "change_time", "status").cast("binary").alias("body"),
        *[c for c in changes.columns],
    )


def status_log_writer(path: str, hub: str = "status", partitions: int = 4):
    """A ``foreachBatch`` function appending each batch's changes to a status log folder."""

    def write(batch: DataFrame, batch_id: int) -> None:
        kept = batch.persist()  # a batch's stateful rows are computed once
        try:
            write_batch_once(status_messages(kept, batch_id, hub, partitions), path, batch_id)
        finally:
            kept.unpersist()

    return write


def batch_folder_writer(path: str):
    """A ``foreachBatch`` function writing each batch as it is, one folder per batch."""

    def write(batch: DataFrame, batch_id: int) -> None:
        write_batch_once(batch, path, batch_id)

    return write

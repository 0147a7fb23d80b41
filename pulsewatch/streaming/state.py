"""Reading a tracker's stored per-machine state from its checkpoint."""

from collections.abc import Iterable
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


def tracker_state(spark: SparkSession, checkpoint: str, batch_id: int | None = None) -> DataFrame:
    """The watermark-clock tracker's state: machine_name, status, timeout_at.

    Read with Spark's state data source, as of the latest committed batch
    (or ``batch_id``), so it shows what the tracker will resume from.
    """
    reader = spark.read.format("statestore")
    if batch_id is not None:
        reader = reader.option("batchId", int(batch_id))
    state = reader.load(checkpoint)
    machines = state.select(F.inline("value.groupState.machines"))
    return machines.select("machine_name", "status", F.timestamp_millis("timeout_ms").alias("timeout_at"))


def tracker_states(spark: SparkSession, checkpoint: str, batch_ids: Iterable[int]) -> DataFrame:
    """The watermark-clock tracker's state after each of several batches, with their ``batch_id``.

    Spark skips the batch without data at the end of a run if the watermark
    has not moved; the state is then that of the batch before.  Spark keeps
    the state of the last 100 batches, unless set otherwise.
    """
    last = spark.read.format("state-metadata").load(checkpoint).agg(F.max("maxBatchId")).first()[0]
    states = [tracker_state(spark, checkpoint, min(b, last)).withColumn("batch_id", F.lit(b).cast("long")) for b in batch_ids]
    return reduce(DataFrame.unionByName, states)

"""Reading archived message logs with their fixed envelope schemas.

The archive keeps every message of a log as one row: its position (hub,
partition, sequence number), the time the log accepted it and the raw body.
Readers compare the files' own schema with the expected one, so a missing
column or one of the wrong type fails at once rather than reading as NULL.
"""

from pyspark.sql import DataFrame, SparkSession

from pulsewatch.schemas import BEAT_LOG_SCHEMA, POSITION, START_MARKS_SCHEMA, STATUS_LOG_SCHEMA

# Formats whose files name the types of their columns.
TYPED_FORMATS = ("parquet", "orc")


def _check_schema(df: DataFrame, expected, path: str) -> DataFrame:
    got = {f.name: f.dataType for f in df.schema.fields}
    for field in expected.fields:
        if field.name not in got:
            raise ValueError(f"{path}: column {field.name} is missing")
        if got[field.name] != field.dataType:
            raise ValueError(
                f"{path}: column {field.name} is {got[field.name].simpleString()}, "
                f"expected {field.dataType.simpleString()}"
            )
    return df.select(*[f.name for f in expected.fields])


def _read(spark: SparkSession, path: str, schema, fmt: str) -> DataFrame:
    reader = spark.read.format(fmt)
    if fmt not in TYPED_FORMATS:
        reader = reader.schema(schema)
    return spread(_check_schema(reader.load(path), schema, path))


def spread(df: DataFrame, min_partitions: int | None = None) -> DataFrame:
    """Spread an input that arrives in fewer splits than the cluster has cores.

    A log of a few large files (or one file with one row group) is read by
    one task, and parsing its bodies would run on one core.  Such an input
    is redistributed by log position first: dealing rows out in turn would
    make each task hold and sort its whole split.  A large archive already
    arrives in many splits and is returned unchanged, without a shuffle.
    """
    target = min_partitions or df.sparkSession.sparkContext.defaultParallelism
    if df.rdd.getNumPartitions() >= target:
        return df
    return df.repartition(target, *POSITION)


def read_beat_log(spark: SparkSession, path: str, fmt: str = "parquet") -> DataFrame:
    """Archived heartbeat messages: hub, partition_id, sequence_number, enqueued_time, body, landed_at."""
    return _read(spark, path, BEAT_LOG_SCHEMA, fmt)


def read_status_log(spark: SparkSession, path: str, fmt: str = "parquet") -> DataFrame:
    """Archived status change messages: hub, partition_id, sequence_number, enqueued_time, body."""
    return _read(spark, path, STATUS_LOG_SCHEMA, fmt)


def read_start_marks(spark: SparkSession, path: str, fmt: str = "parquet") -> DataFrame:
    """Saved start positions: hub, partition_id, sequence_number, taken_at."""
    return _read(spark, path, START_MARKS_SCHEMA, fmt)


def stream_log(
    spark: SparkSession,
    path: str,
    schema=BEAT_LOG_SCHEMA,
    fmt: str = "parquet",
    max_files_per_trigger: int | None = None,
    max_file_age: str = "365d",
) -> DataFrame:
    """A folder of log files read as a stream, files taken in arrival order.

    With ``max_files_per_trigger=1`` each landed file is its own micro-batch,
    which makes batch boundaries (and so watermark-driven results) repeatable.
    Spark skips files whose modification time is more than ``max_file_age``
    behind the newest one, and remembers the names of all younger ones.
    """
    reader = spark.readStream.format(fmt).schema(schema).option("latestFirst", "false").option("maxFileAge", max_file_age)
    if max_files_per_trigger is not None:
        reader = reader.option("maxFilesPerTrigger", str(int(max_files_per_trigger)))
    return reader.load(path)

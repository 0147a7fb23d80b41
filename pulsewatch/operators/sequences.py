"""Ordered-neighbour and exact-quantile building blocks that tolerate hot keys.

A window partitioned by a key sorts all of that key's rows in one task.  Here
values are first cut into fixed-width buckets: neighbours inside a bucket come
from a window over (key, bucket), and the neighbour across a bucket boundary
from a second, small window over each key's bucket summaries.  No task ever
holds more than one bucket of one key.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from pulsewatch.functions.timeutil import floor_multiple, micros


def _numeric(col: Column, is_time: bool) -> Column:
    return micros(col) if is_time else col


def neighbour_pairs(
    df: DataFrame, keys: list[str], value: str, bucket_width: int, is_time: bool = False
) -> DataFrame:
    """Consecutive distinct values per key: columns ``*keys, prev, value``.

    Repeated values count once.  ``bucket_width`` is in the value's units
    (microseconds for timestamps).
    """
    number = _numeric(F.col("v"), is_time)
    d = df.select(*keys, F.col(value).alias("v")).distinct().withColumn(
        "bucket", (floor_multiple(number, bucket_width) / F.lit(int(bucket_width))).cast("long")
    )
    w = Window.partitionBy(*keys, "bucket").orderBy("v")
    ordered = d.withColumn("prev", F.lag("v").over(w))
    inside = ordered.where(F.col("prev").isNotNull()).select(*keys, "prev", "v")
    # The summaries read the window's output too, so both branches share one
    # shuffle (Spark reuses the exchange) and the input is scanned once.
    summaries = ordered.groupBy(*keys, "bucket").agg(
        F.min("v").alias("lo"), F.max("v").alias("hi"), F.count("prev").alias("_inner")
    )
    w2 = Window.partitionBy(*keys).orderBy("bucket")
    across = (
        summaries.select(*keys, F.lag("hi").over(w2).alias("prev"), F.col("lo").alias("v"), "_inner")
        .where(F.col("prev").isNotNull() & (F.col("_inner") >= 0))
        .drop("_inner")
    )
    return inside.unionByName(across).withColumnRenamed("v", value)


def latest_before(points: DataFrame, events: DataFrame, key: str, bucket_width: int) -> DataFrame:
    """Each point with its key's latest event at or before it, or null: the points' columns and ``found``.

    ``points`` and ``events`` have ``key`` and a timestamp ``time``; ``found``
    is the event's struct, and the greatest wins among events at one time.
    Both are put in order together, bucket by bucket; events of earlier
    buckets come from one row per bucket, so no task holds a hot key.
    """
    extra = [c for c in points.columns if c not in (key, "time")]
    rows = points.select(key, "time", F.lit(True).alias("_point"), F.struct(F.lit(1), *extra).alias("_extra")).unionByName(
        events.groupBy(key, "time").agg(F.max("found").alias("found")).withColumn("_point", F.lit(False)), allowMissingColumns=True
    )
    rows = rows.withColumn("_bucket", floor_multiple(micros("time"), bucket_width))
    so_far = Window.partitionBy(key, "_bucket").orderBy("time", "_point").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    rows = rows.withColumn("found", F.last("found", ignorenulls=True).over(so_far))
    # Read from the ordered rows, so that both branches share one shuffle.
    ends = rows.groupBy(key, "_bucket").agg(F.max_by("found", F.struct("time", "_point")).alias("_last"))
    earlier = Window.partitionBy(key).orderBy("_bucket").rowsBetween(Window.unboundedPreceding, -1)
    ends = ends.select(key, "_bucket", F.last("_last", ignorenulls=True).over(earlier).alias("_before"))
    return rows.where("_point").join(ends, [key, "_bucket"], "left").select(
        key, "time", *[F.col(f"_extra.{c}") for c in extra], F.coalesce("found", "_before").alias("found")
    )


def distribution_stats(df: DataFrame, keys: list[str], value: str, range_width: float = 1.0) -> DataFrame:
    """Exact count, min, max, mean and lower median of ``value`` per key.

    Values are counted per distinct value, then per range of ``range_width``.
    The ranges' counts tell in which one a key's median lies, and only that
    range's values are sorted.  Columns: ``*keys, n, min, max, mean, median``.
    ``keys`` and ``value`` must not be null.
    """
    counts = df.groupBy(*keys, value).agg(F.count("*").alias("c")).withColumn("range", F.floor(F.col(value) / F.lit(range_width)))
    ranges = counts.groupBy(*keys, "range").agg(
        F.sum("c").alias("c"),
        F.min(value).alias("min"),
        F.max(value).alias("max"),
        F.sum(F.col(value) * F.col("c")).alias("total"),
    )
    in_order = Window.partitionBy(*keys).orderBy("range").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    ranges = ranges.withColumn("cum", F.sum("c").over(in_order)).withColumn("n", F.sum("c").over(Window.partitionBy(*keys)))
    # The first range that reaches half of the count holds the median.
    middle = F.min(F.when(F.col("cum") * 2 >= F.col("n"), F.struct("range", (F.col("cum") - F.col("c")).alias("before"))))
    stats = ranges.groupBy(*keys).agg(
        F.sum("c").alias("n"),
        F.min("min").alias("min"),
        F.max("max").alias("max"),
        (F.sum("total") / F.sum("c")).alias("mean"),
        middle.alias("middle"),
    )
    stats = stats.select(*keys, "n", "min", "max", "mean", "middle.range", "middle.before")
    within = Window.partitionBy(*keys).orderBy(value).rowsBetween(Window.unboundedPreceding, Window.currentRow)
    reached = counts.join(stats, [*keys, "range"]).withColumn("cum", F.col("before") + F.sum("c").over(within))
    return (
        reached.where(F.col("cum") * 2 >= F.col("n"))
        .groupBy(*keys, "n", "min", "max", "mean")
        .agg(F.min(value).alias("median"))
    )

"""Intermediate tables kept in the cluster's shared folder, and small Column helpers."""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pulsewatch.session import fresh_folder

# Everything between words: the space and the control characters tab to carriage return.
SPACES = r"[\x20\x09-\x0D]+"
WORD = r"[^\x20\x09-\x0D]+"


def saved(df: DataFrame, name: str) -> DataFrame:
    """``df`` written to the shared checkpoint folder and read back.

    Cuts the lineage: later jobs read the files, so losing an executor never
    repeats the work above them and every reader sees the same rows.
    """
    path = fresh_folder(df.sparkSession, name)
    df.write.option("compression", "zstd").parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """``body`` applied to ``value``, which is computed once however often ``body`` uses it."""
    return F.get(F.transform(F.array(value), lambda x: body(x)), F.lit(0))


def text_or_empty(column: str = "text") -> Column:
    return F.coalesce(F.col(column), F.lit(""))


def document_mark() -> Column:
    """One number for a row's ``doc_id`` and ``text``; rows that agree in both share it."""
    return F.xxhash64(F.col("doc_id").cast("long"), text_or_empty())


def word_count(text: Column) -> Column:
    """Number of words of a text as a long; 0 for null."""
    return F.coalesce(F.regexp_count(text, F.lit(WORD)), F.lit(0)).cast("long")


def small_or_plain(df: DataFrame, row_bytes: int, items: str | None = None, max_bytes: int = 32 << 20) -> DataFrame:
    """``df``, marked for broadcast if its counted rows of ``row_bytes`` fit in ``max_bytes``.

    Meant for saved tables, which are quick to count.  If rows hold an array,
    ``items`` names it, and each of its elements counts as a row.  Larger
    tables are joined by shuffling.
    """
    rows = df.count() if items is None else df.agg(F.coalesce(F.sum(1 + F.size(items)), F.lit(0))).first()[0]
    return F.broadcast(df) if rows * row_bytes <= max_bytes else df

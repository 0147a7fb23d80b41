"""From raw documents to packed training batches, one stage after the other.

Every stage reads what its predecessor kept; its result is written to the
shared checkpoint folder before the next stage starts.
"""

from pyspark.sql import DataFrame, SparkSession

from pulsewatch.llm.line_copies import remove_repeated_lines
from pulsewatch.llm.mixing import mixed_documents
from pulsewatch.llm.near_copies import keep_one_per_family
from pulsewatch.llm.packing import pack_documents
from pulsewatch.llm.quality_model import keep_good
from pulsewatch.llm.tables import saved
from pulsewatch.llm.token_store import tokenizer_path


def drop_poor_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that the quality model accepts."""
    return keep_good(docs)


def drop_repeated_lines(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents without lines that an earlier one has; those of which under a quarter is left go.

    A near copy keeps at most about a fifth of its words, a scrap that no later
    stage could tell from a short document.
    """
    return remove_repeated_lines(docs, least_left=25)


def drop_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of each near-duplicate family."""
    return keep_one_per_family(docs)


def mix(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents as often as the mix of sources takes them."""
    return mixed_documents(docs)


def pack(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Batches of sequences of similar length."""
    return pack_documents(docs, tokenizer_path())


STAGES = [
    ("quality classifier", drop_poor_documents),
    ("line dedup", drop_repeated_lines),
    ("n-gram Jaccard join", drop_near_copies),
    ("mixing sources", mix),
    ("packing", pack),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All stages over ``documents``; the packed sequences."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    for name, stage in STAGES[:-1]:
        docs = saved(stage(spark, docs, sf_dir), name.replace(" ", "-"))
    return STAGES[-1][1](spark, docs, sf_dir)

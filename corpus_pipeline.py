"""From raw documents to packed training sequences, in five stages.

Each stage takes (spark, docs, folder) and returns a DataFrame. All but the last keep the columns of
``documents``; ``run`` writes each result as Parquet and reads it again for the next stage, so a lost
executor or a restart never costs more than one stage.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from crawlsift.llm import exact, near, packing, privacy, quality
from crawlsift.llm.jobs import tokenizer
from crawlsift.llm.steps import stored


def quality_rules(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents that pass the plain limits and aren't outliers of their language and source."""
    return quality.judged(docs, carry=True).filter("kept").select("row.*")


def exact_dedup(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """One document of each group of equal texts."""
    return exact.without_exact_copies(docs)


def near_dedup(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """One document of each group of near copies: texts that share 80 % of their shingles.

    With 30 bands of 5 a pair at 80 % is missed once in 150,000.
    """
    dropped = near.near_copies(docs, percent=80, bands=30).filter("not kept").select("doc_id").distinct()
    return docs.join(dropped, "doc_id", "left_anti").select(*docs.columns)


def personal_data(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents with personal data, and terms that give it away, replaced by its kind."""
    return privacy.sanitised(docs)


def packing_stage(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """The pieces of each document in sequences of 2048 tokens."""
    return packing.packed(docs, tokenizer("byte_bpe_50k.json"))


STAGES = [
    ("quality rules", quality_rules),
    ("exact dedup", exact_dedup),
    ("near dedup", near_dedup),
    ("personal data", personal_data),
    ("packing", packing_stage),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """The packed sequences of the folder's ``documents``."""
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, folder), "pipeline-" + name.replace(" ", "-"))
    return docs

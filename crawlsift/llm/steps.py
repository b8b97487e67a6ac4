"""Steps that the operators share: written intermediate tables and fixed Arrow schemas."""

from __future__ import annotations

import gc
from collections.abc import Callable, Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from crawlsift.session import discard, materialize, ship_package

__all__ = ["discard", "in_arrow", "keyed", "stored", "tidy"]


def stored(df: DataFrame, name: str) -> DataFrame:
    """``df`` written once under the shared checkpoint folder and read back.

    A lost executor then costs one step, not the job.
    """
    tidy(df.sparkSession)
    return materialize(df, name)


def tidy(spark: SparkSession) -> None:
    """Let Spark delete the shuffle files of finished steps, so disk use is that of the largest step.

    It does so once nothing refers to a step's DataFrame, so steps aren't kept in variables.
    """
    gc.collect()
    spark.sparkContext._jvm.System.gc()


def in_arrow(df: DataFrame, function: Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]], schema: str) -> DataFrame:
    """``mapInArrow`` with this package available to the workers."""
    ship_package(df.sparkSession)
    return df.mapInArrow(function, schema)


def keyed(docs: DataFrame, id_col: str, text_col: str) -> DataFrame:
    """The two columns that an operator reads, as (doc_id long, text string); other columns play no part."""
    return docs.select(F.col(id_col).cast("long").alias("doc_id"), F.col(text_col).cast("string").alias("text"))

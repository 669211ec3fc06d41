"""Shared steps of the text operators: document keys and tables written in the shared folder."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from carbonbook.session import run_folder


def text_key(docs: DataFrame) -> list[Column]:
    """(doc_id, text hash) of each row: rows equal in both are one document.

    A null doc_id takes the largest long, so it ranks last and still joins with itself.
    """
    return [F.coalesce(docs["doc_id"].cast("long"), F.lit(2**63 - 1)).alias("key_id"),
            F.xxhash64(docs["text"]).alias("key_hash")]


def keyed_texts(docs: DataFrame) -> DataFrame:
    """The key and text of every document, without any other column."""
    return docs.select(*text_key(docs), docs["text"].alias("text"))


def with_result(docs: DataFrame, result: DataFrame, how: str = "left") -> DataFrame:
    """Join a result keyed by (key_id, key_hash) to the documents, as ``d.*`` and ``r.*``."""
    left = docs.alias("d")
    right = result.alias("r")
    key_id, key_hash = text_key(docs)
    return left.join(right, (key_id == F.col("r.key_id")) & (key_hash == F.col("r.key_hash")), how)


def stored(frame: DataFrame, name: str) -> DataFrame:
    """Write a frame once in the cluster's shared folder and read it back: short lineage, computed
    once, and still there when an executor is lost."""
    spark: SparkSession = frame.sparkSession
    path = run_folder(spark, name)
    frame.write.parquet(path)
    return spark.read.schema(frame.schema).parquet(path)


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/{name}.parquet")

"""Prepare a text corpus for training: drop toxic texts and near copies, cut repeated passages, drop
texts with benchmark passages, and encode the rest.

Each stage takes (spark, docs, folder), where docs has the columns of ``documents`` and folder holds the
tables ``labels`` and ``benchmark``. All but the last return the same columns, extra ones included.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from carbonbook.llm import bpe, decontaminate, near_copies, passages, toxicity
from carbonbook.llm.tables import read_table, stored

TOXIC_SCORE = 0.7


def matching(docs: DataFrame, result: DataFrame, how: str) -> DataFrame:
    """Join documents ``d`` to a result ``r`` by (doc_id, text_hash); a null id equals a null id."""
    right = result.dropDuplicates(["doc_id", "text_hash"]).alias("r")
    same = docs["doc_id"].eqNullSafe(F.col("r.doc_id")) & (F.xxhash64(docs["text"]) == F.col("r.text_hash"))
    return docs.alias("d").join(right, same, how)


def drop_toxic(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Keep documents that score below ``TOXIC_SCORE``, also those without a text."""
    model = toxicity.learn_toxicity(docs, read_table(spark, folder, "labels"))
    return matching(docs, toxicity.score_toxicity(docs, model).where(F.col("score") >= TOXIC_SCORE), "left_anti")


def drop_near_copies(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Keep the document with the lowest doc_id of each class of similar texts.

    Texts without words are no copies of each other. A row without a doc_id stays only if its class
    has no row with one.
    """
    classes = near_copies.near_copy_classes(docs).where("doc_id > class_id")
    known = F.when(F.col("doc_id") < 2**63 - 1, F.col("doc_id")).alias("doc_id")
    return matching(docs, classes.select(known, "text_hash"), "left_anti")


def cut_repeated_passages(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Cut passages that an earlier document has; n_chars, where present, follows the new text."""
    cut = passages.remove_repeats(docs).where(F.size("removed") > 0)
    text = F.when(F.col("r.text_hash").isNull(), F.col("d.text")).otherwise(F.col("r.text"))
    changed = {"text": text}
    if "n_chars" in docs.columns:
        length = F.char_length("r.text").cast(docs.schema["n_chars"].dataType)
        changed["n_chars"] = F.when(F.col("r.text_hash").isNull(), F.col("d.n_chars")).otherwise(length)
    return matching(docs, cut, "left").select(*[changed.get(c, F.col(f"d.`{c}`")).alias(c) for c in docs.columns])


def drop_contaminated(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drop documents of which a twentieth or more stands in benchmark items."""
    found = decontaminate.find_passages(docs, read_table(spark, folder, "benchmark")).where(F.size("hits") > 0)
    marked = decontaminate.hit_counts(found.withColumn("doc_id", F.struct("doc_id", F.xxhash64("text").alias("text_hash"))))
    return matching(docs, marked.where("contaminated").select("doc_id.doc_id", "doc_id.text_hash"), "left_anti")


def encode(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """(doc_id, ids) of every remaining document, with the byte-level vocabulary."""
    return bpe.encode_texts(docs, bpe.tokenizer_definition())


STAGES = [
    ("toxicity", drop_toxic),
    ("near_copies", drop_near_copies),
    ("repeated_passages", cut_repeated_passages),
    ("benchmark_overlap", drop_contaminated),
    ("encoding", encode),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """Apply all stages to ``documents``; each stage's output is written and read again."""
    docs = read_table(spark, folder, "documents")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, folder), f"corpus-{name}")
    return docs

"""One job per text operator: each reads the tables in a folder and returns a result per row."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from carbonbook.llm import (bpe, decontaminate, labelled, line_frequency, main_text, near_copies, passages, quality_rank,
                            rank_bpe, suffix_runs, token_files, toxicity)
from carbonbook.llm.tables import read_table, stored

#: The id that ends each document in token files.
END_ID = 2


def encode_and_decode(spark: SparkSession, folder: str) -> DataFrame:
    """Encode every document with the byte-level vocabulary, decode it again, and digest both."""
    definition = bpe.tokenizer_definition()
    encoded = bpe.encode_texts(read_table(spark, folder, "documents"), definition)
    decoded = bpe.decode_ids(encoded, definition)
    return decoded.select("doc_id", F.size("ids").cast("long").alias("n_tokens"),
                          F.sha2(F.concat_ws(",", F.col("ids").cast("array<string>")), 256).alias("ids_sha256"),
                          F.sha2("text", 256).alias("decoded_sha256"))


def line_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Judge every document by its repetitions and by the lines its host repeats; with a digest of the text without them."""
    judged = line_frequency.quality_rules(read_table(spark, folder, "documents"))
    return judged.withColumn("text_sha256", F.sha2(F.coalesce("text", F.lit("")), 256)).drop("text")


def toxicity_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Score every document for toxicity; a third of the labels is held out of training."""
    docs, out = read_table(spark, folder, "documents"), labelled.held_out(3, 1)
    model = toxicity.learn_toxicity(docs, read_table(spark, folder, "labels"), out)
    return toxicity.score_toxicity(docs, model).select(
        "doc_id", out.alias("held_out"), "score", (F.col("score") >= 0.7).cast("int").alias("predicted"))


def benchmark_overlap(spark: SparkSession, folder: str) -> DataFrame:
    """Count the words of every document that stand in a passage of a benchmark item."""
    found = decontaminate.find_passages(read_table(spark, folder, "documents"), read_table(spark, folder, "benchmark"))
    return decontaminate.hit_counts(found).select(
        "doc_id", "n_words", "n_hit", F.size("items").cast("long").alias("n_items"),
        F.sha2(F.concat_ws(",", "items"), 256).alias("items_sha256"), "contaminated")


def repeated_passages(spark: SparkSession, folder: str) -> DataFrame:
    """Cut passages from every document that an earlier one has, and tell where they stood."""
    return passages.remove_repeats(read_table(spark, folder, "documents")).select(
        "doc_id", F.size("removed").alias("n_removed"), "removed", "text")


def quality_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Score every document for quality; a fifth of the labels is held out of training."""
    docs, out = read_table(spark, folder, "documents"), labelled.held_out(5, 0)
    model = quality_rank.learn_quality(docs, read_table(spark, folder, "labels"), out)
    scored = quality_rank.above_quantile(stored(quality_rank.score_quality(docs, model), "quality-scores"), 0.1)
    return scored.select("doc_id", out.alias("held_out"), "score", (F.col("score") >= 0.3).cast("int").alias("predicted"), "above_cut")


def near_copies_of_documents(spark: SparkSession, folder: str) -> DataFrame:
    """The class of similar documents that each document belongs to, and its number of links."""
    return near_copies.near_copy_classes(read_table(spark, folder, "documents")).select("doc_id", "class_id", "n_links")


def page_texts(spark: SparkSession, folder: str) -> DataFrame:
    """The main text of every web page."""
    return main_text.main_texts(read_table(spark, folder, "pages")).select(
        "page_id", "url", "text", F.char_length("text").cast("long").alias("n_chars"))


def token_file_contents(spark: SparkSession, folder: str) -> DataFrame:
    """Write all documents as token files in order of doc_id and read every document back."""
    definition = bpe.tokenizer_definition(name="word_bpe_49k.json")
    files = token_files.write_token_files(read_table(spark, folder, "documents"), definition, END_ID)
    return token_files.read_token_files(files).select(
        "doc_id", "start", (F.octet_length("tokens") / 4).cast("long").alias("n_tokens"), F.crc32("tokens").alias("ids_crc32"))


def repeated_strings(spark: SparkSession, folder: str) -> DataFrame:
    """Remove the bytes of every document that a string of 100 bytes repeats from an earlier place."""
    return suffix_runs.remove_repeated_bytes(read_table(spark, folder, "documents")).select(
        "doc_id", "n_bytes", "n_removed", "n_spans", F.sha2("kept", 256).alias("kept_sha256"))


def encode_by_ranks(spark: SparkSession, folder: str) -> DataFrame:
    """Encode every document by the file of merge ranks, decode it again, and digest both."""
    definition = rank_bpe.rank_definition()
    encoded = rank_bpe.encode_texts(read_table(spark, folder, "documents"), definition)
    return rank_bpe.decode_tokens(encoded, definition).select(
        "doc_id", (F.octet_length("tokens") / 4).cast("long").alias("n_tokens"), F.sha2("tokens", 256).alias("ids_sha256"),
        F.sha2("text", 256).alias("decoded_sha256"))

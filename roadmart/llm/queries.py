"""Named queries over a folder of Parquet tables: each applies one operator to whole tables."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from roadmart.llm import (dart_minhash, decontaminate, embedding_links, line_runs, quality_rules,
                          sentencepiece_agenda, substring_dedup, suffix_tree_lm, toxicity)
from roadmart.sources.tables import read_table


def benchmark_contamination(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per document, how many of its words lie in ten-word phrases of the benchmark, and of which items."""
    documents = read_table(spark, tables_dir, "documents").select("doc_id", "text")
    found = decontaminate.benchmark_hits(documents, read_table(spark, tables_dir, "benchmark"), carried=["doc_id"])
    return found.select("doc_id", "n_words", "n_hit", F.size("items").cast("long").alias("n_items"),
                        F.sha2(F.array_join("items", ","), 256).alias("items_sha256"),
                        (F.col("n_hit") > 0).alias("contaminated"), "spans")


def piece_encoding(spark: SparkSession, tables_dir: str, model_file: str | None = None) -> DataFrame:
    """Per document, its number of SentencePiece ids and digests of the ids and of the decoded text."""
    model_file = model_file or os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
    documents = read_table(spark, tables_dir, "documents").select("doc_id", "text")
    coded = sentencepiece_agenda.encode_texts(documents, model_file, carried=["doc_id"])
    return coded.select("doc_id", F.size("ids").cast("long").alias("n_tokens"),
                        F.sha2(F.array_join(F.col("ids").cast("array<string>"), ","), 256).alias("ids_sha256"),
                        F.sha2("decoded", 256).alias("decoded_sha256"), "agrees")


def toxicity_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per document, its toxicity score; a third of the documents is held out from learning."""
    documents = read_table(spark, tables_dir, "documents").select("doc_id", "text")
    held_out = F.crc32(F.col("doc_id").cast("string").cast("binary")) % 3 == 1
    labels = read_table(spark, tables_dir, "labels").where(~held_out).select("doc_id", F.col("toxic").alias("label"))
    scored = toxicity.score(documents, toxicity.fit(documents, labels), carried=["doc_id"])
    return scored.select("doc_id", held_out.alias("held_out"), "score",
                         (F.col("score") >= toxicity.THRESHOLD).cast("int").alias("predicted"))


def language_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per document, its log10 probability under a suffix-tree model and under single-word counts."""
    held_out = F.crc32(F.col("doc_id").cast("string").cast("binary")) % 7 == 2
    documents = read_table(spark, tables_dir, "documents").select("doc_id", "text", (~held_out).alias("training"))
    scored = suffix_tree_lm.score(documents)
    return scored.select("doc_id", held_out.alias("held_out"), "n_tokens", "n_known", "train_tokens",
                         "base_score", "score")


def near_duplicate_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per document, its group of near copies and whether it is the one to keep."""
    return dart_minhash.near_duplicates(read_table(spark, tables_dir, "documents"))


def repeated_line_removal(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per document, its text without runs of lines that occur earlier, and how many lines went."""
    documents = read_table(spark, tables_dir, "documents").select("doc_id", "text")
    return line_runs.remove_repeated_lines(documents)


def embedding_near_duplicates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per vector, how many others of its label point its way, and its group of near copies."""
    return embedding_links.near_duplicates(read_table(spark, tables_dir, "embeddings"))


def repeated_substring_removal(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per document, how many bytes lie in 100-byte strings that occur earlier, and a digest of the rest."""
    found = substring_dedup.remove_repeats(read_table(spark, tables_dir, "documents"))
    return found.select("doc_id", "n_bytes", "n_removed", F.size("spans").cast("long").alias("n_spans"),
                        F.col("sha256").alias("kept_sha256"))


def quality_verdicts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per document, its word and line counts and whether the quality rules keep it."""
    labels = read_table(spark, tables_dir, "labels").select("doc_id", (F.col("quality") == 1).alias("good"))
    return quality_rules.judge(read_table(spark, tables_dir, "documents"), labels)

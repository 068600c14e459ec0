"""The corpus pipeline: from landed documents to token ids, one Parquet table a stage.

Toxic documents go, repeated runs of lines go, one document of each group of near
copies stays, benchmark passages are cut out, and the rest is encoded.  Every stage
works on what the one before kept.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from roadmart.llm import dart_minhash, decontaminate, line_runs, sentencepiece_agenda, toxicity
from roadmart.session import new_work_dir
from roadmart.sources.tables import read_table


def _packed(docs: DataFrame) -> DataFrame:
    """doc_id, text and, in one column, all others, so that their names never clash with an operator's."""
    return docs.select("doc_id", "text", F.struct(F.lit(0).alias("_"), *[
        c for c in docs.columns if c not in ("doc_id", "text")]).alias("others"))


def _unpacked(found: DataFrame, columns: list[str]) -> DataFrame:
    """The documents' own columns again, with n_chars as long as the text now is."""
    length = F.length("text").cast("long")
    return found.select(*[c if c in ("doc_id", "text") else (length if c == "n_chars" else F.col("others")[c]).alias(c)
                          for c in columns])


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the documents that score below the toxicity threshold; nulls and empty texts stay."""
    labels = read_table(spark, sf_dir, "labels").select("doc_id", F.col("toxic").alias("label"))
    packed = _packed(docs)
    scored = toxicity.score(packed, toxicity.fit(packed, labels))
    return _unpacked(scored.where(F.col("score") < toxicity.THRESHOLD), docs.columns)


def drop_repeated_lines(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove runs of lines that occur earlier; documents left without any text go."""
    cleaned = line_runs.remove_repeated_lines(_packed(docs))
    emptied = (F.col("n_removed") > 0) & ~F.col("text").rlike(r"\S")
    return _unpacked(cleaned.where(F.col("text").isNull() | ~emptied), docs.columns)


def drop_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one document of each group of near copies."""
    kept = dart_minhash.near_duplicates(docs).where("kept").select("doc_id")
    return docs.join(kept, "doc_id", "left_semi").select(*docs.columns)


def cut_benchmark_passages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Cut passages of the benchmark out of the texts."""
    cleaned = decontaminate.benchmark_hits(_packed(docs), read_table(spark, sf_dir, "benchmark"), remove=True)
    return _unpacked(cleaned, docs.columns)


def encode(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Token ids of every text, and the text that they decode to."""
    model = os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
    coded = sentencepiece_agenda.encode_texts(docs, model, carried=["doc_id", "lang", "source"])
    return coded.withColumn("n_tokens", F.size("ids").cast("long"))


STAGES = [
    ("toxicity", drop_toxic),
    ("line dedup", drop_repeated_lines),
    ("near-duplicates", drop_near_copies),
    ("benchmark decontamination", cut_benchmark_passages),
    ("piece encoding", encode),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the table documents; each is written and read again."""
    docs, work = read_table(spark, sf_dir, "documents"), new_work_dir(spark, "corpus-pipeline")
    for number, (_, stage) in enumerate(STAGES):
        stage(spark, docs, sf_dir).write.parquet(f"{work}/{number}")
        docs = spark.read.parquet(f"{work}/{number}")
    return docs

"""A training corpus from raw documents: identify, clean, deduplicate, decontaminate, encode.

Each stage takes the documents that the one before it kept. All but the last
return documents with the columns they came with; ``run`` writes each stage's
result as Parquet into the shared folder and reads it back for the next.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from triphase.llm import decontamination, jobs, language, lines, neardup, pieces
from triphase.session import new_run_dir, read_table


def keep_known_languages(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Drop documents without a letter, and those whose letters hardly favour any language (score below 0.3).

    Short texts and texts in two languages have low scores too, and stay.
    """
    return language.keep_identified(docs, language.train_classifier(docs))


def drop_repeated_lines(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Drop lines that three or more documents repeat, except in the last of them.

    Documents without ``doc_id`` stay as they are and don't count.
    """
    cleaned = lines.drop_repeated_lines(docs).drop("n_lines", "n_dropped")
    if "n_chars" in docs.columns:
        cleaned = cleaned.withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType))
    return cleaned.select(docs.columns).union(docs.where(F.col("doc_id").isNull()))


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Keep one document of each group of near duplicates, the one with the smallest id."""
    return docs.join(neardup.find_near_duplicates(docs).where("not kept").select("doc_id"), "doc_id", "left_anti").select(
        docs.columns)


def drop_contaminated(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Drop documents that hold an item of the ``benchmark`` table.

    Items of fewer than eight words are too common to condemn a document.
    """
    found = decontamination.find_contamination(docs, read_table(spark, tables_dir, "benchmark")).where("n_shingles >= 4")
    return docs.join(found.select("doc_id"), "doc_id", "left_anti").select(docs.columns)


def encode_documents(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Piece ids of each document, and whether decoding them gives its text back."""
    return pieces.encode_and_check(docs, pieces.read_model(jobs.default_model_file()))


STAGES = [
    ("language identification", keep_known_languages),
    ("repeated lines", drop_repeated_lines),
    ("near duplicates", drop_near_duplicates),
    ("benchmark decontamination", drop_contaminated),
    ("piece encoding", encode_documents),
]


def run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Apply all stages to the ``documents`` table."""
    docs, folder = read_table(spark, tables_dir, "documents"), new_run_dir(spark, "corpus")
    for number, (_, stage) in enumerate(STAGES, 1):
        stage(spark, docs, tables_dir).write.parquet(f"{folder}/{number}")
        docs = spark.read.parquet(f"{folder}/{number}")
    return docs

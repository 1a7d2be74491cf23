"""Ready-to-run corpus jobs over a folder of Parquet tables: ``(spark, tables_dir) -> DataFrame``.

Jobs that need a tokenizer take its file as an argument; by default it is
``piece_bpe_32k.model``, or ``byte_bpe_multi_50k.tiktoken`` for scoring, in
the folder that ``TOKENIZER_DIR`` names.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from triphase.llm import decontamination, language, lines, neardup, passages, pieces, scoring, urls, vectors, wordpiece
from triphase.session import read_table


def default_model_file() -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")


def predicted_languages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The language of every document, by a classifier that a quarter of them is held out from."""
    docs = read_table(spark, tables_dir, "documents")
    model = language.train_classifier(docs.where(~language.is_held_out("doc_id")))
    return language.identify_languages(docs, model).select(
        "doc_id", language.is_held_out("doc_id").alias("held_out"), "lang_pred", "score")


def near_duplicates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Groups of near-duplicate documents, with one document of each to keep."""
    return neardup.find_near_duplicates(read_table(spark, tables_dir, "documents"))


def repeated_passage_removal(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per document, how much of it stands somewhere earlier, and a digest of what is left without that."""
    return passages.remove_repeated_passages(read_table(spark, tables_dir, "documents")).select(
        "doc_id", "n_bytes", "n_removed", "n_spans", F.sha2("kept", 256).alias("kept_sha256"))


def near_duplicate_vectors(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Groups of near-duplicate embeddings, with one vector of each to keep."""
    return vectors.find_near_duplicate_vectors(read_table(spark, tables_dir, "embeddings"))


def benchmark_contamination(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Documents that hold a benchmark item, with the share of the item found."""
    return decontamination.find_contamination(read_table(spark, tables_dir, "documents"),
                                              read_table(spark, tables_dir, "benchmark"))


def word_piece_counts(spark: SparkSession, tables_dir: str, model_file: str | None = None) -> DataFrame:
    """Word-piece tokens of every document."""
    vocabulary = wordpiece.vocabulary_from_sentencepiece(model_file or default_model_file())
    return wordpiece.count_pieces(read_table(spark, tables_dir, "documents"), vocabulary)


def url_verdicts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Whether each page's address is allowed or blocked, and by which rule."""
    return urls.filter_urls(read_table(spark, tables_dir, "pages"))


def repeated_line_removal(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per document, how many repeated lines go, and a digest of the text that stays."""
    docs = read_table(spark, tables_dir, "documents").select("doc_id", "text")
    return lines.drop_repeated_lines(docs).select(
        "doc_id", "n_lines", "n_dropped", F.sha2(F.coalesce("text", F.lit("")), 256).alias("kept_sha256"))


def piece_ids(spark: SparkSession, tables_dir: str, model_file: str | None = None) -> DataFrame:
    """Piece ids of every document, and whether decoding them gives its text back."""
    model = pieces.read_model(model_file or default_model_file())
    return pieces.encode_and_check(read_table(spark, tables_dir, "documents"), model)


def text_scores(spark: SparkSession, tables_dir: str, vocabulary_file: str | None = None) -> DataFrame:
    """How likely every document is, by models that a seventh of them is held out from."""
    held_out = F.crc32(F.col("doc_id").cast("string")) % 7 == 2
    return scoring.score_texts(read_table(spark, tables_dir, "documents"), held_out, vocabulary_file or os.path.join(
        os.environ["TOKENIZER_DIR"], "byte_bpe_multi_50k.tiktoken"))

"""The corpus operators applied to the delivered tables.

Each function takes the session and the folder of tables and returns one row per
document.  ``tokenizers`` names the folder of tokenizer files and defaults to the
environment variable TOKENIZER_DIR.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tablewright.llm import (chunks, class_lm, collocations, decontaminate, language, line_templates, minhash,
                             pieces, quality, simhash, token_counts, toxicity)
from tablewright.llm.texts import in_fold


def _table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{tables_dir}/{name}.parquet")


def _tokenizer(folder: str | None, name: str) -> str:
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], name)


def documents_without_template_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All documents, without the lines that follow a template recurring across them."""
    return line_templates.drop_template_lines(_table(spark, tables_dir, "documents"))


def document_quality(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Text measures and the quality verdict of every document."""
    docs = _table(spark, tables_dir, "documents")
    return quality.judge_quality(docs, quality.learn_references(docs), ["doc_id"])


def document_token_counts(spark: SparkSession, tables_dir: str, tokenizers: str | None = None,
                          limit: int = 512) -> DataFrame:
    """Bytes and tokens of every document, and whether it exceeds ``limit`` tokens."""
    return token_counts.count_tokens(_table(spark, tables_dir, "documents"),
                                     _tokenizer(tokenizers, "byte_bpe_50k.json")) \
        .withColumn("over_limit", F.col("n_tokens") > limit)


def document_languages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The language of every document, learned from three quarters of them."""
    docs = _table(spark, tables_dir, "documents")
    held_out = in_fold("doc_id", 4, 2)
    models = language.learn_languages(docs.filter(~held_out))
    return language.identify_languages(docs, models, ["doc_id"]) \
        .select("doc_id", held_out.alias("held_out"), "lang_pred", "score")


def document_near_duplicates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Fingerprint and near-duplicate group of every document."""
    found = simhash.near_duplicates(_table(spark, tables_dir, "documents"), shingle=3, max_distance=2)
    return found.select("doc_id", F.lower(F.lpad(F.hex("bits"), 16, "0")).alias("fingerprint"), "component_id")


def document_pieces(spark: SparkSession, tables_dir: str, tokenizers: str | None = None) -> DataFrame:
    """The piece ids of every document, and whether they decode to the same text."""
    return pieces.encode_pieces(_table(spark, tables_dir, "documents"), _tokenizer(tokenizers, "piece_bpe_32k.model")) \
        .withColumn("n_pieces", F.size("piece_ids"))


def document_toxicity(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The toxicity score of every document, learned from four fifths of the labels."""
    docs = _table(spark, tables_dir, "documents")
    held_out = in_fold("doc_id", 5, 0)
    model = toxicity.learn_toxicity(docs.filter(~held_out), _table(spark, tables_dir, "labels").filter(~held_out))
    return toxicity.score_toxicity(docs, model, ["doc_id"]).select(
        "doc_id", held_out.alias("held_out"), "score", (F.col("score") >= 0.5).cast("int").alias("predicted"))


def document_language_model_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Class-model and unigram scores of every document, learned from nine tenths of them."""
    held_out = in_fold("doc_id", 10, 0)
    scored = class_lm.score_texts(_table(spark, tables_dir, "documents"), ["doc_id"], ~held_out)
    return scored.select("doc_id", held_out.alias("held_out"), *scored.columns[1:])


def document_repeated_passages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The passages of every document that occur more than once in the corpus."""
    return chunks.repeated_passages(_table(spark, tables_dir, "documents"))


def document_benchmark_questions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The benchmark questions found in every document."""
    return decontaminate.mark_contaminated(_table(spark, tables_dir, "documents"),
                                           _table(spark, tables_dir, "benchmark"), ["doc_id"])


def document_phrases(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The phrases of two and three words that belong together, the best 2000 of each language."""
    return collocations.mine_phrases(_table(spark, tables_dir, "documents"))


def document_overlap_groups(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The near-duplicate group of every document by its overlap in word pairs."""
    return minhash.near_duplicates(_table(spark, tables_dir, "documents"), shingle=2)

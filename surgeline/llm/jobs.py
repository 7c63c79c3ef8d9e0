"""Jobs over the text tables: each takes a session and a folder of tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from surgeline.llm import (
    contamination, embedding_dedup, filter_audit, lm_scoring, mixing, ngram_join, page_text, passages, phrases, quality,
    secret_scan, token_counts, toxicity,
)
from surgeline.llm.labels import held_out
from surgeline.session import job
from surgeline.sources.tables import read_table


@job
def near_duplicate_groups(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Groups of documents whose four-word runs are at least 85 % the same."""
    return ngram_join.ngram_groups(read_table(spark, tables_dir, "documents"), words=4, percent=85)


@job
def document_quality(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Quality score of every document, learned from the labelled four fifths."""
    docs = read_table(spark, tables_dir, "documents").select("doc_id", "text")
    labels = read_table(spark, tables_dir, "labels").where(~held_out())
    scored = quality.score_quality(docs, quality.train_quality(docs, labels))
    return scored.select("doc_id", held_out().alias("held_out"), "score",
                         (F.col("score") >= 0.3).cast("int").alias("predicted"))


@job
def benchmark_contamination(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Benchmark passages in every document."""
    return contamination.contamination_report(read_table(spark, tables_dir, "documents"),
                                              read_table(spark, tables_dir, "benchmark"))


@job
def secrets_in_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Secrets in every document."""
    return secret_scan.secret_report(read_table(spark, tables_dir, "documents"))


@job
def source_mix(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How many words of each document a mix of all sources takes."""
    return mixing.mix_report(read_table(spark, tables_dir, "documents"))


@job
def document_toxicity(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Toxicity score of every document, learned from the labelled four fifths."""
    docs = read_table(spark, tables_dir, "documents").select("doc_id", "text")
    labels = read_table(spark, tables_dir, "labels").where(~held_out())
    scored = toxicity.score_toxicity(docs, toxicity.train_toxicity(docs, labels))
    return scored.select("doc_id", held_out().alias("held_out"), "score",
                         (F.col("score") >= 0.5).cast("int").alias("predicted"))


@job
def near_duplicate_embeddings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Groups of embeddings with a cosine of at least 0.9."""
    return embedding_dedup.embedding_groups(read_table(spark, tables_dir, "embeddings"))


@job
def text_likelihood(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Log probability of every document, learned from four fifths of them."""
    docs = read_table(spark, tables_dir, "documents").select("doc_id", "text")
    apart = held_out(fold=1)
    scored = lm_scoring.score_texts(docs, docs.where(~apart))
    return scored.select("doc_id", apart.alias("held_out"), *scored.columns[1:])


@job
def main_page_texts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The article of every web page."""
    return page_text.page_texts(read_table(spark, tables_dir, "pages"))


@job
def token_counts_after_masking(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Tokens of every document before and after its secrets are masked."""
    return token_counts.count_edited(secret_scan.mask_edits(read_table(spark, tables_dir, "documents")))


@job
def phrase_collocations(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The 2,000 best phrases of every language."""
    return phrases.collocations(read_table(spark, tables_dir, "documents"))


@job
def repeated_passages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """What is left of every document without passages of 400 bytes that repeat."""
    return passages.passage_report(read_table(spark, tables_dir, "documents"))


@job
def filter_interaction_audit(spark: SparkSession, tables_dir: str) -> DataFrame:
    """What five document filters remove in each of their 120 orders, by language."""
    return filter_audit.filter_interactions(read_table(spark, tables_dir, "documents"), read_table(spark, tables_dir, "labels"))

"""Preparing a training corpus: the documents table through filters to a mix.

Each stage takes the documents that its predecessor kept, as a table with the
columns of ``documents``, and the folder of the other tables.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from surgeline.llm import contamination, mixing, ngram_join, quality, secret_scan
from surgeline.session import job, scratch_path
from surgeline.sources.tables import read_table


def keep_good_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that the quality classifier, fitted on the labels, rejects."""
    model = quality.train_quality(docs, read_table(spark, sf_dir, "labels"))
    return quality.score_quality(docs, model).where("score >= 0.3").select(*docs.columns)


def keep_one_of_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one document of each group that shares 80 % of its five-word runs."""
    return ngram_join.without_near_duplicates(docs)


def drop_benchmark_leaks(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that contain passages of the benchmark."""
    return contamination.without_contaminated(docs, read_table(spark, sf_dir, "benchmark"))


def mask_secrets(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace passwords, keys and tokens in the texts; keep every document."""
    return secret_scan.without_secrets(docs)


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Repeat or leave out documents so that sources reach their target share."""
    return mixing.mixed(docs)


STAGES = [
    ("quality classifier", keep_good_quality),
    ("near duplicates", keep_one_of_near_copies),
    ("benchmark decontamination", drop_benchmark_leaks),
    ("secret scans", mask_secrets),
    ("source mix", mix_sources),
]


@job
def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages over ``documents``, each written as Parquet to the shared
    folder and read again, so that a lost executor costs one stage's tasks."""
    docs = read_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        path = scratch_path(spark, "corpus", name.replace(" ", "_"))
        stage(spark, docs, sf_dir).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs

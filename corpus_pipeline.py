"""Prepare a documents table for training, stage by stage.

Each stage takes (spark, docs, tables_dir) and returns what it kept; its output
is written and read again as the next stage's documents.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from seriesforge.llm import decontamination, near_duplicates, packing, personal_data, repetition
from seriesforge.sources.storage import read_table, run_dir


def drop_repetitive(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Documents that pass the repetition rules."""
    return repetition.keep_varied(docs)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """One document of every class of equal or similar texts."""
    return near_duplicates.keep_one_of_each(spark, docs)


def drop_benchmark_copies(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Documents without verbatim benchmark passages."""
    return decontamination.drop_contaminated(docs, read_table(spark, tables_dir, "benchmark"))


def remove_personal_data(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """All documents, with personal data taken out of their texts."""
    return personal_data.sanitise(spark, docs)


def pack_sequences(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Where the tokens of every document stand in training sequences."""
    return packing.pack_documents(spark, docs)


STAGES = [
    ("quality rules", drop_repetitive),
    ("near duplicates", drop_near_duplicates),
    ("benchmark decontamination", drop_benchmark_copies),
    ("personal data", remove_personal_data),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Apply all stages to the documents table and return the last stage's output."""
    folder = run_dir(spark, "corpus-pipeline")
    docs = read_table(spark, tables_dir, "documents")
    for number, (_, stage) in enumerate(STAGES):
        stage(spark, docs, tables_dir).write.parquet(f"{folder}/{number}")
        docs = spark.read.parquet(f"{folder}/{number}")
    return docs

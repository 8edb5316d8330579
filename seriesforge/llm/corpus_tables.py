"""Result tables over the documents, pages and benchmark tables of a folder, one function per table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from seriesforge.llm import (
    collocations, decontamination, license_scan, main_text, near_duplicates, packing, personal_data, quality_votes,
    repetition, secret_scan, sharding, token_alignment, url_filter,
)
from seriesforge.sources.storage import read_table


def packed_sequences(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Where the tokens of every document stand in training sequences."""
    return packing.pack_documents(spark, read_table(spark, tables_dir, "documents"))


def repetition_quality(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Repetition measures and the verdict for every document."""
    return repetition.repetition_report(read_table(spark, tables_dir, "documents"))


def url_verdicts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Allow or block for the URL of every page."""
    return url_filter.filter_urls(read_table(spark, tables_dir, "pages"))


def near_duplicate_classes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The class of equal and similar texts that every document belongs to."""
    return near_duplicates.duplicate_report(spark, read_table(spark, tables_dir, "documents"))


def document_shards(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Shard and slot of every document."""
    return sharding.shard_report(spark, read_table(spark, tables_dir, "documents"))


def personal_data_spans(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Personal data and disclosing terms in every document."""
    return personal_data.personal_report(spark, read_table(spark, tables_dir, "documents"))


def benchmark_contamination(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Words of every document that stand in verbatim matches with benchmark items."""
    docs, benchmark = (read_table(spark, tables_dir, name) for name in ("documents", "benchmark"))
    return decontamination.contamination_report(docs, benchmark)


def page_main_texts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The main text of every page."""
    return main_text.page_texts(read_table(spark, tables_dir, "pages"))


def document_secrets(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Keys, passwords and random strings in every document."""
    return secret_scan.secret_report(read_table(spark, tables_dir, "documents"))


def document_licenses(spark: SparkSession, tables_dir: str) -> DataFrame:
    """License mentions in every document."""
    return license_scan.license_report(read_table(spark, tables_dir, "documents"))


def token_alignments(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How two tokenizers cut every document, and how usual its linked tokens are."""
    return token_alignment.alignment_report(spark, read_table(spark, tables_dir, "documents"))


def phrase_collocations(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The phrases of every language whose words keep together most."""
    return collocations.collocations(spark, read_table(spark, tables_dir, "documents"))


def document_quality(spark: SparkSession, tables_dir: str) -> DataFrame:
    """A quality score for every document, learned from the labelled ones."""
    docs, labels = (read_table(spark, tables_dir, name) for name in ("documents", "labels"))
    return quality_votes.quality_scores(docs, labels)

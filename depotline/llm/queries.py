"""Named jobs over a folder of tables: each applies one operator to a whole table and returns its full result."""

from __future__ import annotations

import os
from pathlib import Path

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from depotline.llm import (exact_dedup, language_id, license_scan, line_dedup, mixing, near_dedup, packing, phrases,
                           quality_rules, tight_packing, toxicity)


def _documents(spark: SparkSession, folder: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/documents.parquet")


def _fold(folds: int) -> Column:
    """The fold of a document, told from its id alone."""
    return F.pmod(F.crc32(F.col("doc_id").cast("string")), F.lit(folds))


def documents_without_recurring_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Each document without the lines whose template recurs across documents."""
    return line_dedup.drop_recurring_lines(_documents(spark, folder))


def document_languages(spark: SparkSession, folder: str) -> DataFrame:
    """The language of each document, by a network that learns from three of four folds."""
    docs, held_out = _documents(spark, folder).select("doc_id", "text", "lang"), _fold(4) == 2
    network = language_id.train(docs.where(~held_out))
    return language_id.identify(docs, network).select("doc_id", held_out.alias("held_out"), "lang_pred", "score")


def document_toxicity(spark: SparkSession, folder: str) -> DataFrame:
    """The toxicity of each document, by a model that learns from the labels of four of five folds."""
    docs, held_out = _documents(spark, folder).select("doc_id", "text"), _fold(5) == 0
    labels = spark.read.parquet(f"{folder}/labels.parquet").where(~held_out).select("doc_id", "toxic")
    model = toxicity.train(docs.join(labels, "doc_id"))
    return toxicity.score_toxicity(docs, model).select("doc_id", held_out.alias("held_out"), "score", "predicted", "terms")


def document_licenses(spark: SparkSession, folder: str) -> DataFrame:
    """Licence notices found in each document."""
    return license_scan.scan_licenses(_documents(spark, folder))


def near_duplicate_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Groups of documents that share 80% of their runs of four words."""
    return near_dedup.near_duplicates(_documents(spark, folder), shingle_words=4)


def exact_duplicate_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Groups of documents with equal texts, and which one stays."""
    return exact_dedup.mark_exact_duplicates(_documents(spark, folder))


def mixed_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Each document's chance of being sampled into a mix balanced by source, language and topic."""
    mixed = mixing.calibrated(_documents(spark, folder))
    return mixed.select("doc_id", F.col("_source").alias("source"), F.col("_lang").alias("lang"), F.col("_topic").alias("topic"),
                        F.col("_tokens").alias("n_tokens"), F.col("_probability").alias("probability"),
                        F.col("_sampled").alias("sampled"))


def document_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Each document's quality measurements, the rules it fails and the current policy's verdict."""
    ledger = quality_rules.rule_ledger(_documents(spark, folder))
    failed = F.col("failed_rules")
    base = ~quality_rules.accepted(failed, "base")
    return ledger.select("doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words",
                         base.alias("base_failed"), (~base & quality_rules.accepted(failed, "v1")).alias("kept"), "failed_rules")


def tokenizer_file(name: str = "byte_bpe_50k.json") -> str:
    """Content of a tokenizer file in the folder named by ``TOKENIZER_DIR``; tasks receive it from here."""
    return (Path(os.environ["TOKENIZER_DIR"]) / name).read_text()


def packed_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Where each piece of each document lies in the training sequences, with a checksum of its token ids."""
    pieces = packing.pack(_documents(spark, folder), tokenizer_file())
    return pieces.select("doc_id", "start", "length", F.crc32("token_ids").alias("ids_crc32"), "doc_tokens", "sequence_id", "offset")


def tightly_packed_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Where each piece of each document lies when all are packed into the fewest sequences, with a checksum of its token ids."""
    return tight_packing.pack_tightly(_documents(spark, folder), tokenizer_file("word_bpe_49k.json"),
                                      content=F.crc32("token_ids").alias("ids_crc32"))


def phrase_collocations(spark: SparkSession, folder: str) -> DataFrame:
    """Phrases of each language whose words keep together best."""
    return phrases.collocations(_documents(spark, folder))

"""Corpus jobs over a folder of tables, each taking (spark, tables_dir)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cellarmetrics.llm import (divergence, fingerprints, language_id, line_templates, near_duplicates, packing,
                               page_text, quality_model, quality_rules, ranked_search, simhash, source_mixing, toxicity)
from cellarmetrics.llm.labels import in_fold
from cellarmetrics.session import checkpoint_dir


def _table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{tables_dir}/{name}.parquet")


def document_languages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The language of every document; a quarter of them is held out from learning."""
    documents = _table(spark, tables_dir, "documents")
    held_out = in_fold(F.col("doc_id"), 4, 2)
    model = language_id.fit(documents.where(~held_out))
    return language_id.identify(documents, model, ["doc_id", held_out.alias("held_out")])


def toxicity_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How likely every document is toxic; a quarter of the labels is held out from learning."""
    documents = _table(spark, tables_dir, "documents")
    held_out = in_fold(F.col("doc_id"), 4, 2)
    labels = _table(spark, tables_dir, "labels").select("doc_id", "toxic")
    model = toxicity.fit(documents.where(~held_out).select("doc_id", "text").join(labels, "doc_id"), "toxic")
    return toxicity.score(documents, model, ["doc_id", held_out.alias("held_out")])


def quality_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How likely every document is of good quality; a third of the labels is held out from learning."""
    documents = _table(spark, tables_dir, "documents")
    held_out = in_fold(F.col("doc_id"), 3, 1)
    labels = _table(spark, tables_dir, "labels").select("doc_id", "quality")
    model = quality_model.fit(documents.where(~held_out).select("doc_id", "text").join(labels, "doc_id"), "quality")
    return quality_model.score(documents, model, ["doc_id", held_out.alias("held_out")])


def quality_verdicts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Counts of junk in every document and whether it passes the quality rules of its language."""
    checkpoint_dir(spark)
    measured = quality_rules.measure(_table(spark, tables_dir, "documents"), ["doc_id", "lang"]).checkpoint()
    judged = quality_rules.judge(measured, _table(spark, tables_dir, "labels"), "doc_id", "lang").drop("lang")
    first = ["doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed", "kept"]
    return judged.select(*first, *(c for c in judged.columns if c not in first))


def document_fingerprints(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Sketches of every document and of an edited copy, with their likeness."""
    return fingerprints.with_edits(_table(spark, tables_dir, "documents"))


def source_mix(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Words that a mix of the sources takes from every document."""
    mixed = source_mixing.mix(_table(spark, tables_dir, "documents"))
    return mixed.withColumn("row", F.explode(F.sequence(F.lit(1), F.col("rows").cast("int")))).select(
        F.col("id").alias("doc_id"), "size", "source_size", "target",
        (F.col("size") * F.col("copies")).alias("taken"), "source")


def packed_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Places of all documents in sequences of 2048 tokens."""
    return packing.pack(_table(spark, tables_dir, "documents"))


def page_texts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The main text of every web page."""
    return page_text.extract(_table(spark, tables_dir, "pages"), ["page_id", "url"])


def documents_without_recurring_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All documents, without the lines whose template an earlier document has."""
    return line_templates.drop_recurring(_table(spark, tables_dir, "documents"))


def near_duplicate_classes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The class of similar documents of every document."""
    return near_duplicates.classes(_table(spark, tables_dir, "documents")).withColumnRenamed("id", "doc_id")


def source_divergence(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How far the sources of each language differ in their words, and in which ones most."""
    return divergence.audit(_table(spark, tables_dir, "documents"))


def simhash_components(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The fingerprint of every document and the component of those that nearly equal it."""
    return simhash.classes(_table(spark, tables_dir, "documents"))


def ranked_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The ten documents that match each benchmark item best."""
    return ranked_search.search(_table(spark, tables_dir, "documents"), _table(spark, tables_dir, "benchmark"))

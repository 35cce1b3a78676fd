"""From raw documents to packed training sequences.

``STAGES`` lists the steps in order.  Each takes (spark, docs, tables_dir) and
works on all that the step before it kept; ``run`` stores every result as
Parquet in the shared folder and reads it again for the next step.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cellarmetrics.llm import language_id, line_templates, near_duplicates, packing, source_mixing
from cellarmetrics.session import fresh_run_dir


def identify_languages(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Documents whose language is one of those in the corpus; others and letterless ones go."""
    return language_id.keep_identified(docs, language_id.fit(docs))


def drop_recurring_lines(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Documents without the lines, and without the documents, that repeat earlier ones."""
    cleaned = line_templates.drop_recurring(docs)
    return cleaned.withColumn("n_chars", F.char_length("text").cast(docs.schema["n_chars"].dataType))


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """One document of each group of similar ones."""
    return near_duplicates.keep_one(docs)


def mix_sources(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Documents as often as the mix of sources takes them."""
    return source_mixing.take(docs, source_mixing.mix(docs))


def pack_sequences(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """The place of every piece of the documents in sequences of 2048 tokens."""
    return packing.pack(docs)


STAGES = [
    ("language identification", identify_languages),
    ("line deduplication", drop_recurring_lines),
    ("near-duplicate removal", drop_near_duplicates),
    ("source mixing", mix_sources),
    ("sequence packing", pack_sequences),
]


def run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Take the documents of a folder of tables through all stages."""
    docs = spark.read.parquet(f"{tables_dir}/documents.parquet")
    folder = fresh_run_dir(spark, "corpus-pipeline")
    for number, (_, stage) in enumerate(STAGES):
        path = f"{folder}/{number}"
        stage(spark, docs, tables_dir).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs

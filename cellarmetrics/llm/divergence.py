"""Divergence audit: how far the sources of a language differ in their words.

``CountVectorizer`` turns every document into a sparse vector of term counts.
Terms carry their language, so that one fit gives each language the terms that
enough of its documents hold.  The vectors of a source are summed, which gives
each term a smoothed share of the source's words, in units of 1e-9.  Two
shares p and q diverge by (p - q)^2 / (p + q), rounded down.

A source lacks most terms, and all terms that it lacks have one share.  So the
divergence of two sources is first summed as if they had no term in common,
from how often each count occurs in a source, and then set right for the terms
that both have.  All sums are whole numbers.

The vocabulary passes through the driver and every executor.  It grows with
the number of distinct terms that reach ``least_documents``, not with the text.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.ml.feature import CountVectorizer
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cellarmetrics.session import fresh_run_dir
from cellarmetrics.sources.store import replace_table

LEAST_DOCUMENTS = 10
MOST_TERMS = (1 << 31) - 1
TEXTS_AT_ONCE = 500
#: Letters and everything beyond ASCII belong to terms; only A-Z are lower-cased.
_TERM_BYTES = bytes(byte if byte > 127 else ord(chr(byte).lower()) if chr(byte).isalpha() else 0x20 for byte in range(256))


def _terms(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Rows (lang, source, text) to rows (lang, source, terms); each term follows its
    language and a space, which no term contains."""
    for batch in batches:
        for start in range(0, len(batch), TEXTS_AT_ONCE):
            part = batch.slice(start, TEXTS_AT_ONCE)
            found, ends = [], [0]
            for lang, text in zip(part.column(0), part.column(2).cast(pa.large_string()).cast(pa.large_binary())):
                prefix = lang.as_py().encode() + b" "
                found += [prefix + term for term in text.as_py().translate(_TERM_BYTES).split()]
                ends.append(len(found))
            terms = pa.ListArray.from_arrays(pa.array(ends, pa.int32()), pa.array(found, pa.binary()).cast(pa.string()))
            yield pa.RecordBatch.from_arrays([part.column(0), part.column(1), terms], ["lang", "source", "terms"])


def _sums(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Rows (lang, source, vector) to rows (lang, source, place, count), summed in each batch."""
    for batch in batches:
        groups = pa.StructArray.from_arrays([batch.column(0), batch.column(1)], ["lang", "source"])
        names: dict[tuple, int] = {}
        owner = np.array([names.setdefault(tuple(row.values()), len(names)) for row in groups.to_pylist()], np.int64)
        places, counts = batch.column(2).field("indices"), batch.column(2).field("values")
        owner = np.repeat(owner, places.value_lengths().to_numpy())
        cells, at = np.unique(owner << 32 | places.flatten().to_numpy(), return_inverse=True)
        total = np.bincount(at, counts.flatten().to_numpy(), len(cells)).astype(np.int64)
        keys = list(names)
        yield pa.RecordBatch.from_arrays(
            [*(pa.array([key[k] for key in keys], pa.string()).take(pa.array(cells >> 32)) for k in (0, 1)),
             pa.array((cells & 0xFFFFFFFF).astype(np.int32)), pa.array(total)], ["lang", "source", "place", "count"])


def _share(count: Column | str, words: Column | str, terms: Column | str) -> Column:
    """1 + floor(1e9 (count + 2) / (words + 2 terms)), in decimals since the product can exceed 64 bits."""
    return F.expr(f"1 + (1000000000 * cast({count} + 2 as decimal(20, 0))) div cast({words} + 2 * {terms} as decimal(20, 0))")


def _apart(p: str, q: str) -> str:
    return f"(({p} - {q}) * ({p} - {q})) div ({p} + {q})"


def audit(documents: DataFrame, text: str = "text", lang: str = "lang", source: str = "source",
          least_documents: int = LEAST_DOCUMENTS, top_terms: int = 10) -> DataFrame:
    """Rows (lang, source, part, item, value, rank) for every source of every language.

    Part ``pair`` has the divergence from each other source of the language,
    part ``term`` the terms that the source uses more than the language as a
    whole, the ``top_terms`` that diverge most.  Null text, language and
    source count as empty; a language without terms that ``least_documents``
    hold has divergences of 0.  Repeated rows count each.  Other columns are ignored.
    """
    spark = documents.sparkSession
    folder = fresh_run_dir(spark, "divergence")
    rows = documents.select(*(F.coalesce(F.col(name), F.lit("")).alias(alias)
                              for name, alias in ((lang, "lang"), (source, "source"), (text, "text"))))
    groups = replace_table(rows.select("lang", "source").distinct(), f"{folder}/groups")
    worded = rows.mapInArrow(_terms, "lang string, source string, terms array<string>")

    counter = CountVectorizer(inputCol="terms", outputCol="vector", minDF=least_documents, vocabSize=MOST_TERMS)
    # CountVectorizer refuses an empty vocabulary, so the fit always sees one term that no text has.
    blank = spark.range(int(least_documents)).select(F.array(F.lit(" ")).alias("terms"))
    model = counter.fit(worded.select("terms").unionByName(blank))
    vocabulary = spark.createDataFrame(pa.table(
        {"place": pa.array(range(len(model.vocabulary)), pa.int32()), "name": pa.array(model.vocabulary, pa.string())}))
    terms = replace_table(vocabulary.select(
        "place", F.substring_index("name", " ", -1).alias("term"),
        F.expr("substring(name, 1, length(name) - length(substring_index(name, ' ', -1)) - 1)").alias("lang")),
        f"{folder}/terms").where("term <> ''")
    summed = model.transform(worded).select("lang", "source", "vector").mapInArrow(
        _sums, "lang string, source string, place int, count long")
    counts = replace_table(summed.groupBy("lang", "source", "place").agg(F.sum("count").alias("count")), f"{folder}/counts")

    sizes = terms.groupBy("lang").agg(F.count(F.lit(1)).alias("terms"))
    words = counts.groupBy("lang", "source").agg(F.sum("count").alias("words"))
    sources = replace_table(
        groups.join(sizes, "lang", "left").join(words, ["lang", "source"], "left").na.fill(0, ["terms", "words"])
        .withColumn("base", F.when(F.col("terms") > 0, _share("0L", "words", "terms")).otherwise(1)), f"{folder}/sources")
    shares = counts.join(sources, ["lang", "source"]).withColumn("p", _share("count", "words", "terms"))
    shares = replace_table(shares.select("lang", "source", "place", "count", "p", "base"), f"{folder}/shares")
    return _pairs(sources, shares).unionByName(_telling_terms(shares, sources, terms, top_terms))


def _pairs(sources: DataFrame, shares: DataFrame) -> DataFrame:
    """The divergence of every source from each other one of its language."""
    other = sources.select("lang", F.col("source").alias("item"), F.col("base").alias("other_base"))
    lacking_all = sources.join(other, "lang").where("source <> item").select(
        "lang", "source", "item", F.expr(f"terms * ({_apart('base', 'other_base')})").alias("value"))
    own = (shares.groupBy("lang", "source", "p", "base").agg(F.count(F.lit(1)).alias("times"))
           .join(other, "lang").where("source <> item")
           .withColumn("value", F.expr(f"times * ({_apart('p', 'other_base')} - {_apart('base', 'other_base')})")))
    second = shares.select("place", F.col("source").alias("item"), F.col("p").alias("q"), F.col("base").alias("other_base"))
    common = shares.join(second, "place").where("source < item").withColumn("value", F.expr(
        f"{_apart('p', 'q')} - {_apart('p', 'other_base')} - {_apart('base', 'q')} + {_apart('base', 'other_base')}"))
    common = common.groupBy("lang", "source", "item").agg(F.sum("value").alias("value"))

    def turned(pairs: DataFrame) -> DataFrame:
        return pairs.select("lang", F.col("item").alias("source"), F.col("source").alias("item"), "value")

    columns = ["lang", "source", "item", "value"]
    own = own.groupBy("lang", "source", "item").agg(F.sum("value").alias("value"))
    total = (lacking_all.unionByName(own).unionByName(turned(own)).unionByName(common).unionByName(turned(common))
             .groupBy(*columns[:3]).agg(F.sum("value").alias("value")))
    order = Window.partitionBy("lang", "source").orderBy(F.desc("value"), "item")
    return total.select("lang", "source", F.lit("pair").alias("part"), "item", "value", F.row_number().over(order).alias("rank"))


def _telling_terms(shares: DataFrame, sources: DataFrame, terms: DataFrame, top: int) -> DataFrame:
    """The terms whose share in a source most exceeds their share in the language."""
    whole = sources.groupBy("lang").agg(F.sum("words").alias("words"), F.first("terms").alias("terms"))
    usual = (shares.groupBy("lang", "place").agg(F.sum("count").alias("count")).join(whole, "lang")
             .select("place", _share("count", "words", "terms").alias("q")))
    above = (shares.join(usual, "place").where("p > q").join(terms.select("place", "term"), "place")
             .select("lang", "source", F.lit("term").alias("part"), F.col("term").alias("item"),
                     F.expr(_apart("p", "q")).alias("value")))
    order = Window.partitionBy("lang", "source").orderBy(F.desc("value"), "item")
    return above.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= top)

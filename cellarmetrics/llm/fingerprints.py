"""Document fingerprints: the k smallest hashes of a text's word shingles.

A sketch estimates how much two texts resemble each other, how much of one is
in the other and how many distinct shingles a text has.  Sketches of parts
merge into the sketch of the whole.  Everything here is a column expression.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cellarmetrics.operators.reports import global_row_number

SHINGLE_WORDS = 5
SKETCH_SIZE = 128
HASH_BITS = 48  # twelve hexadecimal digits each


def _let(value: Column, body) -> Column:
    """``body(value)`` with the value computed once a row, however often the body uses it."""
    return F.transform(F.array(value), body)[0]


def sketch(text: Column, size: int = SKETCH_SIZE, words: int = SHINGLE_WORDS) -> Column:
    """Ascending distinct hashes, at most ``size``, of all runs of ``words`` words.

    A text with fewer words has one shingle, all of them; a null, empty or
    blank text has an empty sketch.
    """
    tokens = F.array_remove(F.split(F.coalesce(text, F.lit("")), "[\\x20\\x09-\\x0D]+"), "")
    hashes = F.transform(tokens, lambda word: F.xxhash64(word))

    def shingles(word: Column) -> Column:
        starts = F.slice(word, F.lit(1), F.greatest(F.size(word) - (words - 1), F.least(F.size(word), F.lit(1))))
        return F.transform(starts, lambda first, at: F.shiftrightunsigned(
            F.xxhash64(first, *(F.get(word, at + k) for k in range(1, words))), 64 - HASH_BITS))

    return F.slice(F.sort_array(F.array_distinct(_let(hashes, shingles))), 1, size)


def merge(first: Column, second: Column, size: int = SKETCH_SIZE) -> Column:
    """The sketch of two parts together."""
    return F.slice(F.sort_array(F.array_union(first, second)), 1, size)


def resemblance(first: Column, second: Column, size: int = SKETCH_SIZE) -> Column:
    """Estimated share of common shingles among all of both; 1 for two empty sketches."""
    def share(both: Column) -> Column:
        return F.size(F.array_intersect(both, F.array_intersect(first, second))) / F.size(both)

    return F.when(F.size(first) + F.size(second) == 0, 1.0).otherwise(_let(merge(first, second, size), share))


def distinct_shingles(sketched: Column, size: int = SKETCH_SIZE) -> Column:
    """Estimated number of distinct shingles; exact below the sketch size."""
    return F.when(F.size(sketched) < size, F.size(sketched).cast("double")).otherwise(
        (size - 1) * float(1 << HASH_BITS) / F.element_at(sketched, -1))


def containment(part: Column, whole: Column, size: int = SKETCH_SIZE) -> Column:
    """Estimated share of the part's shingles that the whole has; 1 for an empty part."""
    common = resemblance(part, whole, size) * distinct_shingles(merge(part, whole, size), size)
    return F.when(F.size(part) == 0, 1.0).otherwise(F.least(F.lit(1.0), common / distinct_shingles(part, size)))


def as_text(sketched: Column) -> Column:
    """The hashes as hexadecimal digits, twelve for each."""
    return F.array_join(F.transform(sketched, lambda h: F.lpad(F.hex(h), HASH_BITS // 4, "0")), "")


def with_successor(documents: DataFrame, key: str, rows_together: int = 2000) -> tuple[DataFrame, Window]:
    """Every row of each stretch of ascending integer keys, followed by a guest: the
    first row of the next stretch (of the first one, after the last).

    Returns the rows with ``__guest`` and the window in which ``lead`` finds the
    successor of every row that isn't a guest.  Only stretches of about
    ``rows_together`` rows meet in one window.  Null keys come first.
    """
    order = F.coalesce(F.col(key), F.lit(-(1 << 62)))
    low, high, rows = documents.agg(F.min(key), F.max(key), F.count(F.lit(1))).first()
    width = max(1, ((high or 0) - (low or 0) + 1) * rows_together // max(1, rows))
    stretch = F.coalesce(F.floor((F.col(key) - F.lit(low or 0)) / width), F.lit(-1))
    placed = documents.withColumns({"__order": order, "__stretch": stretch, "__tie": F.xxhash64(*documents.columns)})
    firsts = global_row_number(placed.groupBy("__stretch").agg(F.min("__order").alias("__order")), [F.col("__stretch")])
    last = F.greatest(F.lit(1), F.lit(firsts.count()))
    hosts = firsts.select(F.col("__stretch").alias("__host"), (F.col("rank_no") % last).alias("__next"))
    visits = firsts.select("__order", ((F.col("rank_no") - 1) % last).alias("__next")).join(hosts, "__next")
    guests = placed.join(visits.select("__order", "__host"), "__order").withColumn("__stretch", F.col("__host"))
    rows_ = (placed.withColumn("__guest", F.lit(False))
             .unionByName(guests.drop("__host").withColumn("__guest", F.lit(True))))
    return rows_, Window.partitionBy("__stretch").orderBy("__guest", "__order", "__tie")


def with_edits(documents: DataFrame, key: str = "doc_id", text: str = "text") -> DataFrame:
    """Fingerprints of every text and of an edit of it: its last quarter gives way to
    as many characters from the start of the next document by key.

    A null text is empty.  Rows with one key follow each other in a fixed order.
    Other columns are ignored.
    """
    rows, following = with_successor(
        documents.select(F.col(key), F.coalesce(F.col(text), F.lit("")).alias("__text")), key)
    cut = F.floor(F.col("n_chars") / 4).cast("int")
    edited = (rows.withColumn("__following", F.lead("__text").over(following))
              .withColumn("n_chars", F.char_length("__text").cast("long"))
              .withColumn("__edited", F.concat(
                  F.substring("__text", F.lit(1), (F.col("n_chars") - cut).cast("int")),
                  F.substring("__following", F.lit(1), cut)))
              .withColumn("__sketch", sketch(F.col("__text"))).drop("__text", "__following")
              .withColumn("__next_sketch", F.lead("__sketch").over(following))
              .where(~F.col("__guest"))
              .withColumn("__edited_sketch", sketch(F.col("__edited"))))
    return edited.select(
        key, "n_chars", F.sha2(F.col("__edited").cast("binary"), 256).alias("edited_sha256"),
        as_text(F.col("__sketch")).alias("fingerprint"),
        as_text(F.col("__edited_sketch")).alias("edited_fingerprint"),
        resemblance(F.col("__sketch"), F.col("__edited_sketch")).alias("near_edited"),
        resemblance(F.col("__sketch"), F.col("__next_sketch")).alias("near_next"),
        distinct_shingles(F.col("__sketch")).alias("distinct_shingles"))

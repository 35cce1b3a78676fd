"""Near-duplicate documents by order MinHash and banded alignment.

A text's k-mers are its runs of five words, each labelled by how often it has
occurred before.  Every sketch keeps the k-mers with the smallest hashes, in
the order of the text, so equal sketches speak for texts that are alike under
edits, not just in their sets of words.  Texts with an equal sketch share a
bucket.

All members of a bucket are first compared with one of them, the hub that
shares most buckets, which tends to be the original of a group.  Every two
members that this leaves in different classes then meet.  Large buckets are cut
into blocks, and every two blocks meet in a group of their own, so no task gets
a whole bucket.

Marks (a byte for the smallest hash in each of 128 bins) tell which members may
be alike, so few texts travel.  Their k-mers are counted against each other, and
only pairs with enough in common to be alike are aligned.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cellarmetrics.llm.components import compact, components, release_shuffles
from cellarmetrics.llm.flat_text import Texts, mix, shingle_hashes, span_hashes, text_slices, words
from cellarmetrics.session import checkpoint_dir

SHINGLE_WORDS = 5
SKETCHES = 16
KEPT = 4  # k-mers in each sketch
SIMILARITY = 0.8
BINS = 128  # marks of each text
LIKELY = 0.65  # share of equal marks from which on texts are aligned; about 4 standard errors below SIMILARITY
BLOCK = 512  # members of a bucket that meet those of another block at once
MEETING = ["sketch", "value", "low", "high"]  # a bucket and the two blocks of it that meet


def _shingles(texts: Texts) -> tuple[np.ndarray, np.ndarray]:
    found = words(texts)
    return shingle_hashes(span_hashes(texts.data, found.starts, found.ends), found.bounds, SHINGLE_WORDS)


def _labelled(hashes: np.ndarray, owner: np.ndarray) -> np.ndarray:
    """The k-mers of the texts ``owner``, each told apart from its earlier occurrences in its text."""
    own = pd.Series(mix(hashes + mix(owner.astype(np.uint64))))
    again = np.flatnonzero(own.duplicated(keep=False))
    occurrence = np.zeros(len(hashes), np.uint64)
    occurrence[again] = own.iloc[again].groupby(own.iloc[again]).cumcount()
    return mix(hashes + occurrence)


def sketch(texts: Texts) -> tuple[np.ndarray, np.ndarray]:
    """The order MinHash sketches of every text, one column each, and its marks; all 0 for a text without words."""
    hashes, bounds = _shingles(texts)
    result = np.zeros((texts.rows, SKETCHES), np.uint64)
    if not len(hashes):
        return result, np.zeros((texts.rows, BINS), np.uint8)
    counts = np.diff(bounds)
    owner = np.repeat(np.arange(texts.rows), counts)
    labelled = _labelled(hashes, owner)
    # Hashes above this limit are hardly ever among the smallest of their text.
    limit = np.repeat(np.minimum(6.0 * KEPT / np.maximum(counts, 1), 1.0) * 2.0 ** 63, counts).astype(np.uint64)
    for column in range(SKETCHES):
        drawn = mix(labelled ^ mix(np.full(1, column + 1, np.uint64))) >> np.uint64(1)
        low = drawn <= limit
        lacking = np.bincount(owner[low], minlength=texts.rows) < np.minimum(counts, KEPT)
        at = np.flatnonzero(low | lacking[owner] if lacking.any() else low)
        at = at[np.lexsort((drawn[at], owner[at]))]
        at = np.sort(at[_numbered(owner[at]) < KEPT])
        np.add.at(result[:, column], owner[at], mix(labelled[at] + mix(_numbered(owner[at]).astype(np.uint64))))
    drawn = mix(labelled)
    none = np.uint64(1 << 63)
    lowest = np.full(texts.rows * BINS, none)
    np.minimum.at(lowest, owner * BINS + (drawn % np.uint64(BINS)).astype(np.int64), drawn >> np.uint64(8))
    marks = np.where(lowest == none, 0, lowest % np.uint64(255) + np.uint64(1)).astype(np.uint8)
    return result, marks.reshape(-1, BINS)


def likeness(first: np.ndarray, second: np.ndarray) -> np.ndarray:
    """The share of equal marks in every row, among the bins that either text has."""
    either = ((first | second) > 0).sum(axis=1)
    return ((first == second) & (first > 0)).sum(axis=1) / np.maximum(either, 1)


def _marks(column: pa.Array) -> np.ndarray:
    return np.frombuffer(b"".join(column.to_pylist()), np.uint8).reshape(-1, BINS)


def _numbered(groups: np.ndarray) -> np.ndarray:
    """The position of every item in its run of equal groups."""
    return np.arange(len(groups)) - np.searchsorted(groups, groups)


def _list_sketches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for texts in text_slices(batch.column(1)):
            found, marks = sketch(texts)
            edges = pa.array(np.arange(0, found.size + 1, SKETCHES), pa.int32())
            yield pa.RecordBatch.from_arrays(
                [batch.column(0).slice(texts.first_row, texts.rows),
                 pa.ListArray.from_arrays(edges, pa.array(found.ravel().view(np.int64))),
                 pa.array([row.tobytes() for row in marks], pa.binary())], ["id", "sketches", "marks"])


def _likely(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Rows (a, b, marks of a, marks of b) to the pairs (a, b) worth an alignment."""
    for batch in batches:
        alike = likeness(_marks(batch.column(2)), _marks(batch.column(3))) >= LIKELY
        yield batch.select([0, 1]).filter(pa.array(alike))


def _unlinked(key: tuple, rows: pa.Table) -> pa.Table:
    """The members of two blocks of a bucket, or of one, that have like marks with one of another class
    there.  Pairs that share a bucket of an earlier sketch meet in that one."""
    group = rows.column("class_id").combine_chunks().dictionary_encode().indices.to_numpy()
    marks, block = _marks(rows.column("marks")), rows.column("block").to_numpy()
    sketch, low, high = key[0].as_py(), key[2].as_py(), key[3].as_py()
    earlier = rows.column("values").combine_chunks().flatten().to_numpy().reshape(len(rows), SKETCHES)[:, :sketch]
    others, chosen = np.flatnonzero(block == high), np.zeros(len(rows), bool)
    for at in np.flatnonzero(block == low).tolist():
        met = others[group[others] != group[at]]
        met = met[met > at] if low == high else met
        met = met[likeness(marks[at], marks[met]) >= LIKELY]
        met = met[~((earlier[met] == earlier[at]) & (earlier[at] != 0)).any(axis=1)]
        chosen[met] = True
        chosen[at] |= len(met) > 0
    return rows.select(["id", "class_id", "block", *MEETING]).filter(pa.array(chosen))


def overlaps(runs: list[np.ndarray]) -> Iterator[np.ndarray]:
    """For each run of k-mers, how many it has in common with each of the others, repeats included."""
    owner = np.repeat(np.arange(len(runs)), [len(run) for run in runs])
    code, _ = pd.factorize(_labelled(np.concatenate(runs), owner))
    shared = np.bincount(code)[code] > 1
    owner, (code, kinds) = owner[shared], pd.factorize(code[shared])
    bits = np.zeros((len(runs), len(kinds) // 64 + 1), np.uint64)
    np.bitwise_or.at(bits, (owner, code // 64), np.uint64(1) << (code % 64).astype(np.uint64))
    for own in bits:
        at = np.flatnonzero(own)
        yield np.bitwise_count(bits[:, at] & own[at]).sum(axis=1, dtype=np.int64)


def _links(rows: pa.Table) -> pa.Table:
    """Of the texts (id, class_id, block, low, high, text) of one group, pairs (a, b) that are alike and
    connect all classes with such a pair."""
    runs: list[np.ndarray] = []
    for part in text_slices(rows.column("text")):
        hashes, bounds = _shingles(part)
        runs += [hashes[a:b] for a, b in zip(bounds[:-1], bounds[1:])]
    joined = rows.column("class_id").combine_chunks().dictionary_encode().indices.to_numpy().copy()
    lengths = np.array([len(run) for run in runs])
    first, second = [], []
    for at, common in enumerate(overlaps(runs)):
        enough = common >= needed_overlap(lengths + lengths[at])
        for other in np.flatnonzero(enough[:at] & (joined[:at] != joined[at])).tolist():
            if joined[other] != joined[at] and aligned(runs[other], runs[at]):
                joined[joined == joined[other]] = joined[at]
                first.append(at)
                second.append(other)
    ids = rows.column("id")
    return pa.table([ids.take(pa.array(side, pa.int64())) for side in (first, second)], ["a", "b"])


def remaining_links(members: DataFrame, tested: DataFrame, texts: DataFrame, block: int = BLOCK) -> DataFrame:
    """Links (a, b) that connect all similar texts of different classes in a bucket.

    ``members`` has rows (sketch, value, n, id, class_id, marks), where (sketch, value)
    names a bucket and ``n`` is its size; pairs in ``tested`` are left out.  Groups pass
    on members, not pairs, and each text goes to a group once, so what is stored grows
    with the members even where nearly all of a bucket are somewhat alike.
    """
    # Groups are small but take long to compare, so tasks aren't merged by the size of their data.
    places = int(tested.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    values = F.array(*(F.coalesce(F.max(F.when(F.col("sketch") == k, F.col("value"))), F.lit(0)) for k in range(SKETCHES)))
    dealt = (members.join(members.groupBy("id").agg(values.alias("values")), "id")
             .withColumn("blocks", F.ceil(F.col("n") / F.lit(block)).cast("int"))
             .withColumn("block", F.pmod(F.xxhash64("id"), "blocks").cast("int"))
             .withColumn("other", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)))
             .select("id", "class_id", "block", "sketch", "value", F.least("block", "other").alias("low"),
                     F.greatest("block", "other").alias("high"), "marks", "values"))
    found = (dealt.repartition(places, *MEETING).groupBy(*MEETING)
             .applyInArrow(_unlinked, dealt.drop("marks", "values").schema).checkpoint())
    return (found.join(texts, "id").repartition(places, *MEETING).groupBy(*MEETING).applyInArrow(_links, tested.schema)
            .distinct().join(_either_way(tested), ["a", "b"], "left_anti").checkpoint())


def _either_way(pairs: DataFrame) -> DataFrame:
    return pairs.select("a", "b").unionByName(pairs.select(F.col("b").alias("a"), F.col("a").alias("b")))


def needed_overlap(total: np.ndarray | int, similarity: float = SIMILARITY) -> np.ndarray | float:
    """How many k-mers two runs with this many in all must have in common to be this similar."""
    return similarity * total / (1 + similarity) - 1e-9


def aligned(first: np.ndarray, second: np.ndarray, similarity: float = SIMILARITY) -> bool:
    """Whether the longest common subsequence of two runs of k-mers is this share of all their k-mers.

    Two runs that are alike enough never drift further apart than they may
    differ, so the alignment looks at a band of that width only.  It goes
    through the second run and keeps the band as the bits of an integer.
    """
    total = len(first) + len(second)
    needed = needed_overlap(total, similarity)
    if min(len(first), len(second)) < needed:
        return False
    short = min(len(first), len(second))
    differs = np.flatnonzero(first[:short] != second[:short])
    same = int(differs[0]) if len(differs) else short
    first, second = first[same:], second[same:]
    short = min(len(first), len(second))
    differs = np.flatnonzero(first[len(first) - short:][::-1] != second[len(second) - short:][::-1])
    tail = int(differs[0]) if len(differs) else short
    first, second, same = first[:len(first) - tail], second[:len(second) - tail], same + tail
    if same + min(len(first), len(second)) < needed:
        return False
    if same >= needed:
        return True
    if same + np.isin(first, second).sum() < needed:
        return False
    band = int(total - 2 * needed) + 1
    places: dict[int, int] = {}
    for k, value in enumerate(first.tolist()):
        places[value] = places.get(value, 0) | 1 << k
    column = (1 << len(first)) - 1
    for k, value in enumerate(second.tolist()):
        match = places.get(value)
        if match:
            low = max(0, k - band)
            inside = (1 << (min(len(first), k + band + 1) - low)) - 1
            part = column >> low & inside
            hit = part & (match >> low)
            moved = ((part + hit) | (part - hit)) & inside
            column += (moved - part) << low
    return same + len(first) - column.bit_count() >= needed


def _verify(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Rows (a, b, text of a, text of b) to the pairs (a, b) that are alike."""
    for batch in batches:
        for start in range(0, len(batch), 100):
            part = batch.slice(start, 100)
            sides = []
            for column in (2, 3):
                runs = []
                for texts in text_slices(part.column(column)):
                    hashes, bounds = _shingles(texts)
                    runs += [hashes[a:b] for a, b in zip(bounds[:-1], bounds[1:])]
                sides.append(runs)
            yield part.select([0, 1]).filter(pa.array([aligned(a, b) for a, b in zip(*sides)], pa.bool_()))


def exact_copies(rows: DataFrame) -> DataFrame:
    """Rows (id, copy_of) with the smallest id of the same text, for rows (id, text).

    The rows of each text are dealt to as many places as a shuffle has
    partitions, so a text that a third of all rows share is no hot key.
    """
    places = int(rows.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    hashed = rows.select("id", F.xxhash64("text").alias("h1"), F.xxhash64(F.lit(1), "text").alias("h2"),
                         F.pmod(F.xxhash64("id"), F.lit(places)).alias("place"))
    firsts = (hashed.groupBy("h1", "h2", "place").agg(F.min("id").alias("low"))
              .groupBy("h1", "h2").agg(F.min("low").alias("copy_of"), F.collect_list("place").alias("places"))
              .select("h1", "h2", F.explode("places").alias("place"), "copy_of"))
    return hashed.join(firsts, ["h1", "h2", "place"]).select("id", "copy_of", "h1")


def classes(documents: DataFrame, key: str = "doc_id", text: str = "text") -> DataFrame:
    """Rows (id, class_id, copy_of, text_hash) for every document with a key.

    ``copy_of`` is the smallest key with exactly the same text, ``class_id``
    the smallest of all documents linked to it by similar ones.  Null and empty
    texts are copies of each other; repeated keys give repeated rows.
    """
    checkpoint_dir(documents.sparkSession)
    rows = documents.where(F.col(key).isNotNull()).select(
        F.col(key).alias("id"), F.coalesce(F.col(text), F.lit("")).alias("text"))
    copies = exact_copies(rows).checkpoint()
    size = copies.count()
    distinct = copies.where("id = copy_of").select("id").distinct()

    profile = rows.select("id", F.array(F.lit(0).cast("long")).alias("sketches"), F.lit(b"").alias("marks")).schema
    profiles = rows.mapInArrow(_list_sketches, profile).join(distinct, "id").checkpoint()
    listed = profiles.select("id", F.posexplode("sketches").alias("sketch", "value")).where("value <> 0")
    buckets = listed.join(listed.groupBy("sketch", "value").agg(F.count(F.lit(1)).alias("n")).where("n > 1"),
                          ["sketch", "value"])
    buckets = compact(buckets, SKETCHES * size).checkpoint()
    # An original shares more buckets with its copies than they do with each other.
    shared = buckets.groupBy("id").agg(F.sum("n").alias("shared"))
    hubs = (buckets.join(shared, "id").groupBy("sketch", "value")
            .agg(F.min(F.struct(-F.col("shared"), F.col("id"))).alias("hub")).select("sketch", "value", "hub.id"))
    pairs = (buckets.withColumnRenamed("id", "a").join(hubs.withColumnRenamed("id", "b"), ["sketch", "value"])
             .where("a <> b").select("a", "b").distinct())
    marks = profiles.select("id", "marks")
    pairs = (pairs.join(marks.toDF("a", "marks_a"), "a").join(marks.toDF("b", "marks_b"), "b")
             .select("a", "b", "marks_a", "marks_b").mapInArrow(_likely, pairs.schema))
    pairs = compact(pairs, SKETCHES * size).checkpoint()
    texts = rows.join(buckets.select("id").distinct(), "id").checkpoint()

    links = _alike(pairs, texts)
    found = _joined(buckets, links, size)
    release_shuffles(documents.sparkSession)
    placed = buckets.join(found, "id")
    mixed = (placed.groupBy("sketch", "value").agg(F.min("class_id").alias("low"), F.max("class_id").alias("high"))
             .where("low <> high").select("sketch", "value"))
    members = placed.join(mixed, ["sketch", "value"]).join(marks, "id")
    new = remaining_links(members, pairs, texts)
    if not new.isEmpty():
        found = _joined(buckets, links.unionByName(new), size)
    return (copies.join(found.withColumnRenamed("id", "copy_of"), "copy_of", "left")
            .select("id", F.coalesce("class_id", "copy_of").alias("class_id"), "copy_of",
                    F.col("h1").alias("text_hash")))


def _alike(pairs: DataFrame, texts: DataFrame) -> DataFrame:
    """The pairs (a, b) whose texts are alike when aligned."""
    return (pairs.join(texts.toDF("a", "text_a"), "a").join(texts.toDF("b", "text_b"), "b")
            .select("a", "b", "text_a", "text_b").mapInArrow(_verify, pairs.schema).checkpoint())


def _joined(buckets: DataFrame, links: DataFrame, size: int) -> DataFrame:
    """Rows (id, class_id) for all members of buckets, which are ``size`` documents at most."""
    found = (buckets.select("id").distinct().join(components(links), "id", "left")
             .select("id", F.coalesce("class_id", "id").alias("class_id")))
    return compact(found, size).checkpoint()


def keep_one(documents: DataFrame, key: str = "doc_id", text: str = "text") -> DataFrame:
    """The documents without those that resemble one with a smaller key.

    Documents without a key stay.  So do those whose key also names another
    text, since a key then doesn't tell which of them is the copy, and rows
    equal in key and text, which stay or go together.
    """
    found = classes(documents, key, text)
    others = (found.groupBy("id").agg(F.bool_and(F.col("id") != F.col("class_id")).alias("copy"),
                                      F.min("text_hash").alias("low"), F.max("text_hash").alias("high"))
              .where("copy and low = high").select(F.col("id").alias(key)))
    return documents.join(others, key, "left_anti").select(*documents.columns)

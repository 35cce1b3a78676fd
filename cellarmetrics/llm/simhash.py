"""Near duplicates by SimHash and an inverted index of positional bytes.

A text's fingerprint has 64 bits, each the majority vote of that bit in the
hashes of its runs of four words.  Two fingerprints are linked when at most
four bits differ.  Then at most four of their eight bytes differ, so at least
four agree, and of any seven bytes at least three.  The index lists every
fingerprint under each three of its first seven bytes; members of a list are
compared by tallying their equal bytes, and pairs with enough of them are
verified bit by bit.

Equal fingerprints enter the index once.  Fingerprints of a list too long for
that comparison are linked another way, whose work grows with their number
only: two of them differ in at most four bits exactly when some value differs
from both in at most two.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations, islice
from string import ascii_lowercase, ascii_uppercase

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cellarmetrics.llm.components import components
from cellarmetrics.session import checkpoint_dir

SHINGLE_WORDS = 4
SEED = 42
DIFFERING_BITS = 4
LEAST_EQUAL_BYTES = 8 - DIFFERING_BITS
LISTED_BYTES = 3
LONGEST_LIST = 10_000  # members of one list that are compared with each other
HASHES_AT_ONCE = 1 << 16

_TO_LOWER = bytes.maketrans(ascii_uppercase.encode(), ascii_lowercase.encode())


def _signed(value: int) -> int:
    return value - (1 << 64) if value >> 63 else value


#: For every list a fingerprint is in, the bits that all members share.
LIST_BITS = [_signed(sum(0xFF << 8 * at for at in chosen))
             for chosen in combinations(range(DIFFERING_BITS + LISTED_BYTES), LISTED_BYTES)]
#: Differences of up to half the allowed number of bits.
HALF_WAY = [_signed(sum(1 << bit for bit in bits))
            for size in range(DIFFERING_BITS // 2 + 1) for bits in combinations(range(64), size)]


def fingerprint(text: bytes) -> int:
    """The SimHash of a UTF-8 text; 0 without words."""
    words = text.translate(_TO_LOWER).split()
    runs = zip(*(words[k:] for k in range(SHINGLE_WORDS))) if len(words) >= SHINGLE_WORDS else iter([words][:len(words)])
    votes, total = np.zeros(64, np.int64), 0
    hashes = (xxhash.xxh64_intdigest(b" ".join(run), SEED) for run in runs)
    while len(part := np.fromiter(islice(hashes, HASHES_AT_ONCE), np.uint64)):
        votes += np.unpackbits(part.view(np.uint8), bitorder="little").reshape(-1, 64).sum(0, dtype=np.int64)
        total += len(part)
    return int(np.packbits(2 * votes > total, bitorder="little").view(np.int64)[0])


def _fingerprints(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        texts = batch.column(1).cast(pa.large_string()).cast(pa.large_binary())
        found = [fingerprint(text.as_py() or b"") for text in texts]
        yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(found, pa.int64())], ["id", "print"])


def linking_pairs(prints: np.ndarray, list_ends: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Positions of linked members of consecutive lists, each ending before its entry of
    ``list_ends``; of all links in a list, enough to connect what they connect."""
    group = np.arange(len(prints))
    end = np.repeat(list_ends, np.diff(list_ends, prepend=0))
    first, second = [], []

    def head(at: int) -> int:
        while group[at] != at:
            group[at] = at = group[group[at]]
        return at

    at, apart = np.arange(len(prints)), 1
    while len(at := at[at + apart < end[at]]):
        differing = prints[at] ^ prints[at + apart]
        equal_bytes = (differing.view(np.uint8).reshape(-1, 8) == 0).sum(1)
        likely = np.flatnonzero((equal_bytes >= LEAST_EQUAL_BYTES) & (group[at] != group[at + apart]))
        for a in at[likely[np.bitwise_count(differing[likely].view(np.uint64)) <= DIFFERING_BITS]].tolist():
            one, other = head(a), head(a + apart)
            if one != other:
                group[max(one, other)] = min(one, other)
                first.append(a)
                second.append(a + apart)
        apart += 1
    return np.array(first, np.int64), np.array(second, np.int64)


def _compare_lists(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        lists = batch.column(0)
        prints = lists.flatten().to_numpy()
        a, b = linking_pairs(prints, np.cumsum(lists.value_lengths().to_numpy()))
        yield pa.RecordBatch.from_arrays([pa.array(prints[a]), pa.array(prints[b])], ["a", "b"])


def _listed(prints: DataFrame) -> DataFrame:
    """Every fingerprint in each of its lists (list, bytes) that has other members, with their number."""
    entries = prints.select("print", F.posexplode(F.array(*(F.col("print").bitwiseAND(F.lit(bits)) for bits in LIST_BITS)))
                            .alias("list", "bytes"))
    sizes = entries.groupBy("list", "bytes").agg(F.count(F.lit(1)).alias("members")).where("members > 1")
    # Spark takes exploded rows for as small as those they come from, and would broadcast them.
    return entries.join(sizes.hint("merge"), ["list", "bytes"])


def links(prints: DataFrame, longest_list: int = LONGEST_LIST) -> DataFrame:
    """Pairs (a, b) of the distinct fingerprints ``print`` that connect all that differ in few bits."""
    listed = _listed(prints).checkpoint()
    short = (listed.where(F.col("members") <= longest_list).groupBy("list", "bytes")
             .agg(F.collect_list("print").alias("prints")).select("prints"))
    compared = short.mapInArrow(_compare_lists, "a long, b long")

    crowded = listed.where(F.col("members") > longest_list).select("print").distinct()
    near = crowded.select("print", F.explode(F.transform(
        F.array(*map(F.lit, HALF_WAY)), lambda bits: F.col("print").bitwiseXOR(bits))).alias("between"))
    meeting = near.groupBy("between").agg(F.min("print").alias("b"), F.max("print").alias("high")).where("b < high")
    met = near.join(meeting.hint("merge"), "between").select(F.col("print").alias("a"), "b").where("a <> b")
    return compared.unionByName(met).distinct()


def classes(documents: DataFrame, key: str = "doc_id", text: str = "text", longest_list: int = LONGEST_LIST) -> DataFrame:
    """Rows (key, fingerprint, component_id) for every document with a key.

    ``fingerprint`` is written as 16 hexadecimal digits and ``component_id`` is
    the smallest key that links lead to, the document's own included.  Null,
    empty and blank texts have fingerprint zero and are linked like others.
    Repeated keys give repeated rows, each with the component of its own text.
    Other columns are ignored.
    """
    checkpoint_dir(documents.sparkSession)
    rows = documents.where(F.col(key).isNotNull()).select(F.col(key).alias("id"), F.col(text).alias("text"))
    prints = rows.mapInArrow(_fingerprints, rows.select("id", F.lit(0).cast("long").alias("print")).schema).checkpoint()
    firsts = prints.groupBy("print").agg(F.min("id").alias("first"))
    joined = components(links(firsts.select("print"), longest_list)).withColumnsRenamed({"id": "print"})
    linked = joined.join(firsts, "print")
    names = linked.groupBy("class_id").agg(F.min("first").alias("name"))
    named = linked.join(names, "class_id").select("print", "name")
    found = firsts.join(named, "print", "left").select("print", F.coalesce("name", "first").alias("component_id"))
    return prints.join(found, "print").select(
        F.col("id").alias(key), F.lower(F.lpad(F.hex("print"), 16, "0")).alias("fingerprint"), "component_id")

"""Packing of tokenised documents into sequences of fixed capacity.

Only the number of pieces of each length matters for the packing, and there
are as many lengths as tokens in a sequence, so the plan is made from that
small histogram whatever the size of the corpus.  First, pairs are fixed that
dominate every other use of their pieces (Martello and Toth); the rest is
packed best-fit, longest first.  The plan names patterns of sequences and how
often each is filled; pieces find their places by their rank in their length.
"""

from __future__ import annotations

import base64
import os
import zlib
from collections import defaultdict
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import tiktoken
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cellarmetrics.llm.flat_text import IS_SPACE, Texts, text_slices, text_starts
from cellarmetrics.session import checkpoint_dir

VOCABULARY = "byte_bpe_50k.tiktoken"
SPLIT_PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
END_OF_DOCUMENT = 0


@lru_cache(maxsize=2)
def load_encoding(folder: str) -> tuple[tiktoken.Encoding, np.ndarray]:
    """The byte-level tokenizer in a folder, and the number of bytes of each token."""
    with open(os.path.join(folder, VOCABULARY), "rb") as lines:
        ranks = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)}
    sizes = np.zeros(max(ranks.values()) + 1, np.int64)
    sizes[list(ranks.values())] = [len(token) for token in ranks]
    return tiktoken.Encoding("bytes", pat_str=SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={}), sizes


def _ends_in_space(data: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Whether the character before each end is white space, ASCII or other."""
    padded = np.concatenate([np.full(3, 0x21, np.uint8), data])
    third, second, last = padded[ends], padded[ends + 1], padded[ends + 2]
    general = (third == 0xE2) & (second == 0x80) & ((last <= 0x8A) | np.isin(last, [0xA8, 0xA9, 0xAF]))
    return (IS_SPACE[last] | (second == 0xC2) & np.isin(last, [0x85, 0xA0]) | general
            | (third == 0xE2) & (second == 0x81) & (last == 0x9F)
            | (third == 0xE1) & (second == 0x9A) & (last == 0x80)
            | (third == 0xE3) & (second == 0x80) & (last == 0x80))


def encode(texts: Texts, folder: str) -> tuple[np.ndarray, np.ndarray]:
    """Token ids of all texts in a row, each closed by the end id, and the bounds of each text.

    No token goes on from a visible character to white space, so texts are cut
    there and every distinct part is encoded once.
    """
    encoding, sizes = load_encoding(folder)
    data = texts.data
    breaks = IS_SPACE[data]
    at = np.flatnonzero(breaks[1:] & ~breaks[:-1]) + 1
    cut = text_starts(texts)
    cut[at[~_ends_in_space(data, at)]] = True
    edges = np.unique(np.concatenate([np.flatnonzero(cut), [len(data)]]))
    parts = pa.LargeBinaryArray.from_buffers(pa.large_binary(), len(edges) - 1,
                                             [None, pa.py_buffer(edges.astype(np.int64)), pa.py_buffer(data)])
    coded = parts.dictionary_encode()
    distinct, part = coded.dictionary, coded.indices.to_numpy()

    bounds = np.frombuffer(distinct.buffers()[1], np.int64)[:len(distinct) + 1]
    letters = np.frombuffer(distinct.buffers()[2] or b"", np.uint8)
    plain = np.zeros(len(distinct), bool)
    if len(distinct):
        plain = IS_SPACE[letters[bounds[:-1]]] & ~_ends_in_space(letters, bounds[1:])
    counts, ids = np.zeros(len(distinct), np.int64), []
    together = distinct.filter(pa.array(plain))
    if len(together):
        joined = b"".join(together.to_pylist())
        found = np.array(encoding.encode_ordinary(joined.decode()), np.uint32)
        done = np.concatenate([[0], np.cumsum(sizes[found])])
        lengths = np.diff(bounds)[plain]
        counts[plain] = np.diff(np.searchsorted(done, np.concatenate([[0], np.cumsum(lengths)])))
        ids.append(found)
    for k in np.flatnonzero(~plain):
        found = np.array(encoding.encode_ordinary(distinct[int(k)].as_py().decode()), np.uint32)
        counts[k] = len(found)
        ids.append(found)
    order = np.concatenate([np.flatnonzero(plain), np.flatnonzero(~plain)])
    first = np.zeros(len(distinct), np.int64)
    first[order] = np.cumsum(counts[order]) - counts[order]

    times = counts[part]
    done = np.concatenate([[0], np.cumsum(times)])
    source = np.repeat(first[part] - done[:-1], times) + np.arange(done[-1])
    text_tokens = np.diff(done[np.searchsorted(edges, texts.offsets)])
    result = np.full(done[-1] + texts.rows, END_OF_DOCUMENT, "<u4")
    if len(source):
        result[np.arange(done[-1]) + np.repeat(np.arange(texts.rows), text_tokens)] = np.concatenate(ids)[source]
    return result, np.concatenate([[0], np.cumsum(text_tokens + 1)])


def cut_documents(documents: DataFrame, key: str, text: str, capacity: int, tokenizer_dir: str) -> DataFrame:
    """The pieces of every document, each numbered among those of its length in its task.

    Only the first piece of a document may be shorter than the capacity.
    """
    rows = documents.select(F.col(key), F.col(text))
    schema = rows.select(key).withColumns({
        name: F.lit(0).cast("long") for name in ("start", "length", "ids_crc32", "task", "rank_in_task")}
    ).withColumn("piece", F.lit(0)).schema

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        task, seen = TaskContext.get().partitionId(), np.zeros(capacity + 1, np.int64)
        for batch in batches:
            for texts in text_slices(batch.column(1)):
                ids, bounds = encode(texts, tokenizer_dir)
                tokens = np.diff(bounds)
                pieces = -(-tokens // capacity)
                owner = np.repeat(np.arange(texts.rows), pieces)
                piece = np.arange(len(owner)) - np.repeat(np.cumsum(pieces) - pieces, pieces)
                end = tokens[owner] - (pieces[owner] - 1 - piece) * capacity
                start = np.maximum(end - capacity, 0)
                length = end - start
                crcs = [zlib.crc32(ids[a:b]) for a, b in zip(bounds[owner] + start, bounds[owner] + end)]
                order = np.argsort(length, kind="stable")
                ranks = np.empty(len(owner), np.int64)
                sorted_lengths = length[order]
                ranks[order] = (np.arange(len(owner)) - np.searchsorted(sorted_lengths, sorted_lengths)
                                + seen[sorted_lengths])
                seen += np.bincount(length, minlength=capacity + 1)
                yield pa.RecordBatch.from_arrays(
                    [batch.column(0).slice(texts.first_row, texts.rows).take(pa.array(owner)), pa.array(start),
                     pa.array(length), pa.array(crcs, pa.int64()), pa.array(np.full(len(owner), task)),
                     pa.array(ranks), pa.array(piece.astype(np.int32))], schema.names)

    return rows.mapInArrow(run, schema)


def plan(counts: dict[int, int], capacity: int) -> np.ndarray:
    """Places for ``counts`` pieces of each length in as few sequences as the method finds.

    Rows are (length, first rank, ranks, pieces of the length in a sequence,
    first sequence, offset), ordered by length and rank.
    """
    left = np.zeros(capacity + 1, np.int64)
    for length, count in counts.items():
        left[length] = count
    groups: list[tuple[int, list[tuple[int, int]]]] = []  # sequences alike, and (length, times) in each

    # A pair that fills a sequence dominates every other set with one of the two,
    # and so does the longest partner of a piece that has room for one only.
    def fix(long: int, short: int) -> None:
        pairs = int(left[long] // 2 if long == short else min(left[long], left[short]))
        if pairs:
            groups.append((pairs, [(long, 2)] if long == short else [(long, 1), (short, 1)]))
            left[long] -= pairs
            left[short] -= pairs

    for long in range(capacity, (capacity - 1) // 2, -1):
        fix(long, capacity - long) if long < capacity else None
    for long in range(capacity, capacity // 2, -1):
        while left[long]:
            fitting = np.flatnonzero(left[:capacity - long + 1])
            if not len(fitting):
                groups.append((int(left[long]), [(long, 1)]))
                left[long] = 0
                break
            least = int(fitting[0])
            next_least = least if left[least] > 1 else int(fitting[1]) if len(fitting) > 1 else capacity
            if long + least + next_least <= capacity:
                break
            fix(long, int(fitting[-1]))

    open_by_room: dict[int, list[tuple[int, list[tuple[int, int]]]]] = defaultdict(list)
    for length in range(capacity, 0, -1):
        count = int(left[length])
        while count:
            room = next((r for r in range(length, capacity) if open_by_room.get(r)), capacity)
            number, content = open_by_room[room].pop() if room < capacity else (count, [])
            each = min(room // length, count)
            used = min(number, count // each)
            if used < number and room < capacity:
                open_by_room[room].append((number - used, content))
            open_by_room[room - each * length].append((used, [*content, (length, each)]))
            count -= used * each
    groups += [group for same in open_by_room.values() for group in same]

    places, rank, sequence = [], defaultdict(int), 0
    for number, content in groups:
        offset = 0
        for length, each in content:
            places.append((length, rank[length], number * each, each, sequence, offset))
            rank[length] += number * each
            offset += length * each
        sequence += number
    return np.array(sorted(places), np.int64).reshape(-1, 6)


def pack(documents: DataFrame, key: str = "doc_id", text: str = "text", capacity: int = 2048,
         tokenizer_dir: str | None = None) -> DataFrame:
    """Every piece of every document with its sequence and its offset there.

    A null text is an empty one, which has the end id alone.  Repeated rows are
    packed as often as they occur.  Other columns are ignored.
    """
    spark = documents.sparkSession
    checkpoint_dir(spark)
    pieces = cut_documents(documents, key, text, capacity, tokenizer_dir or os.environ["TOKENIZER_DIR"]).checkpoint()
    in_tasks = pieces.groupBy("length", "task").agg(F.count(F.lit(1)).alias("n"))
    counts = {r.length: r.n for r in in_tasks.groupBy("length").agg(F.sum("n").alias("n")).collect()}
    places = plan(counts, capacity)
    before = in_tasks.select("length", "task", (F.sum("n").over(
        Window.partitionBy("length").orderBy("task")) - F.col("n")).alias("earlier"))
    ranked = pieces.join(before, ["length", "task"]).select(
        key, "piece", "start", "length", "ids_crc32", (F.col("earlier") + F.col("rank_in_task")).alias("rank"))
    schema = ranked.withColumnRenamed("rank", "sequence_id").withColumn("offset", F.lit(0).cast("long")).schema
    firsts = places[:, 0] << 44 | places[:, 1]

    def place(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            length, rank = batch.column(3).to_numpy(), batch.column(5).to_numpy()
            found = places[np.searchsorted(firsts, length << 44 | rank, "right") - 1]
            nth = rank - found[:, 1]
            yield pa.RecordBatch.from_arrays(
                [*batch.columns[:5], pa.array(found[:, 4] + nth // found[:, 3]),
                 pa.array(found[:, 5] + nth % found[:, 3] * length)], schema.names)

    return ranked.mapInArrow(place, schema)

"""Removal of lines and sentences whose template recurs across documents.

Lines descend a tree of fixed depth, as in log parsing: by their number of
tokens, then by their leading tokens, where a token with a digit is a variable
field, but not in rows that consist mostly of numbers.  Below that, a line of
some length is filed under several templates, each of which leaves another
quarter of its remaining tokens variable, so lines that differ in one short
field meet in a template.  Lines so long that a quarter is no short field have
one template, without variable words.  Templates are only ever
counted, so one that a third of the corpus shares costs no more than others.

Passages that begin or end within a line are found by their sentences.  Each
sentence of some length is filed alone and with the short ones that follow it.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cellarmetrics.llm.flat_text import Spans, Texts, lines, mix, span_hashes, text_slices, words

LEADING = 3
PARTS = 4
LONG_LINE = 8  # tokens from which on a line has variable parts
LONGEST_FIELD = 8  # tokens that a variable part may have
_FIELD = np.uint64(0x2A)
_STOP, _CLOSING = (np.isin(np.arange(256), list(marks)) for marks in (b".!?", b"\"')]"))


def sentences(texts: Texts, tokens: Spans, first: np.ndarray, last: np.ndarray) -> tuple[np.ndarray, ...]:
    """For every sentence of at least LONG_LINE tokens: its line, its first token, the
    token after it, and the token after the short sentences that follow it in the line.

    ``first`` and ``last`` bound the tokens of the lines that have any.
    """
    end = texts.data[tokens.ends - 1]
    stops = _STOP[end] | (_CLOSING[end] & _STOP[texts.data[np.maximum(tokens.ends - 2, tokens.starts)]])
    begins = np.concatenate([[False], stops[:-1]])
    begins[first] = True
    starts = np.flatnonzero(begins)
    ends = np.append(starts[1:], len(begins))
    long = ends - starts >= LONG_LINE
    starts, ends = starts[long], ends[long]
    line = np.searchsorted(first, starts, "right") - 1
    return line, starts, ends, np.minimum(np.append(starts[1:], len(begins))[:len(starts)], last[line])


def templates(texts: Texts) -> tuple[np.ndarray, ...]:
    """For every line with words and each of its templates: text number, line number,
    template, and whether the line is short.

    Sentences have negative numbers: -1 - 2 k for the k-th long one of a text, and
    -2 - 2 k for the same with the short ones after it.
    """
    tokens, rows = words(texts), lines(texts)
    if not len(tokens.starts):
        return np.zeros(0, int), np.zeros(0, int), np.zeros(0, np.uint64), np.zeros(0, bool)
    first = np.searchsorted(tokens.starts, rows.starts)
    last = np.searchsorted(tokens.starts, rows.ends)
    worded = last > first
    owner = rows.text_index()
    number = (np.arange(len(owner)) - rows.bounds[owner])[worded]
    owner, first, last = owner[worded], first[worded], last[worded]
    length = last - first

    digits = np.concatenate([[0], np.cumsum((texts.data >= 0x30) & (texts.data <= 0x39))])
    numeric = digits[tokens.ends] > digits[tokens.starts]
    numbers = np.concatenate([[0], np.cumsum(numeric)])
    figures = 2 * (numbers[last] - numbers[first]) > length
    hashes = np.where(numeric & ~np.repeat(figures, length), _FIELD,
                      span_hashes(texts.data, tokens.starts, tokens.ends))
    position = (np.arange(len(hashes)) - np.repeat(first, length)).astype(np.uint64)
    sums = np.concatenate([np.zeros(1, np.uint64), np.cumsum(mix(hashes + mix(position)))])
    whole = sums[last] - sums[first] + mix(length.astype(np.uint64))

    long = (length >= LONG_LINE) & (length - LEADING <= PARTS * LONGEST_FIELD) & ~figures
    found = [(owner[~long], number[~long], mix(whole[~long]), length[~long] < LONG_LINE)]
    for part in range(PARTS):
        inner = length[long] - LEADING
        begin = first[long] + LEADING + inner * part // PARTS
        end = first[long] + LEADING + inner * (part + 1) // PARTS
        template = mix(whole[long] - (sums[end] - sums[begin]) + np.uint64(part + 1))
        found.append((owner[long], number[long], template, np.zeros(long.sum(), bool)))

    line, begin, end, group_end = sentences(texts, tokens, first, last)
    if len(line):
        of = owner[line]
        place = -1 - 2 * (np.arange(len(of)) - np.searchsorted(of, of))
        position = np.arange(len(hashes)) - begin[np.maximum(np.searchsorted(begin, np.arange(len(hashes)), "right") - 1, 0)]
        sums = np.concatenate([np.zeros(1, np.uint64), np.cumsum(mix(hashes + mix(position.astype(np.uint64))))])
        for upto, which, shift in ((end, end > begin, 0), (group_end, group_end > end, 1)):
            template = mix(sums[upto] - sums[begin] + mix((upto - begin).astype(np.uint64)))
            found.append((of[which], place[which] - shift, template[which], np.zeros(which.sum(), bool)))
    return tuple(np.concatenate(column) for column in zip(*found))


def without(text: str, gone: set[int]) -> str:
    """The text without the lines and sentences of these numbers."""
    data = text.encode()
    texts, = text_slices(pa.array([text]))
    tokens, rows = words(texts), lines(texts)
    first, last = np.searchsorted(tokens.starts, rows.starts), np.searchsorted(tokens.starts, rows.ends)
    worded = np.flatnonzero(last > first)
    cuts: dict[int, list[tuple[int, int]]] = {}
    for k, (line, begin, end, group_end) in enumerate(zip(*sentences(texts, tokens, first[worded], last[worded]))):
        upto = group_end if -2 - 2 * k in gone else end if -1 - 2 * k in gone else begin
        if upto > begin:
            line = int(worded[line])
            stop = tokens.starts[upto] if upto < last[line] else rows.ends[line]
            cuts.setdefault(line, []).append((int(tokens.starts[begin]), int(stop)))
    left = []
    for line, (at, end) in enumerate(zip(rows.starts.tolist(), rows.ends.tolist())):
        if line in gone:
            continue
        parts = []
        for begin, stop in cuts.get(line, []):
            parts.append(data[at:begin])
            at = stop
        kept = b"".join([*parts, data[at:end]])
        if line not in cuts or kept.strip():
            left.append(kept.rstrip() if line in cuts else kept)
    return b"\n".join(left).decode()


def _list_templates(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Rows (document, text hash, text) to rows (document, text hash, line, template, short)."""
    for batch in batches:
        for texts in text_slices(batch.column(2)):
            owner, line, template, short = templates(texts)
            at = pa.array(owner + texts.first_row)
            yield pa.RecordBatch.from_arrays(
                [batch.column(0).take(at), batch.column(1).take(at), pa.array(line.astype(np.int32)),
                 pa.array(template.view(np.int64)), pa.array(short)], ["id", "hash", "line", "template", "short"])


def recurring_lines(documents: DataFrame, key: str, text: str, least: int, least_short: int) -> DataFrame:
    """Rows (id, hash, lines): numbers of the lines and sentences whose template an earlier document has."""
    rows = documents.select(F.col(key).alias("id"), F.xxhash64(text).alias("hash"), F.col(text).alias("text"))
    listed = rows.mapInArrow(_list_templates, rows.drop("text").withColumns(
        {"line": F.lit(0), "template": F.lit(0).cast("long"), "short": F.lit(True)}).schema)
    shared = (listed.groupBy("template").agg(F.count(F.lit(1)).alias("n"), F.min("id").alias("first"),
                                             F.max("id").alias("last"), F.first("short").alias("short"))
              .where((F.col("first") < F.col("last"))
                     & (F.col("n") >= F.when(F.col("short"), least_short).otherwise(least)))
              .select("template", "first"))
    return (listed.join(shared, "template").where(F.col("id") > F.col("first"))
            .groupBy("id", "hash").agg(F.collect_set("line").alias("lines")))


def drop_recurring(documents: DataFrame, key: str = "doc_id", text: str = "text", least: int = 2,
                   least_short: int = 10) -> DataFrame:
    """The documents without lines and long sentences that recur across documents.

    A line or sentence goes if its template occurs in the document with the smallest key
    and in ``least`` places in all, or ``least_short`` for lines of fewer than
    eight tokens; the first document keeps it.  What is left of a document stays,
    however little; a document without a word left goes.  Documents without such a
    line, without text or without a key stay as they are; so do the other columns.
    """
    found = recurring_lines(documents, key, text, least, least_short).select(
        F.col("id").alias("__id"), F.col("hash").alias("__hash"), F.col("lines").alias("__lines"))
    joined = documents.withColumn("__text", F.xxhash64(text)).join(
        found, (F.col(key) == F.col("__id")) & (F.col("__text") == F.col("__hash")), "left")
    joined = joined.select(*documents.columns, "__lines")
    names, at = documents.columns, documents.columns.index(text)

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts, stay = batch.column(at), np.ones(len(batch), bool)
            marked = np.flatnonzero(batch.column(batch.num_columns - 1).is_valid())
            if len(marked):
                values = texts.to_pylist()
                for row in marked:
                    values[row] = without(values[row], set(batch.column(batch.num_columns - 1)[int(row)].as_py()))
                    stay[row] = bool(values[row].strip())
                texts = pa.array(values, texts.type)
            columns = [*batch.columns[:at], texts, *batch.columns[at + 1:-1]]
            yield pa.RecordBatch.from_arrays(columns, names).filter(pa.array(stay))

    return joined.mapInArrow(cut, documents.schema)

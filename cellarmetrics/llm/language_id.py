"""Language identification by prediction by partial matching.

For every language a variable-order tree of byte contexts is counted once on
a bounded sample and then frozen.  The code length of a byte is taken from its
longest known context; where that context never saw the byte, an escape
probability is paid and the next shorter context is asked.  A text belongs to
the language whose tree codes it in the fewest bits.

With frozen statistics the cost of a byte depends only on the bytes of its
window, so each distinct window of a batch is priced once for all languages.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cellarmetrics.llm.flat_text import SLICE_BYTES, Texts, text_slices
from cellarmetrics.llm.labels import bounded_sample

WINDOW = 4  # bytes: a symbol after a context of three
UNKNOWN = "und"


class LanguageModel(NamedTuple):
    """Bits of a byte by window, one column for each language.

    ``pairs`` and ``pair_escapes`` are indexed by two bytes; the other tables
    hold sorted windows, or contexts, and their rows of costs.
    """

    languages: list[str]
    pairs: np.ndarray
    pair_escapes: np.ndarray
    triples: tuple[np.ndarray, np.ndarray]
    triple_escapes: tuple[np.ndarray, np.ndarray]
    windows: tuple[np.ndarray, np.ndarray]


def _byte_windows(data: np.ndarray, starts: np.ndarray, begin: int, end: int) -> np.ndarray:
    """The windows that end at bytes begin..end, the last byte lowest; zeros stand before a text."""
    code = data[begin:end].astype(np.uint32)
    for back in range(1, WINDOW):
        earlier = np.zeros(end - begin, np.uint32)
        reach = max(begin, back)
        earlier[reach - begin:] = data[reach - back:end - back]
        for offset in range(back):
            first = starts[np.searchsorted(starts, begin - offset):np.searchsorted(starts, end - offset)]
            earlier[first + offset - begin] = 0
        code |= earlier << np.uint32(8 * back)
    return code


def _lowered(column: pa.Array | pa.ChunkedArray) -> pa.Array | pa.ChunkedArray:
    return pc.utf8_lower(column)


def _count_windows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Rows (language, text) to rows (language, window, times), summed by slice."""
    for batch in batches:
        language = batch.column(0).to_numpy(zero_copy_only=False)
        for texts in text_slices(_lowered(batch.column(1))):
            codes = _byte_windows(texts.data, texts.offsets[:-1], 0, len(texts.data))
            names = language[texts.first_row:texts.first_row + texts.rows]
            kinds, kind = np.unique(names.astype(str), return_inverse=True)
            key = codes.astype(np.int64) | np.repeat(kind.astype(np.int64), np.diff(texts.offsets)) << 32
            found, times = np.unique(key, return_counts=True)
            yield pa.RecordBatch.from_arrays(
                [pa.array(kinds[found >> 32].astype(object), pa.string()), pa.array(found & 0xFFFFFFFF),
                 pa.array(times.astype(np.int64))], ["language", "code", "times"])


def _table(codes: np.ndarray, counts: np.ndarray, shorter: np.ndarray, languages: int):
    """Costs of the seen strings of one length and escape costs of their contexts.

    ``counts`` has a column for each language; ``shorter`` is what each string
    costs without its first byte.
    """
    contexts, at = np.unique(codes >> 8, return_inverse=True)
    total = np.zeros((len(contexts), languages))
    kinds = np.zeros((len(contexts), languages))
    np.add.at(total, at, counts)
    np.add.at(kinds, at, counts > 0)
    known = total > 0
    room = np.where(known, total + kinds, 1)
    escapes = np.where(known, np.log2(room / np.where(known, kinds, 1)), 0.0)
    costs = np.where(counts > 0, np.log2(room[at] / np.where(counts > 0, counts, 1)), escapes[at] + shorter)
    return costs.astype(np.float32), contexts, escapes.astype(np.float32)


def _shorten(codes: np.ndarray, counts: np.ndarray, length: int):
    """Counts of strings of this many last bytes."""
    short, at = np.unique(codes & ((1 << 8 * length) - 1), return_inverse=True)
    summed = np.zeros((len(short), counts.shape[1]))
    np.add.at(summed, at, counts)
    return short, summed


def _look_up(table: tuple[np.ndarray, np.ndarray], keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Row numbers of the keys, and whether they are in the table."""
    at = np.minimum(np.searchsorted(table[0], keys), len(table[0]) - 1)
    return at, table[0][at] == keys


def _triple_costs(model_pairs, pair_escapes, triples, codes: np.ndarray) -> np.ndarray:
    at, found = _look_up(triples, codes)
    return np.where(found[:, None], triples[1][at], pair_escapes[codes >> 8] + model_pairs[codes & 0xFFFF])


def build_model(counts: pd.DataFrame) -> LanguageModel:
    """The frozen trees from rows (language, code, times) of whole windows."""
    languages = sorted(counts.language.unique())
    if not languages:
        return LanguageModel([], *[np.zeros((0, 0), np.float32)] * 2, *[(np.zeros(0), np.zeros(0))] * 3)
    n = len(languages)
    codes, at = np.unique(counts.code.to_numpy(np.int64), return_inverse=True)
    times = np.zeros((len(codes), n))
    np.add.at(times, (at, np.searchsorted(languages, counts.language)), counts.times.to_numpy(float))

    ones, one_counts = _shorten(codes, times, 1)
    costs, _, escape = _table(ones, one_counts, np.full((len(ones), n), 8.0), n)
    singles = np.repeat(escape + 8.0, 256, axis=0).astype(np.float32)
    singles[ones] = costs

    twos, two_counts = _shorten(codes, times, 2)
    costs, contexts, escape = _table(twos, two_counts, singles[twos & 0xFF], n)
    single_escapes = np.zeros((256, n), np.float32)
    single_escapes[contexts] = escape
    pairs = (single_escapes[:, None] + singles[None]).reshape(65536, n)
    pairs[twos] = costs

    threes, three_counts = _shorten(codes, times, 3)
    costs, contexts, escape = _table(threes, three_counts, pairs[threes & 0xFFFF], n)
    pair_escapes = np.zeros((65536, n), np.float32)
    pair_escapes[contexts] = escape
    triples = threes, costs

    shorter = _triple_costs(pairs, pair_escapes, triples, codes & 0xFFFFFF)
    costs, contexts, escape = _table(codes, times, shorter, n)
    return LanguageModel(languages, pairs, pair_escapes, triples, (contexts, escape), (codes, costs))


def window_costs(model: LanguageModel, codes: np.ndarray) -> np.ndarray:
    """Bits of the last byte of each window, by language."""
    codes = codes.astype(np.int64)
    at, found = _look_up(model.windows, codes)
    costs = model.windows[1][at]
    rest = codes[~found]
    if len(rest):
        context, known = _look_up(model.triple_escapes, rest >> 8)
        costs[~found] = np.where(known[:, None], model.triple_escapes[1][context], 0) + _triple_costs(
            model.pairs, model.pair_escapes, model.triples, rest & 0xFFFFFF)
    return costs


def code_lengths(model: LanguageModel, texts: Texts) -> np.ndarray:
    """Bits of every text under every language; a long text is coded piece by piece."""
    bits = np.zeros((texts.rows, len(model.languages)))
    for begin in range(0, len(texts.data), SLICE_BYTES):
        end = min(begin + SLICE_BYTES, len(texts.data))
        place, distinct = pd.factorize(_byte_windows(texts.data, texts.offsets[:-1], begin, end))
        costs = window_costs(model, distinct)
        edges = np.clip(texts.offsets, begin, end) - begin
        for k in range(len(model.languages)):
            sums = np.concatenate([[0.0], np.cumsum(costs[:, k][place], dtype=float)])
            bits[:, k] += np.diff(sums[edges])
    return bits


def predict(model: LanguageModel, column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Language and its posterior probability, all languages being equally likely
    before.  A text without a letter, or any text under a model without
    languages, is ``und`` with probability 0."""
    names = np.full(len(column), UNKNOWN, object)
    scores = np.zeros(len(column))
    if not model.languages:
        return names, scores
    lettered = pc.fill_null(pc.match_substring_regex(column, r"\p{L}"), False).to_numpy(zero_copy_only=False)
    for texts in text_slices(_lowered(column)):
        bits = code_lengths(model, texts)
        best = bits.argmin(axis=1)
        here = slice(texts.first_row, texts.first_row + texts.rows)
        names[here] = np.array(model.languages, object)[best]
        scores[here] = 1 / np.exp2(np.maximum(bits.min(axis=1, keepdims=True) - bits, -1000)).sum(axis=1)
    names[~lettered], scores[~lettered] = UNKNOWN, 0.0
    return names, scores


def fit(labelled: DataFrame, key: str = "doc_id", text: str = "text", language: str = "lang",
        texts_per_language: int = 1500, least_times: int = 2) -> LanguageModel:
    """Count the trees on about ``texts_per_language`` whole texts of each language.

    Rows without text or language teach nothing.  Windows seen fewer than
    ``least_times`` times in a language are pruned.
    """
    rows = labelled.where(F.col(text).isNotNull()).select(key, text, language)
    chosen, _ = bounded_sample(rows, language, key, texts_per_language)
    counts = (chosen.select(language, text)
              .mapInArrow(_count_windows, "language string, code long, times long")
              .groupBy("language", "code").agg(F.sum("times").alias("times"))
              .where(F.col("times") >= least_times))
    return build_model(counts.toPandas())


def identify(documents: DataFrame, model: LanguageModel, keep: list[str | Column] | None = None,
             text: str = "text") -> DataFrame:
    """The columns ``keep`` (all of them unless given) with ``lang_pred`` and ``score``.

    Input columns of these two names are replaced.  Null, empty and letterless
    texts are ``und`` with score 0; equal texts get equal results.
    """
    rows = documents.select(*(keep if keep is not None else documents.columns),
                            F.col(text).alias("__text")).drop("lang_pred", "score")
    fields = [f for f in rows.schema.fields if f.name != "__text"]
    schema = rows.drop("__text").withColumns({"lang_pred": F.lit(""), "score": F.lit(0.0)}).schema

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            names, scores = predict(model, batch.column(len(fields)))
            yield pa.RecordBatch.from_arrays(
                [*batch.columns[:-1], pa.array(names, pa.string()), pa.array(scores)],
                [*(f.name for f in fields), "lang_pred", "score"])

    return rows.mapInArrow(score, schema)


def keep_identified(documents: DataFrame, model: LanguageModel, text: str = "text",
                    least_score: float = 0.5) -> DataFrame:
    """The documents, unchanged, whose language is known with this probability at least."""
    def keep(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            names, scores = predict(model, batch.column(batch.schema.get_field_index(text)))
            yield batch.filter(pa.array((names != UNKNOWN) & (scores >= least_score)))

    return documents.mapInArrow(keep, documents.schema)

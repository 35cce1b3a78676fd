"""Quality classification with learned subword embeddings.

A text is the average of vectors for its words, its character 4-grams and its
word repetitions, each hashed to one of a fixed number of buckets; a softmax
over that average gives the probability of each class.  Vectors and output
weights are learned together by stochastic gradient descent.

Scoring needs only how far each bucket's vector moves the output, which is one
number per bucket, so the average of vectors is never formed.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cellarmetrics.llm.flat_text import SLICE_BYTES, Texts, mix, span_hashes, text_slices, words
from cellarmetrics.llm.labels import bounded_sample

BUCKET_BITS = 18
GRAM = 4


class QualityModel(NamedTuple):
    """Log-odds of label 1: ``bias`` plus the mean of ``pull`` over a text's features."""

    pull: np.ndarray
    bias: float


def _bucket(hashes: np.ndarray) -> np.ndarray:
    return (hashes >> np.uint64(64 - BUCKET_BITS)).astype(np.int64)


def _gram_buckets(data: np.ndarray) -> np.ndarray:
    """Buckets of the 4-grams that start at each byte but the last three."""
    code = np.zeros(max(0, len(data) - GRAM + 1), np.uint32)
    for k in range(GRAM):
        code = code << np.uint32(8) | data[k:len(data) - GRAM + 1 + k]
    return (code * np.uint32(0x9E3779B1) >> np.uint32(32 - BUCKET_BITS)).astype(np.int64)


def _word_features(texts: Texts) -> tuple[np.ndarray, np.ndarray]:
    """Buckets and text numbers of all words, and of the words that equal the one before."""
    found = words(texts)
    hashes = span_hashes(texts.data, found.starts, found.ends)
    owner = found.text_index()
    again = np.flatnonzero((hashes[1:] == hashes[:-1]) & (owner[1:] == owner[:-1])) + 1
    repeat = _bucket(mix(np.full(len(again), 7, np.uint64)))
    return np.concatenate([_bucket(hashes), repeat]), np.concatenate([owner, owner[again]])


def _collect_features(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Rows (label, text) to rows (label, buckets, how often each occurs in the text)."""
    for batch in batches:
        labels = batch.column(0)
        for texts in text_slices(batch.column(1)):
            bucket, owner = _word_features(texts)
            sizes = np.diff(texts.offsets)
            grams = _gram_buckets(texts.data)
            whole = np.arange(len(grams)) + GRAM <= np.repeat(texts.offsets[1:], sizes)[:len(grams)]
            owners = np.concatenate([owner, np.repeat(np.arange(texts.rows), sizes)[:len(grams)][whole]])
            keys, times = np.unique(owners << BUCKET_BITS | np.concatenate([bucket, grams[whole]]),
                                    return_counts=True)
            edges = pa.array(np.searchsorted(keys >> BUCKET_BITS, np.arange(texts.rows + 1)), pa.int32())
            yield pa.RecordBatch.from_arrays(
                [labels.slice(texts.first_row, texts.rows),
                 pa.ListArray.from_arrays(edges, pa.array(keys & ((1 << BUCKET_BITS) - 1), pa.int32())),
                 pa.ListArray.from_arrays(edges, pa.array(times, pa.int32()))], ["label", "buckets", "times"])


def train(examples: pd.DataFrame, ones_share: float, dimensions: int = 8, epochs: int = 6,
          step: float = 0.25, seed: int = 7) -> QualityModel:
    """Fit rows (label, buckets, times); ``ones_share`` is the share of label 1
    among all labelled rows, to which the probabilities are adjusted.

    With one class or none, every text gets that share as its score.
    """
    examples = examples[examples.buckets.map(len) > 0]
    share = min(max(ones_share, 1e-3), 1 - 1e-3)
    prior = float(np.log(share / (1 - share)))
    if examples.label.nunique() < 2:
        return QualityModel(np.zeros(1 << BUCKET_BITS, np.float32), prior)
    chance = np.random.default_rng(seed)
    vectors = chance.uniform(-1, 1, (1 << BUCKET_BITS, dimensions)).astype(np.float32) / dimensions
    vector_speed = np.full(1 << BUCKET_BITS, 1e-8, np.float32)
    weights, weight_speed = np.zeros((2, dimensions), np.float32), np.full((2, dimensions), 1e-8, np.float32)
    rows = [(int(label), buckets, (times / times.sum()).astype(np.float32))
            for label, buckets, times in zip(examples.label, examples.buckets, examples.times)]
    weight_of = len(rows) / 2 / np.bincount([r[0] for r in rows], minlength=2)
    for _ in range(epochs):
        for i in chance.permutation(len(rows)):
            label, buckets, parts = rows[i]
            mean = parts @ vectors[buckets]
            odds = weights @ mean
            error = np.exp(odds - odds.max())
            error /= error.sum()
            error[label] -= 1
            error *= weight_of[label]
            slope, pull = np.outer(error, mean), error @ weights
            weight_speed += slope ** 2
            weights -= step * slope / np.sqrt(weight_speed)
            vector_speed[buckets] += parts ** 2 * (pull @ pull) / dimensions
            vectors[buckets] -= (step * parts / np.sqrt(vector_speed[buckets]))[:, None] * pull
    return QualityModel((vectors @ (weights[1] - weights[0])).astype(np.float32), prior)


def score_texts(model: QualityModel, column: pa.Array) -> np.ndarray:
    """Probability of label 1 of every text; a text without features has the prior one."""
    scores = np.empty(len(column))
    for texts in text_slices(column):
        bucket, owner = _word_features(texts)
        total = np.bincount(owner, model.pull[bucket], texts.rows)
        count = np.bincount(owner, minlength=texts.rows).astype(float)
        lengths = np.maximum(np.diff(texts.offsets) - GRAM + 1, 0)
        last = texts.offsets[:-1] + lengths
        for begin in range(0, len(texts.data), SLICE_BYTES):
            grams = _gram_buckets(texts.data[begin:begin + SLICE_BYTES + GRAM - 1])
            sums = np.concatenate([[0.0], np.cumsum(model.pull[grams], dtype=float)])
            total += (sums[np.clip(last - begin, 0, len(grams))]
                      - sums[np.clip(texts.offsets[:-1] - begin, 0, len(grams))])
        odds = model.bias + total / np.maximum(count + lengths, 1)
        scores[texts.first_row:texts.first_row + texts.rows] = 1 / (1 + np.exp(-np.clip(odds, -500, 500)))
    return scores


def fit(labelled: DataFrame, label: str, key: str = "doc_id", text: str = "text",
        texts_per_label: int = 1000) -> QualityModel:
    """Learn a 0/1 label from about ``texts_per_label`` whole texts of each value.
    Rows with a null label or text teach nothing."""
    rows = labelled.where(F.col(text).isNotNull()).select(key, text, F.col(label).cast("int").alias("label"))
    chosen, counts = bounded_sample(rows, "label", key, texts_per_label)
    # Arrow keeps the lists as arrays, whatever the session uses for pandas.
    examples = (chosen.select("label", text)
                .mapInArrow(_collect_features, "label int, buckets array<int>, times array<int>")
                .toArrow().to_pandas())
    examples["first"] = examples.buckets.map(lambda buckets: zlib.crc32(buckets.tobytes()))
    examples = examples.sort_values(["label", "first"], ignore_index=True)
    return train(examples, counts.get(1, 0) / max(1, sum(counts.values())))


def score(documents: DataFrame, model: QualityModel, keep: list[str | Column], text: str = "text",
          threshold: float = 0.5) -> DataFrame:
    """The columns ``keep`` with the probability of label 1 and whether it reaches the threshold.
    Null and empty texts get the prior probability."""
    rows = documents.select(*keep, F.col(text).alias("__text"))
    schema = rows.drop("__text").withColumns({"score": F.lit(0.0), "predicted": F.lit(0)}).schema

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = score_texts(model, batch.column(batch.num_columns - 1))
            yield pa.RecordBatch.from_arrays(
                [*batch.columns[:-1], pa.array(found), pa.array((found >= threshold).astype(np.int32))],
                schema.names)

    return rows.mapInArrow(run, schema)

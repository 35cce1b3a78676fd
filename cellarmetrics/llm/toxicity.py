"""Toxicity scores from compression lengths under two dictionaries.

One zstandard dictionary is trained on ordinary text.  The other also holds the
fragments that toxic texts use far more often than ordinary ones, since toxic
texts are otherwise made of ordinary words.  A window of text that compresses
shorter with the second dictionary resembles toxic text.
The savings over a text's windows become a probability by a logistic curve
fitted on labelled texts that did not feed the dictionaries.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pandas as pd
import pyarrow as pa
import zstandard
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cellarmetrics.llm.flat_text import mix
from cellarmetrics.llm.labels import bounded_sample

FRAGMENT = 6  # bytes of the pieces whose frequencies are compared
WINDOW, STEP = 80, 64  # bytes: windows overlap so that no short term is cut in both
TEXTS_AT_ONCE = 100  # texts held as pieces at a time
DRAWS = 32  # pieces drawn from every text to find copies
SAMPLE = 400  # bytes of the stretches from which zstandard learns ordinary text
COPY = 0.8  # share of equal draws from which on a text is a copy


class ToxicityModel(NamedTuple):
    ordinary: bytes
    toxic: bytes
    curve: np.ndarray


def _pieces(texts: list[str]) -> tuple[bytes, pd.DataFrame]:
    """All texts as bytes, and by start position the piece and its text."""
    parts = [b" " + " ".join(text.split()).encode() + b" " for text in texts]
    joined = b"".join(parts)
    data = np.frombuffer(joined, np.uint8).astype(np.uint64)
    count = max(0, len(data) - FRAGMENT + 1)
    code = np.zeros(count, np.uint64)
    for k in range(FRAGMENT):
        code = code << np.uint64(8) | data[k:count + k]
    owner = np.repeat(np.arange(len(parts)), [len(p) for p in parts])
    pieces = pd.DataFrame({"code": code, "text": owner[:count]})
    return joined, pieces[owner[:count] == owner[FRAGMENT - 1:][:count]]


def _portions(texts: list[str]) -> Iterator[tuple[bytes, pd.DataFrame]]:
    """The pieces of a few texts at a time; texts are numbered throughout."""
    for start in range(0, len(texts), TEXTS_AT_ONCE):
        joined, pieces = _pieces(texts[start:start + TEXTS_AT_ONCE])
        yield joined, pieces.assign(text=pieces.text + start)


def without_copies(texts: list[str]) -> list[str]:
    """The texts without those that have nearly the same pieces as an earlier one."""
    draws = np.zeros((len(texts), DRAWS), np.uint64)
    for _, pieces in _portions(texts):
        codes, owner = pieces.code.to_numpy(), pieces.text.to_numpy()
        rows, begins = np.unique(owner, return_index=True)
        for draw in range(DRAWS if len(rows) else 0):
            draws[rows, draw] = np.minimum.reduceat(mix(codes ^ mix(np.full(1, draw + 1, np.uint64))), begins)
    kept: list[int] = []
    for row in range(len(texts)):
        if not kept or (draws[kept] == draws[row]).mean(axis=1).max() < COPY:
            kept.append(row)
    return [texts[row] for row in kept]


def _spread(texts: list[str], wanted: np.ndarray) -> pd.Series:
    """In how many texts each wanted piece occurs."""
    pieces = [pieces[pieces.code.isin(wanted)].drop_duplicates() for _, pieces in _portions(texts)]
    return pd.concat(pieces, ignore_index=True).code.value_counts()


def typical_content(texts: list[str], size: int) -> bytes:
    """At most ``size`` bytes that zstandard's trainer finds typical of the whole texts.
    Texts too few to train on are their own dictionary."""
    samples = [data[k:k + SAMPLE] for data in map(str.encode, texts) for k in range(0, len(data), SAMPLE)]
    samples = [sample for sample in samples if len(sample) >= 8]
    # The trainer sets the last quarter aside for its own tests, so the order must not matter.
    mixed = [samples[k] for k in np.random.default_rng(0).permutation(len(samples))]
    try:
        return zstandard.train_dictionary(size, mixed, k=64, d=8).as_bytes()
    except (ValueError, zstandard.ZstdError):
        return b"\n".join(samples)[:size]


def train_dictionaries(toxic: list[str], ordinary: list[str], least_share: float = 0.025,
                       least_ratio: float = 20.0, size: int = 4096) -> tuple[bytes, bytes]:
    """Contents of the ordinary and the toxic dictionary.

    The ordinary one is trained on all ordinary texts and also ends the toxic one.
    Stretches of toxic text made of pieces that occur in ``least_share`` of the
    toxic texts, and ``least_ratio`` times as often as in ordinary ones, are
    ranked by how often they return.  Copies of a text count once.
    """
    toxic, ordinary = without_copies(toxic), without_copies(ordinary)
    shared = typical_content(ordinary, 2 * size)
    if not toxic or not ordinary:
        return shared, shared
    least = max(4, least_share * len(toxic))
    codes, places = np.unique(np.concatenate([pieces.code for _, pieces in _portions(toxic)]), return_counts=True)
    found = _spread(toxic, codes[places >= least])
    found = found[found >= least]
    usual = _spread(ordinary, found.index)
    expected = (usual.reindex(found.index).fillna(0) + 0.5) / len(ordinary)
    telling = found[found / len(toxic) >= least_ratio * expected]
    stretches: Counter[bytes] = Counter()
    for joined, pieces in _portions(toxic):
        inside = np.zeros(len(joined) + 2, np.int8)
        inside[pieces.index[pieces.code.isin(telling.index)] + 1] = 1
        change = np.diff(inside)
        stretches.update(joined[a:b + FRAGMENT - 1]
                         for a, b in zip(np.flatnonzero(change == 1), np.flatnonzero(change == -1)))
    chosen, room = [], size
    for stretch, _ in sorted(stretches.items(), key=lambda item: (-item[1], item[0])):
        room -= len(stretch) + 1
        if room < 0:
            break
        chosen.append(stretch)
    # The most frequent stretches stand last, where they cost the fewest bits to refer to.
    return shared, b"\0".join([*reversed(chosen), b""]) + shared


def _compressor(content: bytes) -> zstandard.ZstdCompressor:
    settings = zstandard.ZstdCompressionParameters(
        window_log=17, chain_log=15, hash_log=16, search_log=6, min_match=5, target_length=32,
        strategy=zstandard.STRATEGY_GREEDY, write_checksum=False, write_content_size=False, write_dict_id=False)
    dictionary = zstandard.ZstdCompressionDict(content or b"\0" * 8, dict_type=zstandard.DICT_TYPE_RAWCONTENT)
    dictionary.precompute_compress(compression_params=settings)
    return zstandard.ZstdCompressor(dict_data=dictionary, compression_params=settings)


def savings(texts: list[str | None], ordinary: bytes, toxic: bytes) -> np.ndarray:
    """For each text: the largest saving of a window in bytes, the second largest,
    the logarithm of the sum of clear savings, and that of the number of windows."""
    plain, special = _compressor(ordinary).compress, _compressor(toxic).compress
    result = np.zeros((len(texts), 4))
    for row, text in enumerate(texts):
        data = (text or "").encode()
        best = second = clear = windows = 0
        for begin in range(0, max(1, len(data) - WINDOW + STEP), STEP):
            window = data[begin:begin + WINDOW]
            saved = len(plain(window)) - len(special(window))
            windows += 1
            if saved > second:
                best, second = max(saved, best), min(saved, best)
                clear += saved if saved >= 3 else 0
            elif saved >= 3:
                clear += saved
        result[row] = best, second, np.log1p(clear), np.log1p(windows)
    return result


def _inputs(savings_: np.ndarray) -> np.ndarray:
    return np.column_stack([np.ones(len(savings_)), np.minimum(savings_[:, :2], 12) / 4, savings_[:, 2:]])


def calibrate(savings_: np.ndarray, labels: np.ndarray, toxic_share: float) -> np.ndarray:
    """A logistic curve by Newton steps, weighted so that the labels have their natural shares."""
    inputs, weights = _inputs(savings_), np.ones(len(labels))
    share = min(max(toxic_share, 1e-3), 1 - 1e-3)
    if len(set(labels)) < 2:
        return np.array([np.log(share / (1 - share)), 0, 0, 0, 0])
    for value, part in ((1, share), (0, 1 - share)):
        weights[labels == value] = part / np.mean(labels == value)
    curve = np.zeros(inputs.shape[1])
    for _ in range(30):
        chance = 1 / (1 + np.exp(-np.clip(inputs @ curve, -30, 30)))
        slope = inputs.T @ (weights * (labels - chance)) - 0.5 * curve
        bend = (inputs * (weights * chance * (1 - chance))[:, None]).T @ inputs + 0.5 * np.eye(len(curve))
        curve += np.linalg.solve(bend, slope)
    return curve


def probabilities(savings_: np.ndarray, curve: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(_inputs(savings_) @ curve, -500, 500)))


def fit(labelled: DataFrame, label: str, key: str = "doc_id", text: str = "text",
        texts_per_label: int = 3000) -> ToxicityModel:
    """Learn a 0/1 label from about ``texts_per_label`` whole texts of each value.

    Half of them train the dictionaries and half the curve.  Rows with a null
    label or text teach nothing.
    """
    rows = labelled.where(F.col(text).isNotNull()).select(key, text, F.col(label).cast("int").alias("label"))
    chosen, counts = bounded_sample(rows, "label", key, texts_per_label)
    sample = chosen.select("label", F.col(text).alias("text"), (F.xxhash64(F.lit("half"), key) % 2 == 0).alias("first"))
    train = sample.where("first").drop("first").toArrow().to_pandas().sort_values(["label", "text"])
    ordinary, toxic = train_dictionaries(list(train.text[train.label == 1]), list(train.text[train.label == 0]))
    del train

    def measure(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), *map(pa.array, savings(batch.column(1).to_pylist(), ordinary, toxic).T)],
                ["label", "best", "second", "clear", "windows"])

    rest = sample.where("not first").select("label", "text").mapInArrow(
        measure, "label int, best double, second double, clear double, windows double")
    rest = rest.toArrow().to_pandas().sort_values(["label", "best", "second", "clear", "windows"])
    curve = calibrate(rest.drop(columns="label").to_numpy(), rest.label.to_numpy(),
                      counts.get(1, 0) / max(1, sum(counts.values())))
    return ToxicityModel(ordinary, toxic, curve)


def score(documents: DataFrame, model: ToxicityModel, keep: list[str | Column], text: str = "text",
          threshold: float = 0.3) -> DataFrame:
    """The columns ``keep`` with the probability of label 1 and whether it reaches the
    threshold.  A null text is scored as an empty one."""
    rows = documents.select(*keep, F.col(text).alias("__text"))
    schema = rows.drop("__text").withColumns({"score": F.lit(0.0), "predicted": F.lit(0)}).schema

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = batch.column(batch.num_columns - 1)
            found = np.concatenate([np.zeros(0), *(
                probabilities(savings(texts.slice(k, 500).to_pylist(), model.ordinary, model.toxic), model.curve)
                for k in range(0, len(texts), 500))])
            yield pa.RecordBatch.from_arrays(
                [*batch.columns[:-1], pa.array(found), pa.array((found >= threshold).astype(np.int32))],
                schema.names)

    return rows.mapInArrow(run, schema)

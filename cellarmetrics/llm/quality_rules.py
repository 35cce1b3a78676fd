"""Quality rules whose cutoffs are set by the risk of rejecting good documents.

Each rule measures one kind of junk, larger being worse.  In every stratum the
cutoffs of all rules are tightened in turn, as long as an exact binomial test
on labelled good documents shows that together they reject less than the
allowed share.  The order of these moves is fixed before the test, on other
good documents, so only the number of strata has to be corrected for.  A
stratum with too few labels gets no cutoff and rejects nothing.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cellarmetrics.llm.flat_text import (IS_SPACE, Texts, lines, mix, shingle_hashes, span_hashes,
                                         text_slices, words)
from cellarmetrics.llm.labels import in_fold

COUNTS = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "n_lines", "n_capitals", "n_marks"]

#: By rule: the measured share and its loosest and tightest cutoff.
RULES = {
    "symbols": ("n_symbols / n_words", 4.0, 0.02),
    "repeated_words": ("n_repeat_words / n_words", 0.9, 0.02),
    "repeated_lines": ("n_dup_lines / n_lines", 0.9, 0.02),
    "capitals": ("n_capitals / word_chars", 0.9, 0.02),
    "punctuation": ("n_marks / n_words", 8.0, 0.1),
    "word_length": ("word_chars / n_words", 60.0, 5.0),
}
STEPS = 40


def _bytes_of(characters: str) -> np.ndarray:
    table = np.zeros(256, bool)
    table[list(characters.encode())] = True
    return table


_SYMBOL = _bytes_of("#*$%&|<>")
_CAPITAL = _bytes_of("ABCDEFGHIJKLMNOPQRSTUVWXYZ")
_MARK = _bytes_of("!\"'(),-./:;?@[]_{}~")


def _repeats(owner: np.ndarray, hashes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Whether each item's hash occurs twice or more in its text, and whether it occurred before."""
    items = pd.Series(mix(hashes + mix(owner.astype(np.uint64))))
    return items.duplicated(keep=False).to_numpy(), items.duplicated().to_numpy()


def count_texts(texts: Texts) -> np.ndarray:
    """The counts of every text, one column for each of COUNTS."""
    data, offsets = texts.data, texts.offsets

    def number(marked: np.ndarray) -> np.ndarray:
        return np.diff(np.concatenate([[0], np.cumsum(marked)])[offsets])

    found = words(texts)
    owner = found.text_index()
    hashes, bounds = shingle_hashes(span_hashes(data, found.starts, found.ends), found.bounds, 3)
    runs = np.diff(bounds)
    full = np.repeat(np.diff(found.bounds) >= 3, runs)
    twice, _ = _repeats(np.repeat(np.arange(texts.rows), runs), hashes)
    first = (np.repeat(found.bounds[:-1] - bounds[:-1], runs) + np.arange(len(hashes)))[twice & full]
    covered = np.zeros(len(owner), bool)
    for k in range(3):
        covered[first + k] = True

    rows = lines(texts)
    worded = np.searchsorted(found.starts, rows.ends) > np.searchsorted(found.starts, rows.starts)
    line_starts, ends, line_owner = rows.starts[worded], rows.ends[worded], rows.text_index()[worded]
    _, earlier = _repeats(line_owner, span_hashes(data, line_starts, ends))

    return np.column_stack([
        np.diff(found.bounds), number(~IS_SPACE[data] & (data & 0xC0 != 0x80)), number(_SYMBOL[data]),
        np.bincount(line_owner[earlier], minlength=texts.rows), np.bincount(owner[covered], minlength=texts.rows),
        np.bincount(line_owner, minlength=texts.rows), number(_CAPITAL[data]), number(_MARK[data])]).astype(np.int64)


def measure(documents: DataFrame, keep: list[str | Column], text: str = "text") -> DataFrame:
    """The columns ``keep`` with the counts of every whole text; all are 0 for a null text."""
    rows = documents.select(*keep, F.col(text).alias("__text"))
    schema = rows.drop("__text").withColumns({name: F.lit(0).cast("long") for name in COUNTS}).schema

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            counts = np.concatenate([np.zeros((0, len(COUNTS)), np.int64),
                                     *map(count_texts, text_slices(batch.column(batch.num_columns - 1)))])
            yield pa.RecordBatch.from_arrays(
                [*batch.columns[:-1], *(pa.array(np.ascontiguousarray(c)) for c in counts.T)], schema.names)

    return rows.mapInArrow(run, schema)


def first_rejecting_step(rule: str) -> Column:
    """The loosest step of a rule's cutoffs that rejects a document; STEPS if none does."""
    share, loosest, tightest = RULES[rule]
    above, below = share.split(" / ")
    value = F.try_divide(F.col(above).cast("double"), F.col(below))
    steps = F.log(value / loosest) / math.log(tightest / loosest) * (STEPS - 1)
    return F.when(value > 0, F.least(F.greatest(F.floor(steps) + 1, F.lit(0)), F.lit(STEPS))
                  ).otherwise(STEPS).cast("int")


def binomial_at_most(successes: int, trials: int, chance: float) -> float:
    """P(X <= successes) of a binomial distribution."""
    k = np.arange(successes + 1)
    log_factorial = np.concatenate([[0.0], np.cumsum(np.log(np.arange(1, trials + 1)))])
    logs = (log_factorial[trials] - log_factorial[k] - log_factorial[trials - k]
            + k * math.log(chance) + (trials - k) * math.log1p(-chance))
    return float(np.exp(logs - logs.max()).sum() * math.exp(logs.max()))


def order_moves(rejections: pd.DataFrame) -> list[tuple[str, int]]:
    """All pairs (rule, step) of a stratum in the order in which cutoffs are tightened.

    ``rejections`` has rows (rule, step, n): good documents that the step is the
    first to reject.  Steps that reject fewer come first; among those that reject
    equally many, each rule goes the same part of its way to the next document.
    """
    moves = []
    for rule in RULES:
        rows = rejections[rejections.rule == rule]
        rejected = np.cumsum(np.bincount(rows.step.astype(int), rows.n, STEPS + 1)[:STEPS]).astype(int)
        for step, count in enumerate(rejected):
            begin, end = np.searchsorted(rejected, [count, count + 1])
            moves.append((count, (step - begin + 1) / (end - begin + 1), step, rule))
    return [(rule, step) for _, _, step, rule in sorted(moves)]


def choose_steps(rejections: pd.DataFrame, good: dict, risk: float = 0.02, doubt: float = 0.05,
                 orders: dict | None = None) -> dict:
    """By stratum and rule, the tightest step that keeps the promise, or -1.

    ``rejections`` has rows (stratum, rule, step, n): good documents that this
    move is the first to reject, in the order of the stratum's moves.  ``good``
    has the number of good documents.  With probability 1 - ``doubt``, all rules
    together reject less than ``risk`` of the good documents of every stratum.
    """
    chosen = {(stratum, rule): -1 for stratum in good for rule in RULES}
    even = order_moves(pd.DataFrame({"rule": [], "step": [], "n": []}))
    counts = rejections.groupby(["stratum", "rule", "step"]).n.sum().to_dict()
    for stratum, trials in good.items():
        rejected, tested = 0, -1
        for rule, step in (orders or {}).get(stratum, even):
            rejected += int(counts.get((stratum, rule, step), 0))
            if rejected > tested and binomial_at_most(rejected, trials, risk) > doubt / len(good):
                break
            tested = rejected
            chosen[stratum, rule] = step
    return chosen


def _places(order: list[tuple[str, int]]) -> np.ndarray:
    """By rule and step, the place of the move in the order; no move rejects at the step STEPS."""
    places = np.full((len(RULES), STEPS + 1), len(order), np.int32)
    for place, (rule, step) in enumerate(order):
        places[list(RULES).index(rule), step] = place
    return places


def judge(measured: DataFrame, labels: DataFrame, key: str, stratum: str, label: str = "quality",
          risk: float = 0.02, doubt: float = 0.05) -> DataFrame:
    """The measured documents with ``base_failed`` and ``kept``.

    Texts of under 50 words, or with more than half of their words in repeated
    passages, fail at once; the others must pass the rules of their stratum.
    ``labels`` has at most one row for each key that counts, label 1 meaning
    good.  Null strata form one stratum.
    """
    group = F.coalesce(F.col(stratum).cast("string"), F.lit(""))
    base = (F.col("n_words") < 50) | (100 * F.col("n_repeat_words") > 50 * F.col("n_words"))
    stepped = measured.withColumns({f"__{rule}": first_rejecting_step(rule) for rule in RULES})
    good = (stepped.where(~base).withColumn("stratum", group)
            .join(labels.where(F.col(label) == 1).select(key).distinct(), key, "left_semi"))
    ordering = in_fold(F.col(key), 4, 3)
    seen = (good.where(ordering).select("stratum", F.explode(F.array(*(
        F.struct(F.lit(rule).alias("rule"), F.col(f"__{rule}").alias("step")) for rule in RULES))).alias("r"))
        .groupBy("stratum", "r.rule", "r.step").agg(F.count(F.lit(1)).alias("n")).toPandas())
    orders = {name: order_moves(rows) for name, rows in seen.groupby("stratum")}
    even = order_moves(seen.iloc[:0])

    def first_move(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        places = {name: _places(order) for name, order in [*orders.items(), (None, even)]}
        for batch in batches:
            for name, rows in batch.groupby("stratum"):
                steps = rows[[f"__{rule}" for rule in RULES]].to_numpy()
                place = places.get(name, places[None])[np.arange(len(RULES)), steps].min(axis=1)
                yield pd.DataFrame({"stratum": name, "place": place})

    tested = (good.where(~ordering).select("stratum", *(f"__{rule}" for rule in RULES))
              .mapInPandas(first_move, "stratum string, place int")
              .groupBy("stratum", "place").agg(F.count(F.lit(1)).alias("n")).toPandas())
    totals = tested.groupby("stratum").n.sum().astype(int).to_dict()
    moves = [([*orders.get(name, even), ("", STEPS)][place], name, n)
             for name, place, n in tested.itertuples(index=False)]
    counts = pd.DataFrame([(name, rule, step, n) for (rule, step), name, n in moves],
                          columns=["stratum", "rule", "step", "n"])
    passes = F.lit(True)
    for (name, rule), step in choose_steps(counts, totals, risk, doubt, orders).items():
        if step >= 0:
            passes &= (group != F.lit(name)) | (F.col(f"__{rule}") > step)
    return stepped.withColumns({"base_failed": base, "kept": ~base & passes}).drop(*(f"__{r}" for r in RULES))

"""Choice of the rows from which models learn."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def in_fold(key: Column, folds: int, fold: int) -> Column:
    """Whether the CRC-32 of a key's text leaves this remainder; a null key is in no fold."""
    return F.coalesce(F.crc32(key.cast("string").cast("binary")) % folds == fold, F.lit(False))


def bounded_sample(rows: DataFrame, label: str, key: str, per_label: int) -> tuple[DataFrame, dict]:
    """About ``per_label`` rows of each label (all, if it has fewer), chosen by a
    hash of their key so that reruns agree, and the number of rows by label."""
    counts = {r[0]: r[1] for r in rows.where(F.col(label).isNotNull()).groupBy(label).count().collect()}
    chosen = F.lit(False)
    draw = F.pmod(F.xxhash64(F.lit("sample"), F.col(key)), F.lit(1 << 30))
    for value, count in counts.items():
        chosen |= (F.col(label) == F.lit(value)) & (draw < int(min(1.0, per_label / count) * (1 << 30)))
    return rows.where(chosen), counts

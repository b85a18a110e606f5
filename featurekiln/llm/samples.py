"""Bounded, reproducible samples of labelled rows for fitting small classifiers."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

_GRAINS = 1 << 30


def class_sample(rows: DataFrame, label: str, key: str, per_class: int) -> tuple[DataFrame, dict]:
    """Keep about ``per_class`` rows of every class, chosen by a hash of ``key``; also return the class sizes.

    A class with fewer rows is kept whole.  Whether a row is taken depends only on its key and its
    class's size, so a lost task draws the same rows again.  Rows without a label are left out.
    """
    sizes = {r[0]: r[1] for r in rows.where(F.col(label).isNotNull()).groupBy(label).count().collect()}
    taken: Column = F.lit(False)
    draw = F.pmod(F.xxhash64(F.lit("sample"), F.col(key)), F.lit(_GRAINS))
    for value, size in sizes.items():
        taken = taken | ((F.col(label) == F.lit(value)) & (draw < int(_GRAINS * min(1.0, per_class / size))))
    return rows.where(taken), sizes


def fold_of(key: Column, folds: int) -> Column:
    """The fold of a key: the CRC-32 of its decimal text, modulo ``folds``."""
    return F.crc32(key.cast("string").cast("binary")) % folds

"""Bounded samples of labelled rows, the only data that models are fitted on."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

_STEPS = 1 << 30


def fit_fold(id_col: str = "doc_id") -> Column:
    """Rows that may be learned from; the rest is held out for judging models."""
    return F.crc32(F.col(id_col).cast("string").cast("binary")) % 4 != 2


def sample_rows(rows: DataFrame, id_col: str, most: int) -> DataFrame:
    """About ``most`` rows (all, if fewer), chosen by a hash of their id, so that
    a rerun picks the same ones. Needs one count and no sort."""
    total = rows.count()
    if total <= most:
        return rows
    return rows.where(F.pmod(F.xxhash64(F.col(id_col), F.lit(17)), F.lit(_STEPS)) < int(_STEPS * most / total))

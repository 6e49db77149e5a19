"""Samples of bounded size that are the same in every run."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def hash_sample(rows: DataFrame, key: str, size: int) -> DataFrame:
    """All rows, or about `size` of them chosen by a hash of `key` if there are more."""
    n = rows.count()
    return rows if n <= size else rows.where(F.pmod(F.xxhash64(F.lit("sample"), key), F.lit(1 << 30)) < int((1 << 30) * size / n))

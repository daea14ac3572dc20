"""Sorts, limits and top-k."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def sort_rows(df: DataFrame, order: Sequence[Column]) -> DataFrame:
    """Global sort on several keys, each with its own direction and null placement."""
    return df.orderBy(*order)


def first_rows(df: DataFrame, n: int, order: Sequence[Column] | None = None) -> DataFrame:
    """The first ``n`` rows, under ``order`` when given (otherwise any ``n`` rows)."""
    return (df.orderBy(*order) if order else df).limit(n)


def top_k(df: DataFrame, order: Sequence[Column], k: int, pos: str | None = None) -> DataFrame:
    """The first ``k`` rows under a total ``order``.

    Sort plus limit plans as a per-partition top-k merged in one task of at most ``k`` rows
    per input partition. ``pos`` adds the 1-based position, numbered over those ``k`` rows.
    """
    top = df.orderBy(*order).limit(k)
    if pos:
        top = top.withColumn(pos, F.row_number().over(Window.orderBy(*order)))
    return top

"""Set operations on whole rows."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame


def union_all(*dfs: DataFrame) -> DataFrame:
    """Append by position, duplicates kept."""
    return reduce(lambda a, b: a.union(b), dfs)


def union_distinct(*dfs: DataFrame) -> DataFrame:
    """Append, duplicates removed."""
    return union_all(*dfs).distinct()


def union_by_name(*dfs: DataFrame) -> DataFrame:
    """Align by column name; columns absent from a side are null."""
    return reduce(lambda a, b: a.unionByName(b, allowMissingColumns=True), dfs)


def intersect_rows(a: DataFrame, b: DataFrame) -> DataFrame:
    """Distinct rows present in both; nulls compare equal."""
    return a.intersect(b)


def except_rows(a: DataFrame, b: DataFrame) -> DataFrame:
    """Distinct rows of ``a`` absent from ``b``; nulls compare equal."""
    return a.subtract(b)

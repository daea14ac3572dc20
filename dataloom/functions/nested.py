"""Nested data: exploding arrays and flattening structs."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def explode_array(df: DataFrame, column: str, out: str | None = None) -> DataFrame:
    """A row per element; null and empty arrays give no rows."""
    return df.select(*[c for c in df.columns if c != column], F.explode(column).alias(out or column))


def flatten_structs(df: DataFrame, paths: Mapping[str, str], keep: tuple[str, ...] = ()) -> DataFrame:
    """Nested fields to top-level columns in one select: ``{output: dotted.path}``."""
    return df.select(*keep, *[F.col(p).alias(name) for name, p in paths.items()])

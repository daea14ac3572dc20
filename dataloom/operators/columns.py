"""Projections, renames, conformance to a schema, and row filters."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from dataloom.sources.files import as_schema


def select_columns(df: DataFrame, cols: Sequence[str | Column]) -> DataFrame:
    """Choose and reorder columns."""
    return df.select(*cols)


def derive_columns(df: DataFrame, exprs: Mapping[str, Column | object]) -> DataFrame:
    """Add or replace columns from expressions or constants, in one projection."""
    return df.withColumns({k: v if isinstance(v, Column) else F.lit(v) for k, v in exprs.items()})


def rename_columns(df: DataFrame, mapping: Mapping[str, str]) -> DataFrame:
    """Rename columns; names not present are ignored."""
    return df.withColumnsRenamed({k: v for k, v in mapping.items() if k in df.columns})


def drop_columns(df: DataFrame, cols: Sequence[str]) -> DataFrame:
    """Remove columns; names not present are ignored."""
    return df.drop(*cols)


def conform(df: DataFrame, schema, mapping: Mapping[str, str] | None = None) -> DataFrame:
    """Name and cast columns to a target schema; unreadable values become null (``try_cast``).

    ``mapping`` maps target names to source names where they differ. Target columns absent
    from the source are null.
    """
    schema = as_schema(schema)
    mapping = mapping or {}
    out = []
    for field in schema.fields:
        source = mapping.get(field.name, field.name)
        if source in df.columns:
            out.append(F.col(source).try_cast(field.dataType).alias(field.name))
        else:
            out.append(F.lit(None).cast(field.dataType).alias(field.name))
    return df.select(*out)


def select_by_type(df: DataFrame, types: Sequence[type]) -> DataFrame:
    """Keep the columns whose type is one of ``types`` (DataType classes)."""
    return df.select(*[f.name for f in df.schema.fields if isinstance(f.dataType, tuple(types))])


def standardize(df: DataFrame, source: str, mapping: Mapping[str, str] | None = None,
                drop: Sequence[str] = (), source_col: str = "srcsystem") -> DataFrame:
    """Tag the source system, rename columns by ``mapping`` and drop others, in one select."""
    mapping = mapping or {}
    keep = [F.col(c).alias(mapping.get(c, c)) for c in df.columns if c not in drop]
    return df.select(*keep, F.lit(source).alias(source_col))


def filter_rows(df: DataFrame, condition: Column | str) -> DataFrame:
    """Rows for which the condition is true; a null result drops the row."""
    return df.where(condition)


def filter_text(df: DataFrame, column: str, pattern: str, how: str = "contains",
                ignore_case: bool = False) -> DataFrame:
    """Equality, substring, prefix or suffix match on a text column."""
    c = F.col(column)
    p = F.lit(pattern)
    if ignore_case:
        c, p = F.lower(c), F.lower(p)
    tests = {"equals": c == p, "contains": c.contains(p), "startswith": c.startswith(p),
             "endswith": c.endswith(p)}
    if how not in tests:
        raise ValueError(f"unknown match {how!r}")
    return df.where(tests[how])


def classify(rules: Sequence[tuple[Column, object]], default: object = None) -> Column:
    """First matching rule wins: ``[(condition, value), ...]`` then the default."""
    expr = None
    for cond, value in rules:
        value = value if isinstance(value, Column) else F.lit(value)
        expr = F.when(cond, value) if expr is None else expr.when(cond, value)
    default = default if isinstance(default, Column) else F.lit(default)
    return default if expr is None else expr.otherwise(default)


def select_sql(df: DataFrame, exprs: Sequence[str]) -> DataFrame:
    """SQL expressions over a DataFrame."""
    return df.selectExpr(*exprs)


def run_sql(spark, query: str, views: Mapping[str, DataFrame] | None = None,
            global_scope: bool = False) -> DataFrame:
    """SQL over named views; global views are read as ``global_temp.<name>``."""
    for name, view in (views or {}).items():
        if global_scope:
            view.createOrReplaceGlobalTempView(name)
        else:
            view.createOrReplaceTempView(name)
    return spark.sql(query)


def lookup_key(df: DataFrame, column: str, value) -> DataFrame:
    """All rows for one key value."""
    return df.where(F.col(column) == F.lit(value))


def split_by_date(df: DataFrame, column: str, formats: Sequence[str], out: str = "business_date") -> DataFrame:
    """Parse a business date written in mixed formats into one date column for routing."""
    from dataloom.functions.dates import parse_date
    return df.withColumn(out, parse_date(F.col(column), formats))


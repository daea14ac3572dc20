"""Cleansing: duplicates, nulls, defaults, recoding, trimming and marker rows.

``keep_best`` picks one preferred row per key with an aggregate rather than a window, so it
combines map-side and a key holding a large share of the rows never sorts in one task.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T


@dataclass(frozen=True)
class By:
    """One ordering term: a column, its direction and where its nulls go."""

    column: str
    descending: bool = False
    nulls_last: bool = True


def _orderable(df: DataFrame, term: By) -> list[Column]:
    """Columns whose ascending struct order equals the term's order."""
    c = F.col(term.column)
    flag = c.isNull() if term.nulls_last else c.isNotNull()
    if not term.descending:
        return [flag, c]
    kind = df.schema[term.column].dataType
    if isinstance(kind, (T.ByteType, T.ShortType, T.IntegerType, T.LongType)):
        return [flag, -c.cast("long")]
    if isinstance(kind, (T.FloatType, T.DoubleType, T.DecimalType)):
        return [flag, -c.cast("double")]
    if isinstance(kind, T.DateType):
        return [flag, -F.unix_date(c)]
    if isinstance(kind, T.TimestampType):
        return [flag, -F.unix_micros(c)]
    raise TypeError(f"descending order on {kind.simpleString()} is not supported by keep_best")


def distinct_rows(df: DataFrame, cols: Sequence[str] | None = None) -> DataFrame:
    """Drop exact duplicate rows; with ``cols``, the distinct values of those columns."""
    return df.select(*cols).distinct() if cols else df.distinct()


def dedup_by_key(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """One row per key (null keys form one group); use when rows sharing a key are copies."""
    return df.dropDuplicates(list(keys))


def keep_best(df: DataFrame, keys: Sequence[str], order: Sequence[By]) -> DataFrame:
    """The preferred row per key under a total order.

    The order is ``order`` followed by every remaining column ascending, so the survivor is
    deterministic even among rows equal on ``order``. Implemented as ``min`` over a struct,
    which aggregates partially before the shuffle.
    """
    keys = list(keys)
    rest = [c for c in df.columns if c not in keys]
    sort_cols: list[Column] = []
    for term in order:
        sort_cols += _orderable(df, term)
    for c in rest:
        sort_cols += [F.col(c).isNull(), F.col(c)]
    packed = F.struct(*[c.alias(f"_k{i}") for i, c in enumerate(sort_cols)],
                      F.struct(*rest).alias("_row"))
    best = df.groupBy(*keys).agg(F.min(packed).alias("_best"))
    return best.select(*keys, *[F.col(f"_best._row.{c}").alias(c) for c in rest]).select(*df.columns)


def dedup_keep_best(df: DataFrame, keys: Sequence[str], order: Sequence[By]) -> DataFrame:
    """The preferred row per key, such as the latest; see ``keep_best``."""
    return keep_best(df, keys, order)


def drop_nulls(df: DataFrame, how: str = "any", subset: Sequence[str] | None = None) -> DataFrame:
    """Drop rows where any (or all) chosen columns are null."""
    return df.na.drop(how=how, subset=list(subset) if subset else None)


def drop_sparse(df: DataFrame, thresh: int, subset: Sequence[str] | None = None) -> DataFrame:
    """Keep rows with at least ``thresh`` non-null values."""
    return df.na.drop(thresh=thresh, subset=list(subset) if subset else None)


def fill_nulls(df: DataFrame, value, subset: Sequence[str] | None = None) -> DataFrame:
    """Default for nulls; a string default leaves numeric columns alone."""
    return df.na.fill(value, subset=list(subset) if subset else None)


def replace_values(df: DataFrame, mapping: Mapping, subset: Sequence[str] | None = None) -> DataFrame:
    """Whole-value, case-sensitive recoding."""
    return df.na.replace(dict(mapping), subset=list(subset) if subset else None)


def munge(df: DataFrame, drop: Sequence[str] | None = None, fill: Mapping | None = None,
          replace: Mapping | None = None, replace_subset: Sequence[str] | None = None,
          how: str = "any") -> DataFrame:
    """Drop nulls in ``drop``, fill defaults, then recode, so a filled value can itself be recoded."""
    if drop:
        df = df.na.drop(how=how, subset=list(drop))
    if fill:
        df = df.na.fill(dict(fill))
    if replace:
        df = df.na.replace(dict(replace), subset=list(replace_subset) if replace_subset else None)
    return df


def blank_to_null(df: DataFrame, cols: Sequence[str] | None = None) -> DataFrame:
    """Empty strings become null in the chosen (default: all string) columns."""
    targets = set(cols) if cols else {f.name for f in df.schema.fields if isinstance(f.dataType, T.StringType)}
    return df.select(*[F.nullif(F.col(c), F.lit("")).alias(c) if c in targets else F.col(c)
                       for c in df.columns])


def trim_columns(df: DataFrame, cols: Sequence[str] | None = None) -> DataFrame:
    """Strip surrounding spaces and tabs from the chosen (default: all string) columns."""
    targets = set(cols) if cols else {f.name for f in df.schema.fields if isinstance(f.dataType, T.StringType)}
    return df.select(*[F.regexp_replace(F.col(c), r"^[ \t]+|[ \t]+$", "").alias(c) if c in targets
                       else F.col(c) for c in df.columns])


def require_keys(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Drop rows whose key is null or blank."""
    cond = F.lit(True)
    for k in keys:
        cond = cond & F.col(k).isNotNull() & (F.length(F.col(k).cast("string")) > 0)
    return df.where(cond)


def drop_repeated_columns(df: DataFrame, pairs: Mapping[str, str]) -> tuple[DataFrame, DataFrame]:
    """Drop repeated copies of columns, also returning the rows where a copy disagrees.

    ``pairs`` maps each copy to its original. Nulls compare as values.
    """
    differs = F.lit(False)
    for copy, original in pairs.items():
        differs = differs | ~F.col(copy).eqNullSafe(F.col(original))
    return df.drop(*pairs.keys()), df.where(differs)


def lift_marker(df: DataFrame, key: str, value: str, marker: str, status_col: str = "status") -> DataFrame:
    """Move the value of marker rows (``key == marker``) into a status column.

    On marker rows the key and value are cleared; other rows get a null status.
    """
    is_marker = F.col(key) == F.lit(marker)
    is_marker = F.coalesce(is_marker, F.lit(False))
    cols = []
    for c in df.columns:
        if c == key:
            cols.append(F.when(~is_marker, F.col(key)).alias(key))
        elif c == value:
            cols.append(F.when(~is_marker, F.col(value)).alias(value))
            cols.append(F.when(is_marker, F.col(value)).alias(status_col))
        else:
            cols.append(F.col(c))
    return df.select(*cols)


def keep_greatest(df: DataFrame, keys: Sequence[str], order: Sequence[str]) -> DataFrame:
    """The row per key that is greatest on ``order`` (all descending, nulls lowest), then on the
    remaining columns. ``max`` over a struct, so it aggregates partially before the shuffle."""
    keys = list(keys)
    rest = [c for c in df.columns if c not in keys and c not in order]
    packed = F.struct(*[F.col(c) for c in order], *[F.col(c) for c in rest])
    best = df.groupBy(*keys).agg(F.max(packed).alias("_best"))
    return best.select(*keys, *[F.col(f"_best.{c}").alias(c) for c in [*order, *rest]]).select(*df.columns)

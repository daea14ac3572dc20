"""Joins.

Every join here is an equi-join and the physical strategy is left to Spark: adaptive
execution turns a join into a broadcast when the runtime size of one side is small and
splits skewed partitions of a sort-merge join. Only ``broadcast_enrich`` asks for a broadcast, of
values that the caller wrote down.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from dataloom.operators.windows import sequence_number

def _on(on):
    return list(on) if isinstance(on, (list, tuple)) else on


def join_inner(a: DataFrame, b: DataFrame, on) -> DataFrame:
    """Matching pairs on shared column names or an expression."""
    return a.join(b, _on(on), "inner")


def join_multi_key(a: DataFrame, b: DataFrame, keys: Sequence[tuple[str, str]]) -> DataFrame:
    """Several equalities at once: ``[(left_col, right_col), ...]``."""
    cond = None
    for left, right in keys:
        term = a[left] == b[right]
        cond = term if cond is None else cond & term
    return a.join(b, cond, "inner")


def join_left(a: DataFrame, b: DataFrame, on) -> DataFrame:
    """All left rows, null-padded where the right side has no match."""
    return a.join(b, _on(on), "left")


def join_right(a: DataFrame, b: DataFrame, on) -> DataFrame:
    """All right rows, null-padded where the left side has no match."""
    return a.join(b, _on(on), "right")


def join_full(a: DataFrame, b: DataFrame, on) -> DataFrame:
    """All rows of both sides, null-padded (standard full outer join)."""
    return a.join(b, _on(on), "full")


def join_semi(a: DataFrame, b: DataFrame, on) -> DataFrame:
    """Left rows with at least one match, never multiplied."""
    return a.join(b, _on(on), "left_semi")


def join_anti(a: DataFrame, b: DataFrame, on) -> DataFrame:
    """Left rows with no match; a null key never matches, so such rows are kept."""
    return a.join(b, _on(on), "left_anti")


def join_cross(a: DataFrame, b: DataFrame) -> DataFrame:
    """Cartesian product. Its size is the product of both sides, so keep it to small dimension
    lists (for example every state with every category); never use it to pair rows of a fact."""
    return a.crossJoin(b)


def join_self(df: DataFrame, on: Sequence[str], left: str = "a", right: str = "b") -> DataFrame:
    """A table joined to itself under two aliases."""
    a, b = df.alias(left), df.alias(right)
    cond = None
    for k in on:
        term = F.col(f"{left}.{k}") == F.col(f"{right}.{k}")
        cond = term if cond is None else cond & term
    return a.join(b, cond, "inner")


def filter_in_subquery(a: DataFrame, column: str, b: DataFrame, b_column: str,
                       negate: bool = False) -> DataFrame:
    """``column IN (SELECT b_column FROM b)``, or ``NOT IN`` with SQL null semantics.

    Catalyst plans ``IN`` as a semi join and ``NOT IN`` as a null-aware anti join: one null in
    the subquery makes ``NOT IN`` return nothing, and a null ``column`` is never returned.
    """
    spark = a.sparkSession
    left, right = f"_l{id(a)}", f"_r{id(b)}"
    a.createOrReplaceTempView(left)
    b.select(F.col(b_column).alias("_v")).createOrReplaceTempView(right)
    op = "NOT IN" if negate else "IN"
    return spark.sql(f"SELECT * FROM {left} WHERE `{column}` {op} (SELECT _v FROM {right})")


def enrich_lookup(df: DataFrame, dim: DataFrame, on, cols: Sequence[str] | None = None) -> DataFrame:
    """Add reference attributes, keeping unmatched rows (left join)."""
    keys = [on] if isinstance(on, str) else list(on)
    if cols is not None:
        dim = dim.select(*keys, *cols)
    return df.join(dim, keys, "left")


def broadcast_enrich(df: DataFrame, values: Mapping[object, object], on: str, out: str) -> DataFrame:
    """Add the value of a literal mapping to every row by its key, null where the mapping has none.

    The mapping is held by the caller, so it is small enough to go to every executor.
    """
    kind = df.schema[on].dataType.simpleString()
    types = {bool: "boolean", int: "bigint", float: "double", str: "string"}
    value = types[type(next(iter(values.values()), ""))]
    side = df.sparkSession.createDataFrame(list(values.items()), f"`{on}` {kind}, `{out}` {value}")
    return df.join(F.broadcast(side), on, "left")


def denormalize(fact: DataFrame, dims: Sequence[tuple[DataFrame, object]], how: str = "inner") -> DataFrame:
    """A wide table from a fact and dimensions: ``[(dim, on), ...]`` joined in order."""
    out = fact
    for dim, on in dims:
        out = out.join(dim, _on(on), how)
    return out


def activity_status(entities: DataFrame, facts: DataFrame, key: str, date_col: Column,
                    start, end, active: str = "active", dormant: str = "dormant") -> DataFrame:
    """Mark each entity active when it has a fact dated in ``[start, end]``, else dormant.

    The date range is a plain comparison so it prunes and pushes down; the facts shrink to
    distinct keys before the left join.
    """
    in_period = (facts.where(date_col.between(F.lit(start), F.lit(end)))
                 .select(F.col(key).alias("_k")).where(F.col("_k").isNotNull()).distinct()
                 .withColumn("_hit", F.lit(True)))
    joined = entities.join(in_period, entities[key] == in_period["_k"], "left")
    return joined.select(*[entities[c] for c in entities.columns],
                         F.when(F.col("_hit"), F.lit(active)).otherwise(F.lit(dormant)).alias("status"))


def zip_by_position(a: DataFrame, b: DataFrame, order_a: Sequence[str], order_b: Sequence[str],
                    pos: str = "pos") -> DataFrame:
    """Pair the nth rows of two tables under their orders (positions present on both sides)."""
    na = sequence_number(a, order_a, out=pos)
    nb = sequence_number(b, order_b, out=pos)
    return na.join(nb, pos, "inner")

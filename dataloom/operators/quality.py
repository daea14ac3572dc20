"""Data-quality measures and gates.

Each measure is a single aggregation over the table returning a small DataFrame; gates run
that aggregation and raise when a rule is broken, before anything is written downstream.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F


class QualityGateError(RuntimeError):
    """A required data-quality rule failed; the load must stop."""


def column_scores(df: DataFrame, cols: Sequence[str] | None = None) -> DataFrame:
    """Per column: ``uniqueness_pct`` (distinct over non-null values) and ``completeness_pct``
    (non-null over rows), plus an ``ALL`` row averaging each measure over the columns
    (null uniqueness ignored). One pass over the data."""
    cols = list(cols or df.columns)
    aggs = [F.count(F.lit(1)).alias("_rows")]
    for i, c in enumerate(cols):
        aggs += [F.count(F.col(c)).alias(f"_n{i}"), F.count_distinct(F.col(c)).alias(f"_d{i}")]
    wide = df.agg(*aggs)
    stack = ", ".join(f"'{c}', _n{i}, _d{i}" for i, c in enumerate(cols))
    per_col = wide.selectExpr("_rows", f"stack({len(cols)}, {stack}) as (column_name, _n, _d)").select(
        "column_name",
        F.try_divide(F.col("_d") * 100.0, F.nullif(F.col("_n"), F.lit(0))).alias("uniqueness_pct"),
        F.try_divide(F.col("_n") * 100.0, F.nullif(F.col("_rows"), F.lit(0))).alias("completeness_pct"))
    overall = per_col.agg(F.lit("ALL").alias("column_name"), F.avg("uniqueness_pct").alias("uniqueness_pct"),
                          F.avg("completeness_pct").alias("completeness_pct"))
    return per_col.unionByName(overall)


def uniqueness(df: DataFrame, cols: Sequence[str]) -> DataFrame:
    """Mean over columns of 100 x distinct / non-null count, as one row ``uniqueness_pct``."""
    return column_scores(df, cols).where(F.col("column_name") == "ALL").select("uniqueness_pct")


def completeness(df: DataFrame, cols: Sequence[str]) -> DataFrame:
    """Mean over columns of 100 x non-null / row count, as one row ``completeness_pct``."""
    return column_scores(df, cols).where(F.col("column_name") == "ALL").select("completeness_pct")


def compare_schemas(spark: SparkSession, actual: Sequence[str], expected: Sequence[str]) -> DataFrame:
    """Common, extra and missing column names (order and type ignored) and whether they match."""
    a, e = set(actual), set(expected)
    row = (sorted(a & e), sorted(a - e), sorted(e - a))
    schema = "common array<string>, extra array<string>, missing array<string>"
    return spark.createDataFrame([row], schema).withColumn(
        "valid", (F.size("extra") == 0) & (F.size("missing") == 0))


def header_report(headers: DataFrame, header_col: str, expected: Sequence[str]) -> DataFrame:
    """Per row, compare an array of header names with the expected names.

    Adds ``common``, ``extra`` and ``missing`` (sorted, without repeats) and ``valid``.
    Runs on the executors, so any number of files can be reported.
    """
    exp = F.array(*[F.lit(x) for x in expected])
    h = F.array_distinct(F.col(header_col))
    return headers.select(
        "*",
        F.array_sort(F.array_intersect(h, exp)).alias("common"),
        F.array_sort(F.array_except(h, exp)).alias("extra"),
        F.array_sort(F.array_except(exp, h)).alias("missing")).withColumn(
        "valid", (F.size("extra") == 0) & (F.size("missing") == 0))


# A decimal number: optional sign, digits with an optional fraction, optional exponent.
NUMBER_PATTERN = r"^\s*[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?\s*$"


def is_number(c: Column) -> Column:
    """True when text reads as a decimal number (null for null)."""
    return c.rlike(NUMBER_PATTERN)


def to_number(c: Column) -> Column:
    """Text read as a double, null when it is not a decimal number."""
    return F.when(is_number(c), F.trim(c).cast("double"))


def find_non_numeric(df: DataFrame, column: str) -> DataFrame:
    """Rows whose value is present (not null, not empty) but does not read as a number."""
    c = F.col(column)
    return df.where(c.isNotNull() & (c != "") & ~F.coalesce(is_number(c), F.lit(False)))


def profile_key(df: DataFrame, key: str) -> DataFrame:
    """Row, null, distinct, repeated and surplus counts of a key, in two aggregations."""
    per_key = df.groupBy(key).agg(F.count(F.lit(1)).alias("_n"))
    return per_key.agg(
        F.sum("_n").cast("bigint").alias("rows"),
        F.coalesce(F.sum(F.when(F.col(key).isNull(), F.col("_n"))), F.lit(0)).cast("bigint").alias("null_keys"),
        F.count(F.col(key)).alias("distinct_keys"),
        F.count_if(F.col(key).isNotNull() & (F.col("_n") > 1)).alias("repeated_keys"),
        (F.coalesce(F.sum(F.when(F.col(key).isNotNull(), F.col("_n"))), F.lit(0))
         - F.count(F.col(key))).cast("bigint").alias("surplus_rows"))


def null_counts(spark: SparkSession, df: DataFrame, cols: Sequence[str]) -> DataFrame:
    """Per column, the number of rows where it is null (empty strings are not null)."""
    wide = df.agg(*[F.count_if(F.col(c).isNull()).alias(f"_z{i}") for i, c in enumerate(cols)])
    stack = ", ".join(f"'{c}', _z{i}" for i, c in enumerate(cols))
    return wide.selectExpr(f"stack({len(cols)}, {stack}) as (column_name, null_rows)")


def enforce_not_null(df: DataFrame, cols: Sequence[str]) -> DataFrame:
    """Count nulls in required columns and raise ``QualityGateError`` if any is positive.

    Returns the counts when the gate passes, so callers can log them.
    """
    counts = null_counts(df.sparkSession, df, cols)
    failing = [(r["column_name"], r["null_rows"]) for r in counts.collect() if r["null_rows"] > 0]
    if failing:
        detail = ", ".join(f"{c}={n}" for c, n in failing)
        raise QualityGateError(f"required columns hold nulls: {detail}")
    return counts


def lost_rows(raw: DataFrame, clean: DataFrame, cols: Sequence[str]) -> DataFrame:
    """Distinct values of ``cols`` present before cleansing and absent after."""
    return raw.select(*cols).subtract(clean.select(*cols))


def check_expectations(spark: SparkSession, df: DataFrame, expected_columns: Sequence[str],
                       forbidden: dict[str, object] | None = None) -> DataFrame:
    """Pass or fail of table expectations, one row per check.

    ``column_set``: expected names missing plus unexpected names present. ``no_duplicate_rows``:
    rows minus distinct rows. ``no_<value>`` per forbidden (column, value): rows holding it.
    """
    forbidden = forbidden or {}
    present = set(df.columns)
    col_violations = len(set(expected_columns) - present) + len(present - set(expected_columns))
    total = df.agg(F.count(F.lit(1))).scalar()
    distinct = df.distinct().agg(F.count(F.lit(1))).scalar()
    rows = [F.struct(F.lit("column_set").alias("check_name"), F.lit(col_violations).cast("bigint").alias("violations")),
            F.struct(F.lit("no_duplicate_rows").alias("check_name"), (total - distinct).cast("bigint").alias("violations"))]
    for c, v in forbidden.items():
        hits = df.agg(F.count_if(F.col(c) == F.lit(v))).scalar()
        rows.append(F.struct(F.lit(f"no_{str(v).lower()}").alias("check_name"), hits.cast("bigint").alias("violations")))
    return (spark.range(1).select(F.explode(F.array(*rows)).alias("_c")).select("_c.*")
            .withColumn("passed", F.col("violations") == 0))


def check_email(c: Column, domain: str) -> Column:
    """Valid when the address ends in ``@domain`` exactly; null is invalid."""
    return F.coalesce(c.endswith(F.lit("@" + domain)), F.lit(False))


def skew_report(df: DataFrame) -> DataFrame:
    """Rows per partition, computed on the executors."""
    return df.groupBy(F.spark_partition_id().alias("partition")).agg(F.count(F.lit(1)).alias("rows"))


def key_skew(df: DataFrame, key: str, top: int = 10) -> DataFrame:
    """The ``top`` heaviest non-null key values with their rows and share of all rows."""
    from pyspark.sql import Window
    total = df.agg(F.count(F.lit(1))).scalar()
    per_key = df.where(F.col(key).isNotNull()).groupBy(key).agg(F.count(F.lit(1)).alias("rows"))
    # sort + limit plans as a per-partition top-k merged on one task of at most ``top`` rows each
    heaviest = per_key.orderBy(F.desc("rows"), F.asc(key)).limit(top)
    ranked = heaviest.withColumn("pos", F.row_number().over(Window.orderBy(F.desc("rows"), F.asc(key))))
    return ranked.select("pos", key, "rows", (F.col("rows") / total).alias("share"))


def check_age(dob: Column, stated: Column, as_of: Column) -> Column:
    """True when the stated age equals the completed years from ``dob`` to ``as_of``; null when
    either is unknown."""
    from dataloom.functions.dates import age_in_years
    return stated == age_in_years(dob, as_of)

"""File, catalog and literal sources.

Every reader returns a lazy DataFrame. Declared schemas are the default; inference is opt-in
because it costs a pass over the data and one bad value turns a column into text.
"""

from __future__ import annotations

import re
from collections.abc import Iterable, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

CORRUPT_COLUMN = "_corrupt_record"


def _paths(paths: str | Sequence[str]) -> list[str]:
    return [paths] if isinstance(paths, str) else list(paths)


def as_schema(schema: T.StructType | str | Sequence[tuple[str, str]]) -> T.StructType:
    """Accept a StructType, a DDL string or a list of (name, type) pairs."""
    if isinstance(schema, T.StructType):
        return schema
    if isinstance(schema, str):
        return _ddl(schema)
    return _ddl(", ".join(f"{name} {kind}" for name, kind in schema))


def _ddl(ddl: str) -> T.StructType:
    return T.StructType.fromDDL(ddl)


def read_delimited(spark: SparkSession, paths: str | Sequence[str], sep: str = ",",
                   header: bool = False, names: Sequence[str] | None = None) -> DataFrame:
    """Delimited text with every column a string; names from the header or from ``names``."""
    df = spark.read.csv(_paths(paths), sep=sep, header=header)
    return df.toDF(*names) if names else df


def read_inferred(spark: SparkSession, path: str | Sequence[str], sep: str = ",",
                  header: bool = True) -> DataFrame:
    """CSV with column types inferred from the data (an extra pass; opt-in only)."""
    return spark.read.csv(_paths(path), sep=sep, header=header, inferSchema=True)


def read_typed(spark: SparkSession, path: str | Sequence[str], schema, sep: str = ",",
               header: bool = False) -> DataFrame:
    """CSV under a declared schema; the declaration wins over any inference."""
    return spark.read.schema(as_schema(schema)).csv(_paths(path), sep=sep, header=header)


def _records(spark: SparkSession, path: str | Sequence[str], schema: T.StructType, sep: str) -> DataFrame:
    """CSV records under ``schema``, and the raw text of malformed ones in ``_corrupt_record``.

    A record is malformed when its field count differs from the schema or a field does not convert to its type.
    Quoted fields may hold separators, line breaks and doubled quotes; a backslash is an ordinary character.
    Records may span lines, so a file is read by one task. Files are read side by side.
    """
    flagged = T.StructType([*schema.fields, T.StructField(CORRUPT_COLUMN, T.StringType())])
    records = spark.read.schema(flagged).options(columnPruning=False).csv(
        _paths(path), sep=sep, multiLine=True, quote='"', escape='"', mode="PERMISSIVE", columnNameOfCorruptRecord=CORRUPT_COLUMN)
    # Spark only checks fields that it reads, so this filter, which keeps every record, asks for all of them
    return records.where(F.length(F.concat_ws("", *[F.col(name).cast("string") for name in schema.fieldNames()])) >= 0)


def read_with_policy(spark: SparkSession, path: str | Sequence[str], schema, mode: str = "permissive",
                     sep: str = ",") -> DataFrame:
    """Typed CSV records under a bad-record policy.

    ``permissive`` keeps malformed records with unreadable fields null, ``dropmalformed`` drops them and
    ``failfast`` raises on the first one when the data is read, whatever columns a later step selects.
    """
    schema = as_schema(schema)
    records, names, bad = _records(spark, path, schema, sep), schema.fieldNames(), F.col(CORRUPT_COLUMN)
    mode = mode.lower()
    if mode == "permissive":
        return records.select(*names)
    if mode == "dropmalformed":
        return records.where(bad.isNull()).select(*names)
    if mode == "failfast":
        fail = F.raise_error(F.concat(F.lit("malformed record: "), bad)).cast("boolean")
        return records.where(F.when(bad.isNull(), F.lit(True)).otherwise(fail)).select(*names)
    raise ValueError(f"unknown mode {mode!r}")


def quarantine(spark: SparkSession, path: str | Sequence[str], schema,
               sep: str = ",") -> tuple[DataFrame, DataFrame]:
    """Split typed CSV records into clean ones and the raw text of malformed ones, in ``_corrupt_record``."""
    schema = as_schema(schema)
    records = _records(spark, path, schema, sep)
    bad = F.col(CORRUPT_COLUMN)
    return records.where(bad.isNull()).select(*schema.fieldNames()), records.where(bad.isNotNull()).select(bad)


def read_file_tree(spark: SparkSession, roots: str | Sequence[str], fmt: str = "csv",
                   glob: str | None = None, recursive: bool = True, **options) -> DataFrame:
    """One table from several root folders, their subfolders and a file-name pattern."""
    reader = spark.read.format(fmt).options(**options)
    if glob:
        reader = reader.option("pathGlobFilter", glob)
    if recursive:
        reader = reader.option("recursiveFileLookup", "true")
    return reader.load(_paths(roots))


def read_lines(spark: SparkSession, path: str | Sequence[str], sep: str | None = None,
               with_file: bool = False) -> DataFrame:
    """A row per line (``value``); with ``sep``, also ``fields``, split on the literal separator."""
    df = spark.read.text(_paths(path))
    if with_file:
        df = df.withColumn("file_name", F.col("_metadata.file_path"))
    if sep is not None:
        df = df.withColumn("fields", F.split(F.col("value"), re.escape(sep), -1))
    return df


def split_fields(c: Column | str, sep: str) -> Column:
    """Split text on a literal separator, keeping empty fields."""
    c = F.col(c) if isinstance(c, str) else c
    return F.split(c, re.escape(sep), -1)


def read_json_lines(spark: SparkSession, path: str | Sequence[str], schema=None) -> DataFrame:
    """One JSON object per line."""
    reader = spark.read
    if schema is not None:
        reader = reader.schema(as_schema(schema))
    return reader.json(_paths(path))


def read_json_documents(spark: SparkSession, path: str | Sequence[str], schema=None) -> DataFrame:
    """Multi-line nested JSON documents; parallel across files only."""
    reader = spark.read.option("multiLine", "true")
    if schema is not None:
        reader = reader.schema(as_schema(schema))
    return reader.json(_paths(path))


def read_parquet(spark: SparkSession, path: str | Sequence[str], merge_schema: bool = False) -> DataFrame:
    """Parquet scan with partition discovery."""
    return spark.read.option("mergeSchema", str(merge_schema).lower()).parquet(*_paths(path))


def read_orc(spark: SparkSession, path: str | Sequence[str], merge_schema: bool = False) -> DataFrame:
    """ORC scan."""
    return spark.read.option("mergeSchema", str(merge_schema).lower()).orc(*_paths(path))


def read_evolving(spark: SparkSession, paths: Sequence[str], fmt: str = "parquet") -> DataFrame:
    """Batches whose columns drift, unioned by name; absent columns are null.

    Each batch is read on its own. Numeric conflicts widen to double and any other conflict
    falls back to string, so a type change never fails the load.
    """
    frames = [spark.read.format(fmt).load(p) for p in paths]
    return union_aligned(frames)


_NUMERIC = (T.ByteType, T.ShortType, T.IntegerType, T.LongType, T.FloatType, T.DoubleType,
            T.DecimalType)


def _common_type(types: list[T.DataType]) -> T.DataType:
    distinct = {t.simpleString(): t for t in types}
    if len(distinct) == 1:
        return types[0]
    if all(isinstance(t, _NUMERIC) for t in types):
        if all(isinstance(t, (T.ByteType, T.ShortType, T.IntegerType, T.LongType)) for t in types):
            return T.LongType()
        return T.DoubleType()
    return T.StringType()


def union_aligned(frames: Sequence[DataFrame]) -> DataFrame:
    """Union frames by column name, widening conflicting types and null-filling absent columns."""
    order: list[str] = []
    kinds: dict[str, list[T.DataType]] = {}
    for df in frames:
        for field in df.schema.fields:
            if field.name not in kinds:
                order.append(field.name)
                kinds[field.name] = []
            kinds[field.name].append(field.dataType)
    target = {name: _common_type(kinds[name]) for name in order}
    aligned = []
    for df in frames:
        present = set(df.columns)
        aligned.append(df.select(*[
            (F.col(n).cast(target[n]) if n in present else F.lit(None).cast(target[n])).alias(n)
            for n in order]))
    result = aligned[0]
    for df in aligned[1:]:
        result = result.unionByName(df)
    return result


def query_files(spark: SparkSession, fmt: str, path: str, sql: str, alias: str = "src") -> DataFrame:
    """Run SQL over files; ``sql`` refers to them as ``alias``, which stays behind as a temporary view."""
    spark.read.format(fmt).load(path).createOrReplaceTempView(alias)
    return spark.sql(sql)


def read_table(spark: SparkSession, name: str) -> DataFrame:
    """Catalog table scan."""
    return spark.table(name)


def from_rows(spark: SparkSession, rows: Iterable, schema) -> DataFrame:
    """A small lookup table from literal rows under an explicit schema."""
    return spark.createDataFrame(list(rows), schema=as_schema(schema))


def read_source(spark: SparkSession, fmt: str, path: str | Sequence[str], schema=None,
                mode: str = "failfast", sep: str = ",", header: bool = False,
                infer_schema: bool = False, **options) -> DataFrame:
    """Parameter-driven CSV or JSON ingest: fail fast, comma, no header, no inference by default."""
    fmt = fmt.lower()
    if fmt not in {"csv", "json"}:
        raise ValueError(f"unsupported format {fmt!r}; expected csv or json")
    reader = spark.read.format(fmt).option("mode", mode).options(**options)
    if fmt == "csv":
        reader = reader.option("sep", sep).option("header", header).option("inferSchema", infer_schema)
    if schema is not None:
        reader = reader.schema(as_schema(schema))
    return reader.load(_paths(path))

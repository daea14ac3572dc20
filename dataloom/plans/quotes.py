"""Stock quote jobs: curating plain quote files and aligning drifting batch files by header.

Batch files carry their own header on line 1 in a column order that differs by file. Each
line is matched to its file's header through a join with one header row per file, so files
of any number and size are aligned on the executors.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from dataloom.functions.text import blank_null, whole_number
from dataloom.operators.quality import header_report, to_number
from dataloom.plans.common import table
from dataloom.session import run_dir
from dataloom.sinks import tables as table_sinks

QUOTE_PREFIX = "stockquotes_"
BATCH_PREFIX = "stockbatch_"
SEPARATOR = "~"
DATABASE = "dataloom"
# The layout every stock batch must carry.
EXPECTED_BATCH_COLUMNS = ["stock", "value", "incr", "maxrate"]
# All batch columns with how each is read: number, whole number or text.
BATCH_COLUMNS = {"stock": "text", "value": "number", "incr": "text", "maxrate": "number", "cat": "text",
                 "ipo": "whole", "minrate": "number", "dur_mth": "whole"}


def curate_quotes(lines: DataFrame, as_of: str) -> DataFrame:
    """Plain quote lines as typed rows: exchange, lower-cased stock, close rate, its integer
    part and the curation date; missing or empty fields are null."""
    parts = F.split(F.col("line"), SEPARATOR, -1)
    close = to_number(blank_null(F.get(parts, 2)))
    return lines.select(
        blank_null(F.get(parts, 0)).alias("exch_name"), F.lower(blank_null(F.get(parts, 1))).alias("stock"),
        close.alias("close_rate"), close.try_cast("int").alias("numeric_closerate"),
        F.to_date(F.lit(as_of)).alias("curdt"))


def curation_pipeline(spark: SparkSession, lines: DataFrame, as_of: str, curated_table: str,
                      served_table: str) -> DataFrame:
    """Raw quote lines to a curated table partitioned by stock (all rows, nulls and repeats
    included), then a duplicate-free, null-free serving table. Returns the serving table."""
    curated = curate_quotes(lines.where(F.col("file_name").startswith(QUOTE_PREFIX)), as_of)
    served = curated.na.drop(how="any").distinct()
    table_sinks.save_table(curated, curated_table, partition_by=["stock"])
    table_sinks.save_table(served, served_table)
    return spark.table(served_table).select(*curated.columns)


def quote_curation(spark: SparkSession, base: str, as_of: str = "2024-06-30") -> DataFrame:
    """Curated quotes saved partitioned by stock, and the duplicate-free, null-free serving table."""
    table_sinks.ensure_database(spark, DATABASE)
    return curation_pipeline(spark, table(spark, base, "quote_lines"), as_of, f"{DATABASE}.quotes_curated",
                             f"{DATABASE}.quotes_served")


QUOTE_CURATION_SQL = """
WITH p AS (SELECT string_split(line, '~') AS f FROM quote_lines WHERE starts_with(file_name, 'stockquotes_')),
 c AS (SELECT nullif(f[1], '') AS exch_name, lower(nullif(f[2], '')) AS stock,
              CASE WHEN regexp_full_match(f[3], '\\s*[+-]?([0-9]+\\.?[0-9]*|\\.[0-9]+)([eE][+-]?[0-9]+)?\\s*')
                   THEN CAST(trim(f[3]) AS DOUBLE) END AS close_rate FROM p)
SELECT DISTINCT exch_name, stock, close_rate, CAST(trunc(close_rate) AS INTEGER) AS numeric_closerate,
       DATE '2024-06-30' AS curdt
FROM c WHERE exch_name IS NOT NULL AND stock IS NOT NULL AND close_rate IS NOT NULL
"""


def batch_headers(lines: DataFrame) -> DataFrame:
    """One row per batch file: ``source_file`` and its ``header`` names (line 1)."""
    batches = lines.where(F.col("file_name").startswith(BATCH_PREFIX))
    return batches.where(F.col("line_no") == 1).select(
        F.col("file_name").alias("source_file"), F.split(F.col("line"), SEPARATOR, -1).alias("header"))


def align_batches(lines: DataFrame) -> DataFrame:
    """Batch data lines aligned by header name into the union of all batch columns.

    Lines whose field count differs from their header are dropped; absent columns and empty
    fields are null.
    """
    headers = batch_headers(lines)
    data = (lines.where(F.col("file_name").startswith(BATCH_PREFIX) & (F.col("line_no") > 1))
            .select(F.col("file_name").alias("source_file"), "line_no",
                    F.split(F.col("line"), SEPARATOR, -1).alias("_f")))
    joined = data.join(headers, "source_file", "inner").where(F.size("_f") == F.size("header"))
    out = []
    for name, kind in BATCH_COLUMNS.items():
        text = blank_null(F.get(F.col("_f"), F.array_position(F.col("header"), F.lit(name)).cast("int") - 1))
        if kind == "number":
            text = to_number(text)
        elif kind == "whole":
            text = whole_number(text, "int")
        out.append(text.alias(name))
    return joined.select("source_file", "line_no", *out)


def quote_batch_union(spark: SparkSession, base: str) -> DataFrame:
    """All stock batch files combined into one table aligned by column name."""
    return align_batches(table(spark, base, "quote_lines"))


def _batch_field_sql(name: str) -> str:
    return f"nullif(f[list_position(h, '{name}')], '')"


_NUM = "\\s*[+-]?([0-9]+\\.?[0-9]*|\\.[0-9]+)([eE][+-]?[0-9]+)?\\s*"

QUOTE_BATCH_UNION_SQL = f"""
WITH h AS (SELECT file_name, string_split(line, '~') AS h FROM quote_lines
           WHERE starts_with(file_name, 'stockbatch_') AND line_no = 1),
 d AS (SELECT l.file_name, l.line_no, string_split(l.line, '~') AS f, h.h FROM quote_lines l JOIN h USING (file_name)
       WHERE starts_with(l.file_name, 'stockbatch_') AND l.line_no > 1),
 x AS (SELECT file_name AS source_file, line_no, {_batch_field_sql('stock')} AS stock, {_batch_field_sql('value')} AS value,
              {_batch_field_sql('incr')} AS incr, {_batch_field_sql('maxrate')} AS maxrate, {_batch_field_sql('cat')} AS cat,
              {_batch_field_sql('ipo')} AS ipo, {_batch_field_sql('minrate')} AS minrate,
              {_batch_field_sql('dur_mth')} AS dur_mth
       FROM d WHERE len(f) = len(h))
SELECT source_file, line_no, stock,
       CASE WHEN regexp_full_match(value, '{_NUM}') THEN CAST(trim(value) AS DOUBLE) END AS value, incr,
       CASE WHEN regexp_full_match(maxrate, '{_NUM}') THEN CAST(trim(maxrate) AS DOUBLE) END AS maxrate, cat,
       CASE WHEN regexp_full_match(ipo, '[+-]?[0-9]+') THEN TRY_CAST(ipo AS INTEGER) END AS ipo,
       CASE WHEN regexp_full_match(minrate, '{_NUM}') THEN CAST(trim(minrate) AS DOUBLE) END AS minrate,
       CASE WHEN regexp_full_match(dur_mth, '[+-]?[0-9]+') THEN TRY_CAST(dur_mth AS INTEGER) END AS dur_mth
FROM x
"""


def batch_schema_report(lines: DataFrame) -> DataFrame:
    """Per batch file: common, extra and missing columns against the expected layout, and validity."""
    return header_report(batch_headers(lines), "header", EXPECTED_BATCH_COLUMNS).select(
        "source_file", "valid", "common", "extra", "missing")


def load_valid_batches(lines: DataFrame, allow_extra: bool = False) -> DataFrame:
    """Aligned rows of the batch files whose report passes (extras tolerated on request)."""
    report = batch_schema_report(lines)
    ok = report.where(F.col("valid") | (F.lit(allow_extra) & (F.size("missing") == 0))).select("source_file")
    return align_batches(lines).join(ok, "source_file", "left_semi")


def quote_batch_schema_report(spark: SparkSession, base: str) -> DataFrame:
    """The header report of every batch file; the files that pass are loaded to a table."""
    lines = table(spark, base, "quote_lines")
    loaded = load_valid_batches(lines, allow_extra=False)
    loaded.write.parquet(f"{run_dir(spark, 'quote_batch_schema_report')}/loaded")
    return batch_schema_report(lines)


QUOTE_BATCH_SCHEMA_REPORT_SQL = """
WITH h AS (SELECT file_name AS source_file, list_distinct(string_split(line, '~')) AS h FROM quote_lines
           WHERE starts_with(file_name, 'stockbatch_') AND line_no = 1)
SELECT source_file,
       len(list_filter(h, lambda x: NOT list_contains(['stock', 'value', 'incr', 'maxrate'], x))) = 0
         AND len(list_filter(['stock', 'value', 'incr', 'maxrate'], lambda x: NOT list_contains(h, x))) = 0 AS valid,
       list_sort(list_filter(h, lambda x: list_contains(['stock', 'value', 'incr', 'maxrate'], x))) AS common,
       list_sort(list_filter(h, lambda x: NOT list_contains(['stock', 'value', 'incr', 'maxrate'], x))) AS extra,
       list_sort(list_filter(['stock', 'value', 'incr', 'maxrate'], lambda x: NOT list_contains(h, x))) AS missing
FROM h
"""


def quote_batch_load(spark: SparkSession, base: str) -> DataFrame:
    """The aligned rows of the stock batch files that carry every expected column (extra
    columns tolerated)."""
    return load_valid_batches(table(spark, base, "quote_lines"), allow_extra=True)


QUOTE_BATCH_LOAD_SQL = QUOTE_BATCH_UNION_SQL.replace("FROM x\n", """FROM x WHERE source_file IN (
  SELECT file_name FROM (SELECT file_name, list_distinct(string_split(line, '~')) AS h FROM quote_lines
                         WHERE starts_with(file_name, 'stockbatch_') AND line_no = 1) r
  WHERE len(list_filter(['stock', 'value', 'incr', 'maxrate'], lambda c: NOT list_contains(h, c))) = 0)
""")

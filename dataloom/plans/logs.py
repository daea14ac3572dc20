"""Application log jobs: per-line text measures and level triage."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from dataloom.functions.text import profile_text
from dataloom.operators.windows import top_n_per_group
from dataloom.plans.common import table

# Level groups reported by the triage; every other line is OTHER.
TRIAGE_LEVELS = ("ERROR", "WARN")
TRIAGE_SAMPLES = 3


def log_message_profile(spark: SparkSession, base: str) -> DataFrame:
    """Length, word count, error mentions, digit and tab flags and a title-cased form per line."""
    lines = table(spark, base, "log_lines")
    measures = profile_text(F.col("line"), "error")
    return lines.select("file_name", "line_no", *[c.alias(n) for n, c in measures.items()])


LOG_MESSAGE_PROFILE_SQL = """
SELECT file_name, line_no, CAST(length(line) AS INTEGER) AS length,
       CAST(len(list_filter(string_split(line, ' '), lambda x: x <> '')) AS INTEGER) AS words,
       CAST((length(lower(line)) - length(replace(lower(line), 'error', ''))) / 5 AS INTEGER) AS error_mentions,
       regexp_matches(line, '[0-9]') AS has_digit, starts_with(line, chr(9)) AS starts_with_tab,
       array_to_string(list_transform(string_split(line, ' '), lambda w: upper(w[1]) || lower(w[2:])), ' ') AS title_line
FROM log_lines
"""


def triage_level(line):
    """ERROR, WARN or OTHER from the third space-separated token (empty tokens count)."""
    token = F.get(F.split(line, " ", -1), 2)
    return F.when(token.isin(*TRIAGE_LEVELS), token).otherwise(F.lit("OTHER"))


def triage(lines: DataFrame, samples: int = TRIAGE_SAMPLES) -> DataFrame:
    """Lines per level group of ``(file_name, line_no, line)`` rows and each group's first
    ``samples`` lines in (file, line number) order.

    Samples come from a partial top-n, so each task sends at most ``samples`` lines per group.
    """
    lines = lines.withColumn("level", triage_level(F.col("line")))
    counts = lines.groupBy("level").agg(F.count(F.lit(1)).alias("lines"))
    first = top_n_per_group(lines, ["level"], [F.asc("file_name"), F.asc("line_no")], samples)
    picked = first.groupBy("level").agg(
        F.sort_array(F.collect_list(F.struct("file_name", "line_no", "line"))).alias("_s"))
    return counts.join(picked, "level", "inner").select("level", "lines",
                                                       F.transform("_s", lambda s: s["line"]).alias("samples"))


def log_triage(spark: SparkSession, base: str, samples: int = TRIAGE_SAMPLES) -> DataFrame:
    """Level triage of the application log."""
    return triage(table(spark, base, "log_lines"), samples)


LOG_TRIAGE_SQL = """
WITH l AS (SELECT *, CASE WHEN string_split(line, ' ')[3] IN ('ERROR', 'WARN') THEN string_split(line, ' ')[3]
                          ELSE 'OTHER' END AS level FROM log_lines)
SELECT level, CAST(count(*) AS BIGINT) AS lines,
       list(line ORDER BY file_name, line_no) FILTER (WHERE rn <= 3) AS samples
FROM (SELECT *, row_number() OVER (PARTITION BY level ORDER BY file_name, line_no) AS rn FROM l) t
GROUP BY level
"""


# ---------------------------------------------------------------- errors with their stack traces

# Lines of a file that are ordered in one task.
RANGE_LINES = 100_000


def error_entries(lines: DataFrame, range_lines: int = RANGE_LINES) -> DataFrame:
    """Each ERROR entry of ``(file_name, line_no, line)`` rows with the lines of its stack trace.

    Trace lines start with a tab and follow their entry directly. Every line looks for the last one without a tab, which is
    its entry if that is an error. Files are cut into ranges of ``range_lines`` lines that are searched side by side; a
    range that starts within a trace takes its entry from the ranges before it, of which only one row each is compared.
    """
    tabbed = F.col("line").startswith("\t")
    head = F.when(~tabbed, F.struct("line_no", (F.get(F.split("line", " ", -1), 2) == "ERROR").alias("error")))
    cut = lines.select("file_name", "line_no", "line", F.floor(F.col("line_no") / range_lines).alias("_range"), head.alias("_head"))
    within = Window.partitionBy("file_name", "_range").orderBy("line_no")
    earlier = Window.partitionBy("file_name").orderBy("_range").rowsBetween(Window.unboundedPreceding, -1)
    before = cut.groupBy("file_name", "_range").agg(F.max("_head").alias("_last")).select(
        "file_name", "_range", F.last("_last", ignorenulls=True).over(earlier).alias("_before"))
    found = cut.withColumn("_head", F.last("_head", ignorenulls=True).over(within)).join(before, ["file_name", "_range"]).select(
        "file_name", "line_no", "line", F.coalesce("_head", "_before").alias("_head")).where("_head.error")
    entry = F.max(F.when(F.col("line_no") == F.col("_head.line_no"), F.col("line")))
    trace = F.collect_list(F.when(F.col("line_no") != F.col("_head.line_no"), F.struct("line_no", F.expr("trim(BOTH ' \t' FROM line) AS text"))))
    return found.groupBy("file_name", F.col("_head.line_no").alias("line_no")).agg(
        entry.alias("line"), F.transform(F.sort_array(trace), lambda t: t["text"]).alias("trace"))


def log_error_entries(spark: SparkSession, base: str) -> DataFrame:
    """Logged errors with time, logger, message and stack trace."""
    found = error_entries(table(spark, base, "log_lines"))
    tokens, dash = F.split("line", " ", -1), F.instr("line", " - ")
    stamp = F.concat_ws(" ", F.get(tokens, 0), F.get(tokens, 1))
    return found.select(
        "file_name", "line_no",
        F.when(stamp.rlike(r"^[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}$"), F.try_to_timestamp(stamp, F.lit("yyyy-MM-dd HH:mm:ss")))
        .alias("logged_at"),
        F.get(tokens, 3).alias("logger"), F.when(dash > 0, F.expr("substring(line, instr(line, ' - ') + 3)")).alias("message"), "trace")


LOG_ERROR_ENTRIES_SQL = """
WITH l AS (SELECT *, starts_with(line, chr(9)) AS tab, string_split(line, ' ') AS t FROM log_lines),
 h AS (SELECT *, last_value(CASE WHEN NOT tab THEN line_no END IGNORE NULLS) OVER (PARTITION BY file_name ORDER BY line_no) AS head FROM l),
 tr AS (SELECT file_name, head, list(trim(line, ' ' || chr(9)) ORDER BY line_no) AS trace FROM h WHERE tab GROUP BY file_name, head)
SELECT h.file_name, line_no,
       CASE WHEN regexp_full_match(t[1] || ' ' || t[2], '[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}')
            THEN try_strptime(t[1] || ' ' || t[2], '%Y-%m-%d %H:%M:%S') END AS logged_at,
       t[4] AS logger, CASE WHEN contains(line, ' - ') THEN line[strpos(line, ' - ') + 3:] END AS message, coalesce(trace, []) AS trace
FROM h LEFT JOIN tr ON tr.file_name = h.file_name AND tr.head = h.line_no WHERE NOT tab AND t[3] = 'ERROR'
"""

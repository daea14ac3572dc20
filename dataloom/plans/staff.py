"""Staff roster jobs: word and subject counts, payroll, department totals and salary ranking."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from dataloom.operators import aggregates, rules
from dataloom.operators.windows import parallel_ranks, top_groups
from dataloom.plans.common import table


def _staff(spark: SparkSession, base: str) -> DataFrame:
    return table(spark, base, "staff")


def staff_word_count(spark: SparkSession, base: str) -> DataFrame:
    """Occurrences of each space-separated word of the staff sentences, case kept."""
    return aggregates.word_count(_staff(spark, base), "sentence")


STAFF_WORD_COUNT_SQL = """
SELECT word, CAST(count(*) AS BIGINT) AS occurrences
FROM (SELECT unnest(string_split(sentence, ' ')) AS word FROM staff) t WHERE word <> '' GROUP BY word
"""

# Payroll policy: department profit and the share of it paid out, the salary above which the
# higher bonus applies, the two bonuses, and the provident-fund rate.
DEPARTMENT_PROFIT = 1_000_000
PROFIT_SHARE = 0.10
BONUS_THRESHOLD = 25_000
HIGH_BONUS = 2_000
LOW_BONUS = 1_000
PROVIDENT_FUND_RATE = 0.13


def staff_payroll(spark: SparkSession, base: str) -> DataFrame:
    """Monthly pay per employee: salary, bonus and department profit share, with the fund figure."""
    pay = rules.run_payroll(_staff(spark, base), "dept", "sal", DEPARTMENT_PROFIT, PROFIT_SHARE, BONUS_THRESHOLD,
                            HIGH_BONUS, LOW_BONUS, PROVIDENT_FUND_RATE)
    return pay.select("id", "dept", "sal", "bonus", "profit_share", "pay", "pf")


STAFF_PAYROLL_SQL = """
SELECT id, dept, sal, CAST(CASE WHEN sal IS NULL THEN NULL WHEN sal > 25000 THEN 2000 ELSE 1000 END AS INTEGER) AS bonus,
       1000000 * 0.10 / count(*) OVER (PARTITION BY dept) AS profit_share,
       sal + CASE WHEN sal > 25000 THEN 2000 ELSE 1000 END + 1000000 * 0.10 / count(*) OVER (PARTITION BY dept) AS pay,
       sal * CAST(0.13 AS DOUBLE) AS pf
FROM staff
"""


def staff_subject_counts(spark: SparkSession, base: str) -> DataFrame:
    """Entries per subject over all subject lists (an element listed twice counts twice)."""
    subjects = _staff(spark, base).select(F.explode("subjects").alias("subject"))
    return subjects.groupBy("subject").agg(F.count(F.lit(1)).alias("entries"))


STAFF_SUBJECT_COUNTS_SQL = """
SELECT subject, CAST(count(*) AS BIGINT) AS entries FROM (SELECT unnest(subjects) AS subject FROM staff) t
GROUP BY subject
"""


def staff_top_department(spark: SparkSession, base: str) -> DataFrame:
    """The department(s) with the largest total salary, ties kept."""
    return top_groups(_staff(spark, base), ["dept"], "sal", out="total_sal").select("dept", "total_sal")


STAFF_TOP_DEPARTMENT_SQL = """
WITH t AS (SELECT dept, CAST(sum(sal) AS BIGINT) AS total_sal FROM staff GROUP BY dept)
SELECT dept, total_sal FROM t WHERE total_sal = (SELECT max(total_sal) FROM t)
"""


def staff_dept_salary_ranking(spark: SparkSession, base: str) -> DataFrame:
    """Per department, the salary range and each employee's salary position.

    Positions come from a parallel sort, so a department holding most of the roster is
    still ranked by many tasks; the range is a per-department aggregate joined back.
    """
    staff = _staff(spark, base).select("id", "dept", "sal")
    ranked = parallel_ranks(staff, ["dept"], "sal", [F.col("sal").desc_nulls_last(), F.asc("id")])
    ranges = staff.groupBy("dept").agg(F.max("sal").alias("max_sal"), F.min("sal").alias("min_sal"))
    return ranked.join(ranges, "dept", "left").select("id", "dept", "sal", "max_sal", "min_sal", "rn")


STAFF_DEPT_SALARY_RANKING_SQL = """
SELECT id, dept, sal, max(sal) OVER (PARTITION BY dept) AS max_sal, min(sal) OVER (PARTITION BY dept) AS min_sal,
       CAST(row_number() OVER (PARTITION BY dept ORDER BY sal DESC NULLS LAST, id) AS INTEGER) AS rn
FROM staff
"""

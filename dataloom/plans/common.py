"""Shared building blocks of the retail jobs: distinct purchases, purchase dates, cleansed customers."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from dataloom.functions.udfs import age_band
from dataloom.operators.cleanse import By, keep_best
from dataloom.session import load_table

# Purchase dates are written month-day-year.
PURCHASE_DATE_FORMAT = "MM-dd-yyyy"
# Profession recoding of the retail job, applied after nulls are filled with 'na'.
PROFESSION_RECODE = {"Therapist": "Physician", "Musician": "Music Director", "na": "prof not defined"}
RETAIL_SOURCE = "Retail"


def table(spark: SparkSession, base: str, name: str) -> DataFrame:
    return load_table(spark, base, name)


def distinct_purchases(purchases: DataFrame, *cols: str, spread: bool = False, order: Sequence[str] = ()) -> DataFrame:
    """One row per txnid, optionally projected to ``txnid`` and ``cols`` first.

    Rows sharing a txnid are exact copies, so the distinct rows of any projection that keeps
    ``txnid`` are one per purchase. Projecting first lets the scan read only those columns.
    Copies are brought together by ``txnid`` before they are compared. Few purchases have copies,
    so comparing them within each file split first would hold nearly the whole split in memory.
    ``spread`` uses every shuffle partition, where adaptive execution would merge them into few by
    their compressed size; tasks then hold fewer rows, for jobs that keep much of each row in memory.
    ``order`` is for purchases that the caller has repartitioned by the first of these columns: copies are then
    found by sorting in this order, which a window in the next step can use, too.
    """
    if cols:
        purchases = purchases.select("txnid", *[c for c in cols if c != "txnid"])
    if order:
        same = Window.partitionBy(*order, *[c for c in purchases.columns if c not in order]).orderBy("txnid")
        return purchases.withColumn("_copy", F.row_number().over(same)).where("_copy = 1").drop("_copy")
    if spread:
        partitions = int(purchases.sparkSession.conf.get("spark.sql.shuffle.partitions"))
        return purchases.repartition(partitions, "txnid").distinct()
    return purchases.repartition("txnid").distinct()


def purchase_date(dt: Column | None = None) -> Column:
    """The purchase date read as MM-dd-yyyy; null when blank or not a real date."""
    return F.try_to_date(F.col("dt") if dt is None else dt, PURCHASE_DATE_FORMAT)


def dated_purchases(purchases: DataFrame, *cols: str, order: Sequence[str] = ()) -> DataFrame:
    """Distinct purchases with a valid date (as ``purchase_date``), projected like
    ``distinct_purchases`` (``dt`` is always kept). ``order``, as there, may hold ``purchase_date``."""
    keep = ("dt", *cols) if cols else ()
    if order:
        dated = purchases.withColumn("purchase_date", purchase_date()).where(F.col("purchase_date").isNotNull())
        return distinct_purchases(dated, "purchase_date", *keep, order=order)
    return (distinct_purchases(purchases, *keep).withColumn("purchase_date", purchase_date())
            .where(F.col("purchase_date").isNotNull()))


def preferred_customer_rows(patrons: DataFrame) -> DataFrame:
    """One row per non-null custid: the row with the highest age (nulls last), then the smallest
    profession, first and last name (nulls last)."""
    return keep_best(patrons.where(F.col("custid").isNotNull()), ["custid"],
                     [By("custage", descending=True), By("custprofession"), By("custfname"), By("custlname")])


def cleanse_customers(patrons: DataFrame) -> DataFrame:
    """The cleansed retail customer table, from each customer's preferred row. Null surname and profession become 'na',
    professions are recoded exactly, ages are banded and the source system is tagged.
    """
    filled = preferred_customer_rows(patrons).na.fill("na", subset=["custlname", "custprofession"])
    recoded = filled.na.replace(PROFESSION_RECODE, subset=["custprofession"])
    return recoded.select("custid", "custfname", "custlname", "custage", "custprofession",
                          age_band(F.col("custage")).alias("agegroup"),
                          F.lit(RETAIL_SOURCE).alias("srcsystem"))


def cleansed_customers(spark: SparkSession, base: str) -> DataFrame:
    return cleanse_customers(table(spark, base, "patrons"))


# DuckDB SQL of the cleansed customers, shared by the checks of the queries built on them.
CLEANSED_CUSTOMERS_SQL = """
SELECT custid, custfname, coalesce(custlname, 'na') AS custlname, custage,
       CASE coalesce(custprofession, 'na')
            WHEN 'Therapist' THEN 'Physician'
            WHEN 'Musician' THEN 'Music Director'
            WHEN 'na' THEN 'prof not defined'
            ELSE coalesce(custprofession, 'na') END AS custprofession,
       CASE WHEN custage IS NULL THEN NULL WHEN custage < 13 THEN 'Children'
            WHEN custage <= 18 THEN 'Teen' ELSE 'Adults' END AS agegroup,
       'Retail' AS srcsystem
FROM (SELECT *, row_number() OVER (PARTITION BY custid
             ORDER BY custage DESC NULLS LAST, custprofession ASC NULLS LAST,
                      custfname ASC NULLS LAST, custlname ASC NULLS LAST) AS _rn
      FROM patrons WHERE custid IS NOT NULL) t
WHERE _rn = 1
"""

DISTINCT_PURCHASES_SQL = "SELECT DISTINCT * FROM purchases"

DATED_PURCHASES_SQL = """
SELECT *, CAST(try_strptime(dt, '%m-%d-%Y') AS DATE) AS purchase_date
FROM (SELECT DISTINCT * FROM purchases) p
WHERE try_strptime(dt, '%m-%d-%Y') IS NOT NULL
"""


def with_ctes(body: str, **ctes: str) -> str:
    """Prefix a SQL body with named common table expressions."""
    parts = ", ".join(f"{name} AS ({sql})" for name, sql in ctes.items())
    return f"WITH {parts}\n{body}"

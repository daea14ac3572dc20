"""Nested user-profile jobs: flattening, masking and validating users from fetched documents."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from dataloom.functions.dates import age_in_years, iso_date
from dataloom.functions.masking import digest
from dataloom.functions.text import format_phone, whole_number
from dataloom.operators.quality import check_email
from dataloom.plans.common import table

# Addresses of this domain are the valid ones.
EMAIL_DOMAIN = "example.com"

# Output column -> path inside one user element.
USER_FIELDS = {
    "gender": "u.gender", "city": "u.location.city", "state": "u.location.state", "title": "u.name.title",
    "first": "u.name.first", "last": "u.name.last", "latitude": "u.location.coordinates.latitude",
    "longitude": "u.location.coordinates.longitude", "email": "u.email", "uuid": "u.login.uuid",
    "username": "u.login.username",
}


def users(docs: DataFrame) -> DataFrame:
    """One row per user element (``u``) with its document id; null or empty arrays give none."""
    return docs.select("doc_id", F.explode("results").alias("u"))


def flatten_validate(docs: DataFrame, as_of: str) -> DataFrame:
    """Flatten users to one row each with a masked password, a formatted cell number, and age
    and e-mail checks, in a single projection."""
    u = users(docs)
    dob = iso_date(F.col("u.dob.date"))
    stated = whole_number(F.col("u.dob.age"), "int")
    calc = age_in_years(dob, F.to_date(F.lit(as_of)))
    return u.select(
        "doc_id", *[F.col(p).alias(n) for n, p in USER_FIELDS.items()],
        digest(F.col("u.login.password"), "md5").alias("password_md5"),
        dob.alias("dob_date"), stated.alias("stated_age"), calc.alias("calc_age"),
        (stated == calc).alias("age_ok"),
        format_phone(F.col("u.cell")).alias("cell"),
        check_email(F.col("u.email"), EMAIL_DOMAIN).alias("email_ok"))


def profile_flatten_validate(spark: SparkSession, base: str, as_of: str = "2024-06-30") -> DataFrame:
    """Flattened, masked and validated users of all documents."""
    return flatten_validate(table(spark, base, "profile_docs"), as_of)


PROFILE_FLATTEN_VALIDATE_SQL = """
WITH u AS (SELECT doc_id, unnest(results) AS u FROM profile_docs),
 t AS (SELECT *, TRY_CAST(try_strptime(substr(u.dob.date, 1, 10), '%Y-%m-%d') AS DATE) AS dob,
              CASE WHEN regexp_full_match(u.dob.age, '[+-]?[0-9]+') THEN TRY_CAST(u.dob.age AS INTEGER) END AS stated,
              regexp_replace(u.cell, '[^0-9]', '', 'g') AS digits FROM u)
SELECT doc_id, u.gender AS gender, u.location.city AS city, u.location.state AS state, u.name.title AS title,
       u.name.first AS first, u.name.last AS last, u.location.coordinates.latitude AS latitude,
       u.location.coordinates.longitude AS longitude, u.email AS email, u.login.uuid AS uuid,
       u.login.username AS username, md5(u.login.password) AS password_md5, dob AS dob_date, stated AS stated_age,
       CAST(year(DATE '2024-06-30') - year(dob)
            - CASE WHEN month(dob) > 6 OR (month(dob) = 6 AND day(dob) > 30) THEN 1 ELSE 0 END AS INTEGER) AS calc_age,
       stated = CAST(year(DATE '2024-06-30') - year(dob)
            - CASE WHEN month(dob) > 6 OR (month(dob) = 6 AND day(dob) > 30) THEN 1 ELSE 0 END AS INTEGER) AS age_ok,
       CASE WHEN length(digits) = 10 THEN substr(digits, 1, 3) || '-' || substr(digits, 4, 3) || '-' || substr(digits, 7, 4)
            END AS cell,
       coalesce(ends_with(u.email, '@example.com'), false) AS email_ok
FROM t
"""


def gender_summary(docs: DataFrame) -> DataFrame:
    """Users and mean stated age (integers only) per gender, null gender its own row."""
    u = users(docs)
    return u.groupBy(F.col("u.gender").alias("gender")).agg(
        F.count(F.lit(1)).alias("users"), F.avg(whole_number(F.col("u.dob.age"), "int")).alias("avg_age"))


def profile_gender_summary(spark: SparkSession, base: str) -> DataFrame:
    """Count of users and mean stated age per gender."""
    return gender_summary(table(spark, base, "profile_docs"))


PROFILE_GENDER_SUMMARY_SQL = """
SELECT u.gender AS gender, CAST(count(*) AS BIGINT) AS users,
       avg(CASE WHEN regexp_full_match(u.dob.age, '[+-]?[0-9]+') THEN TRY_CAST(u.dob.age AS INTEGER) END) AS avg_age
FROM (SELECT unnest(results) AS u FROM profile_docs) t GROUP BY 1
"""


def profile_pipeline(docs: DataFrame, as_of: str) -> dict[str, DataFrame]:
    """Flattened, masked and validated users, and the count and mean age per gender."""
    return {"users": flatten_validate(docs, as_of), "by_gender": gender_summary(docs)}

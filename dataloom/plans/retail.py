"""Retail customer jobs: the cleansed customer table, the end-to-end retail ETL, and the
customer-level joins, profiles and quality checks built on the customer extract.

Every function named like a job takes ``(spark, base)`` where ``base`` is the folder holding
the input tables, and returns its result as a DataFrame.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from dataloom.functions.masking import mask_columns
from dataloom.operators import aggregates, quality, sets
from dataloom.operators.joins import activity_status, filter_in_subquery
from dataloom.operators.windows import sequence_number, surrogate_key
from dataloom.plans.common import (CLEANSED_CUSTOMERS_SQL, DISTINCT_PURCHASES_SQL,
                                   cleanse_customers, distinct_purchases, purchase_date, table, with_ctes)
from dataloom.session import run_dir, written
from dataloom.sinks import files as file_sinks
from dataloom.sinks import tables as table_sinks
from dataloom.sources.files import quarantine, read_with_policy
from dataloom.sources.jdbc import Connection, embedded_derby, write_jdbc

DATABASE = "dataloom"
PATRON_COLUMNS = ["custid", "custfname", "custlname", "custage", "custprofession"]
PATRON_SCHEMA = "custid bigint, custfname string, custlname string, custage smallint, custprofession string"
PURCHASE_SCHEMA = ("txnid bigint, dt string, custid bigint, amt double, category string, product string, "
                   "city string, state string, spendby string")


def _cleansed(spark: SparkSession, base: str) -> DataFrame:
    return cleanse_customers(table(spark, base, "patrons"))


# ---------------------------------------------------------------- cleansed customer table

def retail_customer_cleansed(spark: SparkSession, base: str) -> DataFrame:
    """Cleanse customers and save them as a catalog table partitioned by profession.

    Returns the saved table read back, in the cleansed column order.
    """
    cleansed = _cleansed(spark, base)
    table_sinks.ensure_database(spark, DATABASE)
    name = f"{DATABASE}.retail_customer_cleansed"
    table_sinks.save_table(cleansed, name, mode="overwrite", partition_by=["custprofession"])
    return spark.table(name).select(*cleansed.columns)


RETAIL_CUSTOMER_CLEANSED_SQL = CLEANSED_CUSTOMERS_SQL


# ---------------------------------------------------------------- delivered customer files

CUSTOMER_FILE_SCHEMA = "custid bigint, fullname string, custage smallint, custprofession string"


def load_customer_file(spark: SparkSession, path: str, rejects: str, strict: bool = False) -> DataFrame:
    """The records of delivered customer files; an empty profession is null.

    Malformed records go to ``rejects`` with their raw text, for the sender. A strict load fails on the first one instead.
    """
    if strict:
        accepted = read_with_policy(spark, path, CUSTOMER_FILE_SCHEMA, "failfast")
    else:
        accepted, rejected = quarantine(spark, path, CUSTOMER_FILE_SCHEMA)
        file_sinks.write_parquet(rejected, rejects)
    return accepted.withColumn("custprofession", F.nullif("custprofession", F.lit("")))


# ---------------------------------------------------------------- end-to-end retail job

def retail_pipeline(spark: SparkSession, patrons: DataFrame, purchases: DataFrame, as_of: str,
                    out_dir: str, db: Connection, sample_fraction: float = 0.2, sample_seed: int = 10,
                    min_mean_age: float = 35.0) -> dict[str, DataFrame]:
    """Cleanse, band, curate, wrangle and publish retail customers.

    Inputs are conformed to the declared schemas; rows whose key does not read are dropped as
    malformed. Publishes a seeded sample of banded customers (CSV), customers joined to their
    purchases and numbered by purchase date (JSON), the cleansed table partitioned by
    profession, name-masked customers (CSV) and the age profile (database). Returns the
    outputs by name; ``profile`` is the age profile.
    """
    customers = patrons.select(*[F.col(f.name).try_cast(f.dataType).alias(f.name)
                                 for f in T.StructType.fromDDL(PATRON_SCHEMA).fields])
    txns = purchases.select(*[F.col(f.name).try_cast(f.dataType).alias(f.name)
                              for f in T.StructType.fromDDL(PURCHASE_SCHEMA).fields])
    txns = distinct_purchases(txns.where(F.col("txnid").isNotNull()))
    table_sinks.ensure_database(spark, DATABASE)
    name = f"{DATABASE}.retail_customers_by_profession"
    cleansed = cleanse_customers(customers)
    table_sinks.save_table(cleansed, name, partition_by=["custprofession"])
    # every later output reads the saved table instead of cleansing again
    cleansed = spark.table(name).select(*cleansed.columns)
    banded = cleansed.where(F.col("agegroup").isNotNull() & (F.col("agegroup") != "Children"))
    as_of_date = F.lit(as_of).cast("date")
    profile = (banded.groupBy(F.year(as_of_date).alias("year"), "agegroup", "custprofession")
               .agg(F.min(as_of_date).alias("min_curdt"), F.max(as_of_date).alias("max_curdt"),
                    F.avg("custage").alias("avg_custage"), F.mean("custage").alias("mean_age"),
                    F.count_distinct("custage").alias("distinct_cnt_age"))
               .where(F.col("avg_custage") > F.lit(min_mean_age)))
    sample = aggregates.sample_rows(cleansed, sample_fraction, sample_seed)
    joined = cleansed.join(txns.withColumn("purchase_date", purchase_date()), "custid", "inner")
    numbered = sequence_number(joined, ["purchase_date", "txnid"], out="sno")
    masked = mask_columns(cleansed, ["custfname", "custlname"], method="md5")

    file_sinks.write_csv(sample, f"{out_dir}/customer_sample", header=True)
    file_sinks.write_json(numbered, f"{out_dir}/customer_purchases")
    file_sinks.write_csv(masked, f"{out_dir}/customers_masked", header=True)
    write_jdbc(profile, db, "RETAIL_AGE_PROFILE", mode="overwrite")
    return {"cleansed": cleansed, "sample": sample, "customer_purchases": numbered, "masked": masked,
            "profile": profile}


def retail_customer_etl(spark: SparkSession, base: str, as_of: str = "2024-06-30") -> DataFrame:
    """The retail job over the customer and purchase tables; returns the published age profile."""
    out_dir = run_dir(spark, "retail_customer_etl")
    outputs = retail_pipeline(spark, table(spark, base, "patrons"), table(spark, base, "purchases"),
                              as_of, out_dir, embedded_derby("dataloom"))
    return outputs["profile"]


RETAIL_CUSTOMER_ETL_SQL = with_ctes("""
SELECT CAST(year(DATE '2024-06-30') AS INTEGER) AS year, agegroup, custprofession,
       min(DATE '2024-06-30') AS min_curdt, max(DATE '2024-06-30') AS max_curdt,
       avg(custage) AS avg_custage, avg(custage) AS mean_age,
       CAST(count(DISTINCT custage) AS BIGINT) AS distinct_cnt_age
FROM c WHERE agegroup IS NOT NULL AND agegroup <> 'Children'
GROUP BY agegroup, custprofession
HAVING avg(custage) > 35
""", c=CLEANSED_CUSTOMERS_SQL)


# ---------------------------------------------------------------- profiles of cleansed customers

def profession_mean_age_over_49(spark: SparkSession, base: str) -> DataFrame:
    """Professions whose cleansed customers have a mean age above 49."""
    return (_cleansed(spark, base).groupBy("custprofession").agg(F.avg("custage").alias("avgage"))
            .where(F.col("avgage") > 49))


PROFESSION_MEAN_AGE_OVER_49_SQL = with_ctes("""
SELECT custprofession, avg(custage) AS avgage FROM c GROUP BY custprofession HAVING avg(custage) > 49
""", c=CLEANSED_CUSTOMERS_SQL)


def age_amount_correlation(spark: SparkSession, base: str) -> DataFrame:
    """Correlation and covariance of customer age and purchase amount over matched pairs."""
    pairs = distinct_purchases(table(spark, base, "purchases"), "custid", "amt").select("custid", "amt").join(
        _cleansed(spark, base).select("custid", "custage"), "custid", "inner")
    return aggregates.correlation(pairs, "custage", "amt")


AGE_AMOUNT_CORRELATION_SQL = with_ctes("""
SELECT CAST(count(*) AS BIGINT) AS pairs,
       CASE WHEN count(*) >= 2 THEN covar_samp(x, y) END AS covariance,
       CASE WHEN count(*) >= 2 AND stddev_samp(x) > 0 AND stddev_samp(y) > 0
            THEN covar_samp(x, y) / (stddev_samp(x) * stddev_samp(y)) END AS correlation
FROM (SELECT CAST(c.custage AS DOUBLE) AS x, p.amt AS y FROM p JOIN c ON p.custid = c.custid
      WHERE c.custage IS NOT NULL AND p.amt IS NOT NULL) t
""", c=CLEANSED_CUSTOMERS_SQL, p=DISTINCT_PURCHASES_SQL)


def frequent_profile_values(spark: SparkSession, base: str, support: float = 0.4) -> DataFrame:
    """Exact frequent professions and age groups at the given support."""
    return aggregates.frequent_items(_cleansed(spark, base), ["custprofession", "agegroup"], support)


FREQUENT_PROFILE_VALUES_SQL = with_ctes("""
SELECT column_name, value, cnt / n AS share FROM (
  SELECT 'custprofession' AS column_name, custprofession AS value, count(*) AS cnt FROM c
  WHERE custprofession IS NOT NULL GROUP BY 2
  UNION ALL
  SELECT 'agegroup', agegroup, count(*) FROM c WHERE agegroup IS NOT NULL GROUP BY 2) v,
  (SELECT CAST(count(*) AS DOUBLE) AS n FROM c) t
WHERE cnt / n >= 0.4
""", c=CLEANSED_CUSTOMERS_SQL)


def frequent_profile_values_approx(spark: SparkSession, base: str, support: float = 0.4) -> DataFrame:
    """Frequent professions and age groups from Spark's one-pass sketch (no misses)."""
    return aggregates.frequent_items_approx(_cleansed(spark, base), ["custprofession", "agegroup"], support)


def customer_exploration(spark: SparkSession, base: str) -> DataFrame:
    """Exploratory bundle over banded customers, as one long table ``(section, name, value)``.

    Sections: ``sample`` (rows kept by a seeded 20% sample), ``summary`` (count, mean, sample
    deviation, min, quartiles and max of age), ``relation`` (pairs, covariance and correlation
    of age and customer id) and ``frequent`` (share of each profession and age group held by
    at least 40% of the customers).
    """
    cleansed = _cleansed(spark, base).where(F.col("agegroup").isNotNull())
    bundle = aggregates.explore(cleansed, ["custage", "custid"], ["custprofession", "agegroup"])
    sample = bundle["sample"].agg(F.count(F.lit(1)).cast("double").alias("value")).select(
        F.lit("sample").alias("section"), F.lit("rows").alias("name"), "value")
    summary_cols = ["cnt", "mean", "stddev", "min", "q1", "median", "q3", "max"]
    summary = bundle["summary"].select(F.explode(F.array(*[
        F.struct(F.concat_ws(".", F.col("column_name"), F.lit(m)).alias("name"), F.col(m).cast("double").alias("value"))
        for m in summary_cols])).alias("_m")).select(F.lit("summary").alias("section"), "_m.name", "_m.value")
    relation = bundle["correlation"].select(F.explode(F.array(*[
        F.struct(F.lit(m).alias("name"), F.col(m).cast("double").alias("value"))
        for m in ["pairs", "covariance", "correlation"]])).alias("_m")).select(
        F.lit("relation").alias("section"), "_m.name", "_m.value")
    frequent = bundle["frequent"].select(F.lit("frequent").alias("section"),
                                         F.concat_ws("=", "column_name", "value").alias("name"),
                                         F.col("share").alias("value"))
    return sample.unionByName(summary).unionByName(relation).unionByName(frequent)


def patron_surrogate_keys(spark: SparkSession, base: str) -> DataFrame:
    """A unique surrogate key per cleansed customer, assigned without a shuffle."""
    return surrogate_key(_cleansed(spark, base).select("custid"), "sk")


# ---------------------------------------------------------------- customers and purchases

def customer_activity_status(spark: SparkSession, base: str, month: str = "2024-06") -> DataFrame:
    """Active or dormant per cleansed customer, by a purchase dated within ``month``."""
    start = F.to_date(F.lit(f"{month}-01"))
    end = F.last_day(start)
    purchases = table(spark, base, "purchases")
    customers = _cleansed(spark, base).select("custid")
    dated = purchases.withColumn("_d", purchase_date())
    return activity_status(customers, dated, "custid", F.col("_d"), start, end)


CUSTOMER_ACTIVITY_STATUS_SQL = with_ctes("""
SELECT c.custid, CASE WHEN a.custid IS NOT NULL THEN 'active' ELSE 'dormant' END AS status
FROM c LEFT JOIN (SELECT DISTINCT custid FROM purchases
                  WHERE CAST(try_strptime(dt, '%m-%d-%Y') AS DATE) BETWEEN DATE '2024-06-01' AND DATE '2024-06-30'
                    AND custid IS NOT NULL) a ON c.custid = a.custid
""", c=CLEANSED_CUSTOMERS_SQL)


def customer_spend(spark: SparkSession, base: str) -> DataFrame:
    """Purchase count and total per cleansed customer, idle customers with count 0."""
    return aggregates.entity_spend(_cleansed(spark, base), distinct_purchases(table(spark, base, "purchases"), "custid", "amt"),
                                   "custid", "amt")


CUSTOMER_SPEND_SQL = with_ctes("""
SELECT c.custid, CAST(coalesce(s.n, 0) AS BIGINT) AS txn_count, s.total AS total_amt
FROM c LEFT JOIN (SELECT custid, count(*) AS n, sum(amt) AS total FROM p GROUP BY custid) s
  ON c.custid = s.custid
""", c=CLEANSED_CUSTOMERS_SQL, p=DISTINCT_PURCHASES_SQL)


def customers_with_purchases(spark: SparkSession, base: str) -> DataFrame:
    """Cleansed customers with at least one purchase, each once (semi join)."""
    return (_cleansed(spark, base).join(table(spark, base, "purchases").select("custid").distinct(), "custid", "left_semi")
            .select("custid", "custfname", "custprofession"))


CUSTOMERS_WITH_PURCHASES_SQL = with_ctes("""
SELECT custid, custfname, custprofession FROM c
WHERE EXISTS (SELECT 1 FROM purchases p WHERE p.custid = c.custid)
""", c=CLEANSED_CUSTOMERS_SQL)


def customers_not_in_purchases(spark: SparkSession, base: str) -> DataFrame:
    """Cleansed ids ``NOT IN`` the purchase customer ids, with SQL null semantics.

    Written as an anti join on the non-null ids plus a one-row check for a null id, so the
    purchase side is shuffled rather than broadcast whatever its size.
    """
    customers = _cleansed(spark, base).select("custid")
    purchase_ids = table(spark, base, "purchases").select("custid")
    anti = customers.join(purchase_ids.where(F.col("custid").isNotNull()).distinct(), "custid", "left_anti")
    has_null = purchase_ids.agg(F.coalesce(F.max(F.col("custid").isNull().cast("int")), F.lit(0)))
    return anti.where(has_null.scalar() == 0).select("custid")


def customers_not_in_purchases_sql_form(spark: SparkSession, base: str) -> DataFrame:
    """The same predicate as written in SQL (planned by Spark as a null-aware anti join)."""
    return filter_in_subquery(_cleansed(spark, base).select("custid"), "custid",
                              table(spark, base, "purchases"), "custid", negate=True)


CUSTOMERS_NOT_IN_PURCHASES_SQL = with_ctes("""
SELECT custid FROM c WHERE custid NOT IN (SELECT custid FROM purchases)
""", c=CLEANSED_CUSTOMERS_SQL)


def purchases_without_customer(spark: SparkSession, base: str) -> DataFrame:
    """Distinct purchases whose customer id matches no customer row (null ids included)."""
    return (distinct_purchases(table(spark, base, "purchases"), "custid", "dt", "amt")
            .join(table(spark, base, "patrons").select("custid"), "custid", "left_anti")
            .select("txnid", "custid", "dt", "amt"))


PURCHASES_WITHOUT_CUSTOMER_SQL = with_ctes("""
SELECT txnid, custid, dt, amt FROM p
WHERE NOT EXISTS (SELECT 1 FROM patrons c WHERE c.custid = p.custid)
""", p=DISTINCT_PURCHASES_SQL)


def customer_purchase_full_join(spark: SparkSession, base: str) -> DataFrame:
    """Full outer join of cleansed customers and distinct purchases on customer id.

    Spark cannot split a busy customer in a full join. So purchases are left-joined to customers, which it can
    split, and the customers without a purchase are added.
    """
    c = _cleansed(spark, base).select(F.col("custid").alias("cust_custid"), "custprofession")
    purchases = table(spark, base, "purchases")
    p = distinct_purchases(purchases, "custid", "amt").select("txnid", F.col("custid").alias("txn_custid"), "amt")
    sales = p.join(c.hint("rebalance"), F.col("txn_custid") == F.col("cust_custid"), "left")
    idle = c.join(purchases.select(F.col("custid").alias("txn_custid")).distinct(),
                  F.col("cust_custid") == F.col("txn_custid"), "left_anti")
    return sales.select("cust_custid", "custprofession", "txnid", "txn_custid", "amt").unionByName(idle, allowMissingColumns=True)


CUSTOMER_PURCHASE_FULL_JOIN_SQL = with_ctes("""
SELECT c.custid AS cust_custid, c.custprofession, p.txnid, p.custid AS txn_custid, p.amt
FROM c FULL OUTER JOIN p ON c.custid = p.custid
""", c=CLEANSED_CUSTOMERS_SQL, p=DISTINCT_PURCHASES_SQL)


def customer_purchase_join(spark: SparkSession, base: str) -> DataFrame:
    """Customers and their purchases as one wide table, published as JSON.

    A shuffle join on customer id; adaptive execution splits the partition of a very busy
    customer across tasks. The join runs once: the JSON files and the result come from its stored
    rows. The JSON is compressed, as it repeats every column name in every row.
    """
    patrons = table(spark, base, "patrons")
    purchases = table(spark, base, "purchases")
    wide = patrons.join(purchases.withColumnRenamed("custid", "_pc"), F.col("custid") == F.col("_pc"), "inner") \
        .select("custid", "custfname", "custlname", "custage", "custprofession", "txnid", "dt", "amt",
                "category", "product", "city", "state", "spendby")
    wide = written(wide, "customer_purchase_rows")
    out = run_dir(spark, "customer_purchase_join")
    file_sinks.write_json(wide, out, compression="gzip", ignore_null_fields=False)
    return wide


CUSTOMER_PURCHASE_JOIN_SQL = """
SELECT c.custid, c.custfname, c.custlname, c.custage, c.custprofession, p.txnid, p.dt, p.amt,
       p.category, p.product, p.city, p.state, p.spendby
FROM patrons c JOIN purchases p ON c.custid = p.custid
"""


# ---------------------------------------------------------------- the customer extract itself

def patron_distinct_rows(spark: SparkSession, base: str) -> DataFrame:
    """Customer rows with exact duplicates removed."""
    return table(spark, base, "patrons").distinct()


PATRON_DISTINCT_ROWS_SQL = "SELECT DISTINCT * FROM patrons"


def patron_null_policy(spark: SparkSession, base: str) -> DataFrame:
    """Rows surviving each null policy: none null, not all null, at least four values."""
    df = table(spark, base, "patrons")
    present = sum((F.col(c).isNotNull().cast("int") for c in PATRON_COLUMNS), F.lit(0))
    return df.agg(F.count(F.lit(1)).alias("rows"),
                  F.count_if(present == len(PATRON_COLUMNS)).alias("rows_no_null"),
                  F.count_if(present >= 1).alias("rows_any_value"),
                  F.count_if(present >= 4).alias("rows_min4"))


PATRON_NULL_POLICY_SQL = """
SELECT CAST(count(*) AS BIGINT) AS rows,
       CAST(count(*) FILTER (WHERE n = 5) AS BIGINT) AS rows_no_null,
       CAST(count(*) FILTER (WHERE n >= 1) AS BIGINT) AS rows_any_value,
       CAST(count(*) FILTER (WHERE n >= 4) AS BIGINT) AS rows_min4
FROM (SELECT (custid IS NOT NULL)::INT + (custfname IS NOT NULL)::INT + (custlname IS NOT NULL)::INT
             + (custage IS NOT NULL)::INT + (custprofession IS NOT NULL)::INT AS n FROM patrons) t
"""


def patron_key_profile(spark: SparkSession, base: str) -> DataFrame:
    """Row, null, distinct, repeated and surplus counts of the customer id."""
    return quality.profile_key(table(spark, base, "patrons"), "custid")


PATRON_KEY_PROFILE_SQL = """
SELECT CAST(sum(n) AS BIGINT) AS rows,
       CAST(coalesce(sum(n) FILTER (WHERE custid IS NULL), 0) AS BIGINT) AS null_keys,
       CAST(count(custid) AS BIGINT) AS distinct_keys,
       CAST(count(*) FILTER (WHERE custid IS NOT NULL AND n > 1) AS BIGINT) AS repeated_keys,
       CAST(coalesce(sum(n) FILTER (WHERE custid IS NOT NULL), 0) - count(custid) AS BIGINT) AS surplus_rows
FROM (SELECT custid, count(*) AS n FROM patrons GROUP BY custid) t
"""


def patron_quality_scores(spark: SparkSession, base: str) -> DataFrame:
    """Uniqueness and completeness of every customer column, and their means."""
    return quality.column_scores(table(spark, base, "patrons"), PATRON_COLUMNS)


PATRON_QUALITY_SCORES_SQL = """
WITH s AS (
  SELECT * FROM (VALUES ('custid', (SELECT count(custid) FROM patrons), (SELECT count(DISTINCT custid) FROM patrons)),
                        ('custfname', (SELECT count(custfname) FROM patrons), (SELECT count(DISTINCT custfname) FROM patrons)),
                        ('custlname', (SELECT count(custlname) FROM patrons), (SELECT count(DISTINCT custlname) FROM patrons)),
                        ('custage', (SELECT count(custage) FROM patrons), (SELECT count(DISTINCT custage) FROM patrons)),
                        ('custprofession', (SELECT count(custprofession) FROM patrons),
                         (SELECT count(DISTINCT custprofession) FROM patrons))) v(column_name, n, d)),
 r AS (SELECT column_name, CASE WHEN n > 0 THEN 100.0 * d / n END AS uniqueness_pct,
              100.0 * n / (SELECT count(*) FROM patrons) AS completeness_pct FROM s)
SELECT column_name, uniqueness_pct, completeness_pct FROM r
UNION ALL SELECT 'ALL', avg(uniqueness_pct), avg(completeness_pct) FROM r
"""


def patron_expectations(spark: SparkSession, base: str) -> DataFrame:
    """Expected column set, no duplicate rows and no Pilot profession: violations and verdicts."""
    return quality.check_expectations(spark, table(spark, base, "patrons"), PATRON_COLUMNS,
                                      {"custprofession": "Pilot"})


PATRON_EXPECTATIONS_SQL = """
SELECT 'column_set' AS check_name, CAST(0 AS BIGINT) AS violations, true AS passed
UNION ALL
SELECT 'no_duplicate_rows', CAST((SELECT count(*) FROM patrons) - (SELECT count(*) FROM (SELECT DISTINCT * FROM patrons) d) AS BIGINT),
       (SELECT count(*) FROM patrons) = (SELECT count(*) FROM (SELECT DISTINCT * FROM patrons) d)
UNION ALL
SELECT 'no_pilot', CAST(count(*) FILTER (WHERE custprofession = 'Pilot') AS BIGINT),
       count(*) FILTER (WHERE custprofession = 'Pilot') = 0 FROM patrons
"""


def patron_possible_duplicates(spark: SparkSession, base: str) -> DataFrame:
    """Candidate duplicate persons: ids sharing trimmed, case-folded first and last name and age.

    Rows are reduced to distinct (id, name, age) triples. Each group of ids sharing a triple is
    reported as one pair per member, linking it to the group's smallest id, so the output grows
    with the number of members rather than with the square of a group's size. A pair linked by
    several triples keeps the smallest triple.
    """
    def trim(c: str):
        return F.lower(F.regexp_replace(F.col(c), r"^[ \t]+|[ \t]+$", ""))

    people = (table(spark, base, "patrons")
              .where(F.col("custid").isNotNull() & F.col("custfname").isNotNull()
                     & F.col("custlname").isNotNull() & F.col("custage").isNotNull())
              .select("custid", trim("custfname").alias("first_name"), trim("custlname").alias("last_name"),
                      "custage").distinct())
    triple = ["first_name", "last_name", "custage"]
    anchors = people.groupBy(*triple).agg(F.min("custid").alias("custid_a"))
    linked = people.join(anchors, triple, "inner").where(F.col("custid") > F.col("custid_a"))
    best = linked.groupBy("custid_a", F.col("custid").alias("custid_b")).agg(
        F.min(F.struct(*triple)).alias("_t"))
    return best.select("custid_a", "custid_b", "_t.first_name", "_t.last_name", "_t.custage")


PATRON_POSSIBLE_DUPLICATES_SQL = """
WITH p AS (SELECT DISTINCT custid, lower(regexp_replace(custfname, '^[ \t]+|[ \t]+$', '', 'g')) AS f,
                  lower(regexp_replace(custlname, '^[ \t]+|[ \t]+$', '', 'g')) AS l, custage
           FROM patrons WHERE custid IS NOT NULL AND custfname IS NOT NULL AND custlname IS NOT NULL
             AND custage IS NOT NULL),
 a AS (SELECT f, l, custage, min(custid) AS anchor FROM p GROUP BY 1, 2, 3)
SELECT custid_a, custid_b, t.f AS first_name, t.l AS last_name, t.custage FROM (
  SELECT a.anchor AS custid_a, p.custid AS custid_b, min({'f': p.f, 'l': p.l, 'custage': p.custage}) AS t
  FROM p JOIN a ON p.f = a.f AND p.l = a.l AND p.custage = a.custage AND p.custid > a.anchor
  GROUP BY 1, 2) x
"""


def masked_patron_export(spark: SparkSession, base: str) -> DataFrame:
    """Customers with first and last names replaced by their MD5, written as CSV."""
    masked = mask_columns(table(spark, base, "patrons"), ["custfname", "custlname"], method="md5")
    file_sinks.write_csv(masked, run_dir(spark, "masked_patron_export"), header=True,
                         ignoreLeadingWhiteSpace="false", ignoreTrailingWhiteSpace="false")
    return masked


MASKED_PATRON_EXPORT_SQL = """
SELECT custid, md5(custfname) AS custfname, md5(custlname) AS custlname, custage, custprofession FROM patrons
"""


# Export formats checked by the round trip, with their writer options.
ROUNDTRIP_FORMATS = ("csv", "json", "parquet", "orc")


def _roundtrip_one(spark: SparkSession, df: DataFrame, fmt: str, path: str) -> DataFrame:
    schema = df.schema
    if fmt == "csv":
        opts = {"header": "true", "sep": ",", "ignoreLeadingWhiteSpace": "false",
                "ignoreTrailingWhiteSpace": "false"}
        file_sinks.write_compacted(df, path, "csv", 1, **opts)
        back = spark.read.schema(schema).options(**opts).csv(path)
    elif fmt == "json":
        file_sinks.write_compacted(df, path, "json", 1, compression="gzip", ignoreNullFields="false")
        back = spark.read.schema(schema).json(path)
    else:
        file_sinks.write_compacted(df, path, fmt, 1)
        back = spark.read.schema(schema).format(fmt).load(path)

    def norm(frame: DataFrame) -> DataFrame:
        if fmt != "csv":
            return frame
        return frame.select(*[F.nullif(F.col(f.name), F.lit("")).alias(f.name)
                              if isinstance(f.dataType, T.StringType) else F.col(f.name) for f in schema.fields])

    a, b = norm(df), norm(back)
    written = df.agg(F.count(F.lit(1))).scalar()
    read = back.agg(F.count(F.lit(1))).scalar()
    diff = a.exceptAll(b).unionAll(b.exceptAll(a)).agg(F.count(F.lit(1))).scalar()
    return spark.range(1).select(F.lit(fmt).alias("fmt"), written.alias("rows_written"), read.alias("rows_read"),
                                 diff.alias("rows_mismatched"))


def patron_format_roundtrip(spark: SparkSession, base: str) -> DataFrame:
    """Export customers to CSV, JSON (gzip), Parquet and ORC as single files and compare each
    read-back with the input as multisets."""
    df = table(spark, base, "patrons")
    out = run_dir(spark, "patron_format_roundtrip")
    results = [_roundtrip_one(spark, df, fmt, f"{out}/{fmt}") for fmt in ROUNDTRIP_FORMATS]
    return sets.union_all(*results)


PATRON_FORMAT_ROUNDTRIP_SQL = """
SELECT fmt, n AS rows_written, n AS rows_read, CAST(0 AS BIGINT) AS rows_mismatched
FROM (VALUES ('csv'), ('json'), ('parquet'), ('orc')) f(fmt), (SELECT CAST(count(*) AS BIGINT) AS n FROM patrons) t
"""


# ---------------------------------------------------------------- retail customers against CRM customers

def patron_crm_pairing(spark: SparkSession, base: str) -> DataFrame:
    """Zip the sorted distinct customer ids of the retail and CRM extracts by position."""
    from dataloom.operators.joins import zip_by_position
    a = table(spark, base, "patrons").where(F.col("custid").isNotNull()).select(
        F.col("custid").alias("patron_custid")).distinct()
    b = table(spark, base, "crm_customers").where(F.col("custid").isNotNull()).select(
        F.col("custid").alias("crm_custid")).distinct()
    return zip_by_position(a, b, ["patron_custid"], ["crm_custid"]).select("pos", "patron_custid", "crm_custid")


PATRON_CRM_PAIRING_SQL = """
SELECT a.pos, a.custid AS patron_custid, b.custid AS crm_custid FROM
 (SELECT custid, row_number() OVER (ORDER BY custid) AS pos FROM (SELECT DISTINCT custid FROM patrons WHERE custid IS NOT NULL)) a
 JOIN (SELECT custid, row_number() OVER (ORDER BY custid) AS pos FROM (SELECT DISTINCT custid FROM crm_customers WHERE custid IS NOT NULL)) b
 ON a.pos = b.pos
"""


def _patron_names(spark: SparkSession, base: str) -> DataFrame:
    return table(spark, base, "patrons").select(F.col("custfname").alias("firstname"),
                                                F.col("custlname").alias("lastname"))


def _crm_names(spark: SparkSession, base: str) -> DataFrame:
    return table(spark, base, "crm_customers").select("firstname", "lastname")


def patron_crm_shared_names(spark: SparkSession, base: str) -> DataFrame:
    """Distinct name pairs present in both extracts (null equals null)."""
    return sets.intersect_rows(_patron_names(spark, base), _crm_names(spark, base))


PATRON_CRM_SHARED_NAMES_SQL = """
SELECT custfname AS firstname, custlname AS lastname FROM patrons
INTERSECT SELECT firstname, lastname FROM crm_customers
"""


def patron_names_not_in_crm(spark: SparkSession, base: str) -> DataFrame:
    """Distinct retail name pairs absent from the CRM extract (null equals null)."""
    return sets.except_rows(_patron_names(spark, base), _crm_names(spark, base))


PATRON_NAMES_NOT_IN_CRM_SQL = """
SELECT custfname AS firstname, custlname AS lastname FROM patrons
EXCEPT SELECT firstname, lastname FROM crm_customers
"""


"""Customers known to more than one system: who is the same person, and what is known about them."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from dataloom.operators.graphs import connected_components
from dataloom.plans.common import cleansed_customers, distinct_purchases, preferred_customer_rows, purchase_date, table
from dataloom.plans.crm import history_versions
from dataloom.session import written

CRM, RETAIL = "crm", "retail"


def person_key(first: str, last: str, age: str) -> Column:
    """What two records of one person share: names without surrounding spaces and tabs in small letters, and the age.

    Null without a complete name and an age.
    """
    def name(column: str) -> Column:
        return F.lower(F.expr(f"trim(BOTH ' \t' FROM {column})"))

    known = (name(first) != "") & (name(last) != "") & F.col(age).isNotNull()
    return F.when(known, F.struct(name(first).alias("first"), name(last).alias("last"), F.col(age).cast("int").alias("age")))


def identity_groups(records: DataFrame) -> DataFrame:
    """Groups of records' owners that share a person key, directly or through others.

    ``records`` has ``member``, of any ordered type, and ``person``, the key or null. Returns ``member, first_member,
    members`` with a row per member: the smallest member of its group and the group's size. Each record links to the
    smallest member with its key, so links grow with the records and not with the pairs among them.
    """
    records = records.distinct()
    first = records.where(F.col("person").isNotNull()).groupBy("person").agg(F.min("member").alias("other"))
    links = records.join(first, "person").select("member", "other")
    found = connected_components(links).select(F.col("node").alias("member"), F.col("component").alias("first_member"))
    members = records.select("member").distinct().join(found, "member", "left").select(
        "member", F.coalesce("first_member", "member").alias("first_member"))
    return members.join(members.groupBy("first_member").agg(F.count(F.lit(1)).alias("members")), "first_member")


def customer_identity_groups(spark: SparkSession, base: str) -> DataFrame:
    """The person behind every retail and CRM customer id: all ids linked by name and age, in any version of them."""
    def records(name: str, source: str, first: str, last: str, age: str) -> DataFrame:
        return table(spark, base, name).where("custid IS NOT NULL").select(
            F.struct(F.lit(source).alias("source"), "custid").alias("member"), person_key(first, last, age).alias("person"))

    both = records("crm_customers", CRM, "firstname", "lastname", "age").union(
        records("patrons", RETAIL, "custfname", "custlname", "custage"))
    return identity_groups(both).select("member.source", "member.custid", F.col("first_member.source").alias("group_source"),
                                        F.col("first_member.custid").alias("group_custid"), "members")


def patron_crm_match_report(spark: SparkSession, base: str) -> DataFrame:
    """Whether a CRM customer has the name and age of each retail customer, as recorded before missing values are filled."""
    known = table(spark, base, "crm_customers").select(person_key("firstname", "lastname", "age").alias("person")).where("person IS NOT NULL").distinct()
    customers = preferred_customer_rows(table(spark, base, "patrons")).select("custid", person_key("custfname", "custlname", "custage").alias("person"))
    return customers.join(known.withColumn("found", F.lit(True)), "person", "left").select("custid", F.coalesce("found", F.lit(False)).alias("in_crm"))


_PERSON = """CASE WHEN trim({first}, ' ' || chr(9)) <> '' AND trim({last}, ' ' || chr(9)) <> ''
     THEN {{'f': lower(trim({first}, ' ' || chr(9))), 'l': lower(trim({last}, ' ' || chr(9))), 'a': CAST({age} AS INTEGER)}} END"""

PATRON_CRM_MATCH_REPORT_SQL = f"""
WITH c AS (SELECT *, row_number() OVER (PARTITION BY custid ORDER BY custage DESC NULLS LAST, custprofession ASC NULLS LAST,
                  custfname ASC NULLS LAST, custlname ASC NULLS LAST) AS rn FROM patrons WHERE custid IS NOT NULL)
SELECT custid, coalesce(custage IS NOT NULL AND {_PERSON.format(first='custfname', last='custlname', age='custage')} IN (
  SELECT {_PERSON.format(first='firstname', last='lastname', age='age')} AS p FROM crm_customers WHERE age IS NOT NULL AND p IS NOT NULL), false) AS in_crm
FROM c WHERE rn = 1
"""


def customer_single_view(spark: SparkSession, base: str) -> DataFrame:
    """One record per person across retail and CRM: their ids, best known details and purchases.

    Details come from the first member of the group: the current CRM version, or the cleansed retail row. Purchases
    are summed per customer before they meet the groups.
    """
    groups = written(customer_identity_groups(spark, base), "identity_groups")
    keys = ["group_source", "group_custid"]
    retail = cleansed_customers(spark, base)
    current = history_versions(table(spark, base, "crm_customers")).where("is_current")
    details = current.select(F.lit(CRM).alias("group_source"), F.col("custid").alias("group_custid"), F.col("firstname").alias("first_name"),
                             F.col("lastname").alias("last_name"), "age", "city").union(
        retail.select(F.lit(RETAIL), "custid", "custfname", "custlname", F.col("custage").cast("int"), F.lit(None).cast("string")))
    bought = distinct_purchases(table(spark, base, "purchases"), "custid", "amt", "dt").where("custid IS NOT NULL").groupBy("custid").agg(
        F.count(F.lit(1)).alias("purchases"), F.sum("amt").alias("spend"), F.max(purchase_date()).alias("last_purchase"))
    known = retail.select("custid", F.col("custprofession").alias("profession")).join(bought, "custid", "left").withColumn("source", F.lit(RETAIL))

    def ids(source: str) -> Column:
        return F.sort_array(F.collect_list(F.when(F.col("source") == source, F.col("custid")))).alias(f"{source}_ids")

    people = groups.join(known, ["source", "custid"], "left").groupBy(*keys).agg(
        ids(CRM), ids(RETAIL), F.min(F.when(F.col("source") == RETAIL, F.struct("custid", "profession")))["profession"].alias("profession"),
        F.coalesce(F.sum("purchases"), F.lit(0)).alias("purchases"), F.sum("spend").alias("spend"), F.max("last_purchase").alias("last_purchase"))
    return people.join(details, keys, "left").select(*keys, "crm_ids", "retail_ids", "first_name", "last_name", "age", "city", "profession",
                                                     "purchases", "spend", "last_purchase")

"""What customers buy together, what they owe for a day, and whether they come back."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from dataloom.operators.rules import bill_carts
from dataloom.plans.common import distinct_purchases, purchase_date, table
from dataloom.session import run_dir, written
from dataloom.sinks import files as file_sinks

# The day's offer, the most that it takes off a bill, and the tax on what is left.
OFFER_RATE, OFFER_CAP, TAX_RATE = 0.10, 50.0, 0.18


def bill_purchases(purchases: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Bills per customer and day, and the purchases that belong to none.

    A purchase can be billed if it names a customer, a valid date and a finite amount that is not negative.
    """
    amount = F.col("amt")
    sales = distinct_purchases(purchases, "custid", "dt", "amt").withColumn("purchase_date", purchase_date())
    billable = (F.col("custid").isNotNull() & F.col("purchase_date").isNotNull() & amount.isNotNull() & ~F.isnan(amount)
                & (amount >= 0) & (amount < float("inf")))
    bills = bill_carts(sales.where(billable), ["custid", "purchase_date"], "amt", OFFER_RATE, OFFER_CAP, TAX_RATE)
    return bills, sales.where(~billable).drop("purchase_date")


def customer_daily_bills(spark: SparkSession, base: str) -> DataFrame:
    """The bill of every customer and day; purchases that can't be billed are written to a file of their own."""
    bills, rejected = bill_purchases(table(spark, base, "purchases"))
    file_sinks.write_parquet(rejected, f"{run_dir(spark, 'customer_daily_bills')}/rejected_purchases")
    return bills


CUSTOMER_DAILY_BILLS_SQL = """
WITH p AS (SELECT DISTINCT txnid, custid, CAST(try_strptime(dt, '%m-%d-%Y') AS DATE) AS purchase_date, amt FROM purchases),
 b AS (SELECT custid, purchase_date, CAST(count(*) AS BIGINT) AS items, sum(amt) AS cart_amt FROM p
       WHERE custid IS NOT NULL AND purchase_date IS NOT NULL AND isfinite(amt) AND amt >= 0 GROUP BY ALL),
 d AS (SELECT *, least(cart_amt * 0.1::DOUBLE, 50.0::DOUBLE) AS discount FROM b)
SELECT *, (cart_amt - discount) * 0.18::DOUBLE AS tax, (cart_amt - discount) * 1.18::DOUBLE AS total_due FROM d
"""


def pair_counts(baskets: DataFrame, item: str, keys: list[str]) -> DataFrame:
    """``item_a, item_b, baskets, lift`` for every two items that share a basket, the smaller item first.

    ``baskets`` has a row per item of the baskets that ``keys`` name. Items meet in a join, so Spark can spread the items of
    one large basket over several tasks, and pairs are counted before they are shuffled.
    """
    items = written(baskets.select(*keys, item).distinct(), "basket_items")
    one, other = items.withColumnRenamed(item, "item_a"), items.withColumnRenamed(item, "item_b")
    pairs = one.join(other, keys).where("item_a < item_b").groupBy("item_a", "item_b").agg(F.count(F.lit(1)).alias("baskets"))
    held = items.groupBy(item).agg(F.count(F.lit(1)).alias("n"))
    total = items.select(*keys).distinct().agg(F.count(F.lit(1)).alias("total"))
    lift = F.col("baskets").cast("double") * F.col("total") / (F.col("n_a").cast("double") * F.col("n_b"))
    return (pairs.join(held.select(F.col(item).alias("item_a"), F.col("n").alias("n_a")), "item_a")
            .join(held.select(F.col(item).alias("item_b"), F.col("n").alias("n_b")), "item_b")
            .crossJoin(total)  # one row
            .select("item_a", "item_b", "baskets", lift.alias("lift")))


def products_bought_together(spark: SparkSession, base: str) -> DataFrame:
    """How often customers buy two products on one day, and how far that exceeds chance."""
    items = table(spark, base, "purchases").select("custid", purchase_date().alias("day"), "product").dropna()
    found = pair_counts(items, "product", ["custid", "day"])
    return found.select(F.col("item_a").alias("product_a"), F.col("item_b").alias("product_b"), "baskets", "lift")


PRODUCTS_BOUGHT_TOGETHER_SQL = """
WITH i AS (SELECT DISTINCT custid, CAST(try_strptime(dt, '%m-%d-%Y') AS DATE) AS day, product FROM purchases
           WHERE custid IS NOT NULL AND product IS NOT NULL AND try_strptime(dt, '%m-%d-%Y') IS NOT NULL),
 n AS (SELECT product, count(*) AS n FROM i GROUP BY product)
SELECT a.product AS product_a, b.product AS product_b, CAST(count(*) AS BIGINT) AS baskets,
       count(*)::DOUBLE * (SELECT count(*) FROM (SELECT DISTINCT custid, day FROM i)) / (any_value(na.n)::DOUBLE * any_value(nb.n)) AS lift
FROM i a JOIN i b ON a.custid = b.custid AND a.day = b.day AND a.product < b.product
JOIN n na ON na.product = a.product JOIN n nb ON nb.product = b.product GROUP BY 1, 2
"""


def customer_cohort_retention(spark: SparkSession, base: str) -> DataFrame:
    """How many customers won in a month buy again in each later one, up to the latest month with a purchase."""
    months = table(spark, base, "purchases").select("custid", F.trunc(purchase_date(), "month").alias("month")).dropna().distinct()
    first = months.groupBy("custid").agg(F.min("month").alias("cohort_month"))
    active = months.join(first, "custid").groupBy("cohort_month", "month").agg(F.count(F.lit(1)).alias("active"))
    # from here on there is a row per two months at most
    sizes = active.where("month = cohort_month").select("cohort_month", F.col("active").alias("customers"))
    later = sizes.crossJoin(active.agg(F.max("month").alias("latest"))).select(
        "cohort_month", "customers", F.explode(F.expr("sequence(cohort_month, latest, INTERVAL 1 MONTH)")).alias("month"))
    since = F.months_between("month", "cohort_month").cast("int").alias("months_since")
    count = F.coalesce("active", F.lit(0)).alias("active")
    return later.join(active, ["cohort_month", "month"], "left").select("cohort_month", since, "customers", count, (count / F.col("customers")).alias("retention"))


CUSTOMER_COHORT_RETENTION_SQL = """
WITH m AS (SELECT DISTINCT custid, CAST(date_trunc('month', try_strptime(dt, '%m-%d-%Y')) AS DATE) AS month FROM purchases
           WHERE custid IS NOT NULL AND try_strptime(dt, '%m-%d-%Y') IS NOT NULL),
 c AS (SELECT custid, min(month) AS cohort_month FROM m GROUP BY custid),
 s AS (SELECT cohort_month, count(*) AS customers FROM c GROUP BY cohort_month),
 g AS (SELECT s.*, CAST(unnest(generate_series(cohort_month, (SELECT max(month) FROM m), INTERVAL 1 MONTH)) AS DATE) AS month FROM s),
 a AS (SELECT cohort_month, month, count(*) AS active FROM m JOIN c USING (custid) GROUP BY ALL)
SELECT cohort_month, CAST(date_diff('month', cohort_month, month) AS INTEGER) AS months_since, CAST(customers AS BIGINT) AS customers,
       CAST(coalesce(active, 0) AS BIGINT) AS active, coalesce(active, 0)::DOUBLE / customers AS retention
FROM g LEFT JOIN a USING (cohort_month, month)
"""

"""Order analytics over the order, customer and nation tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from dataloom.operators.joins import denormalize
from dataloom.operators.windows import nth_group
from dataloom.plans.common import table


def segment_rank_by_nation_status(orders: DataFrame, customer: DataFrame, nation: DataFrame, n: int = 2) -> DataFrame:
    """For each nation and order status, the market segment placing the nth most orders and
    the mean account balance over those orders (balances summed as decimals)."""
    wide = denormalize(orders.select("o_custkey", "o_orderstatus"),
                       [(customer.select(F.col("c_custkey").alias("o_custkey"), "c_nationkey", "c_acctbal",
                                         "c_mktsegment"), "o_custkey"),
                        (nation.select(F.col("n_nationkey").alias("c_nationkey"), "n_name"), "c_nationkey")])
    counts = wide.groupBy("n_name", "o_orderstatus", "c_mktsegment").agg(
        F.count(F.lit(1)).alias("cnt"),
        F.sum(F.col("c_acctbal").cast("decimal(18,2)")).alias("_bal"))
    counts = counts.withColumn("avg_acctbal", F.col("_bal").cast("double") / F.col("cnt"))
    picked = nth_group(counts, ["n_name", "o_orderstatus"], [F.desc("cnt"), F.asc("c_mktsegment")], n)
    return picked.select("n_name", "o_orderstatus", "c_mktsegment", "cnt", "avg_acctbal")


def nation_status_second_segment(spark: SparkSession, base: str) -> DataFrame:
    """The second busiest market segment per nation and order status."""
    return segment_rank_by_nation_status(table(spark, base, "orders"), table(spark, base, "customer"),
                                         table(spark, base, "nation"))


NATION_STATUS_SECOND_SEGMENT_SQL = """
SELECT n_name, o_orderstatus, c_mktsegment, cnt, avg_acctbal FROM (
  SELECT n_name, o_orderstatus, c_mktsegment, CAST(count(*) AS BIGINT) AS cnt,
         CAST(sum(CAST(c_acctbal AS DECIMAL(18,2))) AS DOUBLE) / count(*) AS avg_acctbal,
         row_number() OVER (PARTITION BY n_name, o_orderstatus ORDER BY count(*) DESC, c_mktsegment) AS rn
  FROM orders JOIN customer ON o_custkey = c_custkey JOIN nation ON c_nationkey = n_nationkey
  GROUP BY n_name, o_orderstatus, c_mktsegment) t
WHERE rn = 2
"""

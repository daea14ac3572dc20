"""Whom to address and how: customer segments, and a forecast of who buys next month."""

from __future__ import annotations

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.clustering import KMeans
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from dataloom.plans.common import distinct_purchases, purchase_date, table
from dataloom.session import unique_name, written
from dataloom.sinks import tables as table_sinks

DATABASE = "retail_campaigns"
SEGMENTS = 5
# Clusterings tried from different starting points; the one with the smallest distances is taken.
STARTS = 5
# Past months that the forecast learns from, each as if it were the month to forecast.
PAST_MONTHS = 6
# Months whose purchases count as recent.
RECENT_MONTHS = 3


def _dated(purchases: DataFrame, *cols: str) -> DataFrame:
    """Distinct purchases of known customers with a valid date, as ``day``."""
    return distinct_purchases(purchases, "custid", "dt", *cols, spread=True).withColumn("day", purchase_date()).where(
        F.col("custid").isNotNull() & F.col("day").isNotNull())


def customer_points(purchases: DataFrame) -> DataFrame:
    """Recency, frequency and spend of each customer, and the same as ``x, y, z`` with mean 0 and deviation 1.

    Amounts that are null or not finite count as 0, and so does a negative total. A measure that is equal for all
    customers is 0 for each.
    """
    amount = F.when(F.abs("amt") < float("inf"), F.col("amt")).otherwise(0.0)
    customers = _dated(purchases, "amt").groupBy("custid").agg(
        F.max("day").alias("last_day"), F.count(F.lit(1)).alias("purchases"), F.greatest(F.sum(amount), F.lit(0.0)).alias("spend"))
    latest = customers.agg(F.max("last_day").alias("latest"))  # one row
    customers = written(customers.crossJoin(latest).select(
        "custid", F.datediff("latest", "last_day").alias("recency_days"), "purchases", "spend"), "customer_measures")
    measures = {"x": F.col("recency_days").cast("double"), "y": F.ln("purchases"), "z": F.log1p("spend")}
    spread = customers.agg(*[f(m).alias(f"{name}_{label}") for name, m in measures.items() for label, f in (("mean", F.avg), ("dev", F.stddev_pop))])
    scaled = {name: F.when(F.col(f"{name}_dev") > 1e-9, (m - F.col(f"{name}_mean")) / F.col(f"{name}_dev")).otherwise(0.0)
              for name, m in measures.items()}
    return customers.crossJoin(spread).select(*customers.columns, *[c.alias(name) for name, c in scaled.items()])  # one row


def segment_customers(points: DataFrame, segments: int = SEGMENTS) -> DataFrame:
    """``points`` with a ``segment`` from 1, numbered by falling mean spend.

    Segments come from k-means over all customers, the best of several starts. With no more distinct points than
    segments, each point is a segment. An empty table gives none.
    """
    points = written(points, "customer_points")
    distinct = points.select("x", "y", "z").distinct().limit(segments + 1).count()
    if distinct <= segments:
        labelled = points.withColumn("label", F.struct("x", "y", "z"))
    else:
        vectors = VectorAssembler(inputCols=["x", "y", "z"], outputCol="features").transform(points)
        models = [KMeans(k=segments, seed=seed, maxIter=100, predictionCol="label").fit(vectors) for seed in range(STARTS)]
        labelled = min(models, key=lambda m: m.summary.trainingCost).transform(vectors)
    # one row per segment
    order = labelled.groupBy("label").agg(F.avg("spend").alias("mean")).agg(F.sort_array(F.collect_list(F.struct(-F.col("mean"), "label"))).alias("order"))
    place = F.array_position(F.transform("order", lambda o: o["label"]), F.col("label")).cast("int")
    return labelled.crossJoin(order).select(*points.columns, place.alias("segment"))


def customer_segments(spark: SparkSession, base: str) -> DataFrame:
    """Buying customers in five segments of similar recency, frequency and spend; segment 1 spends most."""
    return segment_customers(customer_points(table(spark, base, "purchases"))).select(
        "custid", "recency_days", "purchases", "spend", "segment")


def monthly_histories(purchases: DataFrame, month: str, past: int = PAST_MONTHS) -> DataFrame:
    """What was known of each customer at the start of ``month`` (``yyyy-MM``) and of the months before it.

    ``ago`` is 0 for the month itself and counts back from it. Only customers with an earlier purchase have a row:
    their ``purchases`` until then, the ``recent`` ones of three months, months since the ``last`` and the ``first``
    one, and whether they were ``active`` in that month.
    """
    start = F.to_date(F.lit(f"{month}-01"))
    back = F.months_between(start, F.trunc("day", "month")).cast("int").alias("back")
    near = past + RECENT_MONTHS  # months back that are counted one by one
    customers = _dated(purchases).select("custid", back).where("back >= 0").groupBy("custid").agg(
        *[F.count_if(F.col("back") == m).alias(f"n{m}") for m in range(near + 1)], F.count(F.lit(1)).alias("n"),
        F.min(F.when(F.col("back") > near, F.col("back"))).alias("far"), F.max("back").alias("oldest"))

    def known(ago: int):
        """The customer at the start of the month ``ago`` months back."""
        until = F.col("n") - sum((F.col(f"n{m}") for m in range(ago + 1)), F.lit(0))
        recent = sum((F.col(f"n{m}") for m in range(ago + 1, ago + RECENT_MONTHS + 1)), F.lit(0))
        last = F.coalesce(*[F.when(F.col(f"n{m}") > 0, m - ago) for m in range(ago + 1, near + 1)], F.col("far") - ago)
        return F.struct(F.lit(ago).alias("ago"), until.alias("purchases"), recent.alias("recent"), last.alias("last"),
                        (F.col("oldest") - ago).alias("first"), (F.col(f"n{ago}") > 0).alias("active"))

    return customers.select("custid", F.inline(F.array(*[known(ago) for ago in range(past + 1)]))).where("purchases > 0")


def forecast_activity(purchases: DataFrame, month: str) -> DataFrame:
    """``custid, score, active`` for everyone with a purchase before ``month``.

    ``score`` is the probability of a purchase within the month, from a logistic regression on the months before it.
    If these show only buyers or only idle customers, or nothing at all, everybody gets their smoothed share.
    """
    histories = written(monthly_histories(purchases, month), "monthly_histories").withColumns({
        "log_purchases": F.log1p("purchases"), "log_recent": F.log1p("recent"), "log_last": F.ln("last"), "log_first": F.ln("first"),
        "label": F.col("active").cast("double")})
    now, past = histories.where("ago = 0"), histories.where("ago > 0")
    known, bought = past.agg(F.count(F.lit(1)), F.coalesce(F.sum("label"), F.lit(0.0))).first()
    if not 0 < bought < known:
        return now.select("custid", F.lit((bought + 1) / (known + 2)).alias("score"), "active")
    assembler = VectorAssembler(inputCols=["log_purchases", "log_recent", "log_last", "log_first"], outputCol="features")
    model = LogisticRegression(regParam=1e-4).fit(assembler.transform(past))
    return model.transform(assembler.transform(now)).select("custid", vector_to_array("probability")[1].alias("score"), "active")


def customer_activity_forecast(spark: SparkSession, base: str, month: str = "2024-12") -> DataFrame:
    """How likely each customer is to buy in ``month``, and whether they did; saved as a catalog table of its own."""
    table_sinks.ensure_database(spark, DATABASE)
    name = f"{DATABASE}.{unique_name('activity_forecast')}"
    table_sinks.save_table(forecast_activity(table(spark, base, "purchases"), month), name)
    return spark.table(name)

"""Purchase jobs: totals and segment metrics, statistics, pricing rules, publishing, numbering,
top-n and per-customer sequences over the retail transaction table.

Rows sharing a ``txnid`` are copies, so most jobs first reduce the table to one row per
``txnid``. Per-customer sequences are built to cope with a customer holding a large share of
all purchases: first and second purchases come from a partial top-n, and previous / next
amounts of a busy customer are stitched from small date segments.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from dataloom.functions.dates import date_bounds, date_parts
from dataloom.operators import aggregates, quality, rules
from dataloom.operators.ordering import top_k
from dataloom.operators.windows import (busy_keys, neighbours, nth_highest, parallel_ranks, sequence_number,
                                        top_n_per_group, trend_label)
from dataloom.plans.common import (DATED_PURCHASES_SQL, DISTINCT_PURCHASES_SQL, dated_purchases,
                                   distinct_purchases, purchase_date, table, with_ctes)
from dataloom.session import run_dir
from dataloom.sinks import files as file_sinks
from dataloom.sinks import tables as table_sinks

DATABASE = "dataloom"
PURCHASE_COLUMNS = ["txnid", "dt", "custid", "amt", "category", "product", "city", "state", "spendby"]
# Width of the txnid ranges that cut a customer's purchases of one day into segments.
TXN_SEGMENT_WIDTH = 1 << 20


def _purchases(spark: SparkSession, base: str) -> DataFrame:
    return table(spark, base, "purchases")


def _distinct(spark: SparkSession, base: str, *cols: str) -> DataFrame:
    return distinct_purchases(_purchases(spark, base), *cols)


# ---------------------------------------------------------------- totals and segments

def purchase_totals(spark: SparkSession, base: str) -> DataFrame:
    """Whole-table count, total, smallest and largest amount, first and last purchase date."""
    d = purchase_date()
    return _distinct(spark, base, "amt", "dt").agg(
        F.count(F.lit(1)).alias("txns"), F.sum("amt").alias("total_amt"), F.min("amt").alias("min_amt"),
        F.max("amt").alias("max_amt"), F.min(d).alias("first_date"), F.max(d).alias("last_date"))


PURCHASE_TOTALS_SQL = with_ctes("""
SELECT CAST(count(*) AS BIGINT) AS txns, sum(amt) AS total_amt, min(amt) AS min_amt, max(amt) AS max_amt,
       CAST(min(try_strptime(dt, '%m-%d-%Y')) AS DATE) AS first_date,
       CAST(max(try_strptime(dt, '%m-%d-%Y')) AS DATE) AS last_date
FROM p
""", p=DISTINCT_PURCHASES_SQL)


def spend_by_state_category(spark: SparkSession, base: str) -> DataFrame:
    """Count, total, mean, minimum and maximum amount per state and category."""
    return _distinct(spark, base, "state", "category", "amt").groupBy("state", "category").agg(
        F.count(F.lit(1)).alias("txns"), F.sum("amt").alias("total_amt"), F.avg("amt").alias("avg_amt"),
        F.min("amt").alias("min_amt"), F.max("amt").alias("max_amt"))


SPEND_BY_STATE_CATEGORY_SQL = with_ctes("""
SELECT state, category, CAST(count(*) AS BIGINT) AS txns, sum(amt) AS total_amt, avg(amt) AS avg_amt,
       min(amt) AS min_amt, max(amt) AS max_amt
FROM p GROUP BY state, category
""", p=DISTINCT_PURCHASES_SQL)


def distinct_products_by_state(spark: SparkSession, base: str) -> DataFrame:
    """Exact distinct products and customers per state over all purchase rows."""
    return aggregates.count_distinct_by(_purchases(spark, base), ["state"],
                                        {"products": "product", "customers": "custid"})


DISTINCT_PRODUCTS_BY_STATE_SQL = """
SELECT state, CAST(count(DISTINCT product) AS BIGINT) AS products, CAST(count(DISTINCT custid) AS BIGINT) AS customers
FROM purchases GROUP BY state
"""


def category_purchase_metrics(spark: SparkSession, base: str) -> DataFrame:
    """Per category and payment mode: first and last date, mean amount, distinct customers."""
    rows = _distinct(spark, base, "category", "spendby", "dt", "amt", "custid")
    return aggregates.segment_metrics(rows, ["category", "spendby"], purchase_date(), "amt", "custid")


CATEGORY_PURCHASE_METRICS_SQL = with_ctes("""
SELECT category, spendby, CAST(min(try_strptime(dt, '%m-%d-%Y')) AS DATE) AS first_date,
       CAST(max(try_strptime(dt, '%m-%d-%Y')) AS DATE) AS last_date, avg(amt) AS avg_amt,
       CAST(count(DISTINCT custid) AS BIGINT) AS customers
FROM p GROUP BY category, spendby
""", p=DISTINCT_PURCHASES_SQL)


def payment_mode_counts(spark: SparkSession, base: str) -> DataFrame:
    """Rows per payment mode exactly as recorded."""
    return aggregates.value_counts(_purchases(spark, base), "spendby", "txn_rows")


PAYMENT_MODE_COUNTS_SQL = "SELECT spendby, CAST(count(*) AS BIGINT) AS txn_rows FROM purchases GROUP BY spendby"


def largest_purchases(spark: SparkSession, base: str) -> DataFrame:
    """Every distinct purchase holding the largest amount."""
    rows = _distinct(spark, base, "custid", "amt", "category", "product")
    return aggregates.rows_at_max(rows, "amt").select("txnid", "custid", "amt", "category", "product")


LARGEST_PURCHASES_SQL = with_ctes("""
SELECT txnid, custid, amt, category, product FROM p WHERE amt = (SELECT max(amt) FROM p)
""", p=DISTINCT_PURCHASES_SQL)


def amount_summary(spark: SparkSession, base: str) -> DataFrame:
    """Count, mean, sample deviation, minimum, exact quartiles and maximum of amounts."""
    return aggregates.summarize_columns(_distinct(spark, base, "amt"), "amt")


AMOUNT_SUMMARY_SQL = with_ctes("""
SELECT CAST(count(*) AS BIGINT) AS cnt, avg(amt) AS mean, stddev_samp(amt) AS stddev, min(amt) AS min,
       min(amt) FILTER (WHERE rn >= ceil(0.25 * n)) AS q1,
       min(amt) FILTER (WHERE rn >= ceil(0.5 * n)) AS median,
       min(amt) FILTER (WHERE rn >= ceil(0.75 * n)) AS q3, max(amt) AS max
FROM (SELECT amt, row_number() OVER (ORDER BY amt) AS rn, count(*) OVER () AS n FROM p WHERE amt IS NOT NULL) t
""", p=DISTINCT_PURCHASES_SQL)


def amount_quartiles_approx(spark: SparkSession, base: str, accuracy: int = 10000) -> DataFrame:
    """Approximate quartiles of amounts (rank error about 1 / accuracy) with the exact count."""
    return aggregates.approx_quartiles(_distinct(spark, base, "amt"), "amt", accuracy)


# ---------------------------------------------------------------- business rules

# Promotion: a 10% discount capped at 200 per purchase.
PROMO_RATE = 0.10
PROMO_CAP = 200.0


def promo_pricing_outputs(spark: SparkSession, base: str) -> tuple[DataFrame, DataFrame]:
    """Priced purchases and the rejected purchases with negative amounts."""
    priced, rejects = rules.price_orders(_distinct(spark, base), "amt", PROMO_RATE, PROMO_CAP)
    return priced.select("txnid", "amt", "discount", "net_amt"), rejects


def promo_pricing(spark: SparkSession, base: str) -> DataFrame:
    """Capped promotional discount per purchase; negative amounts are kept aside as rejects."""
    priced, rejects = promo_pricing_outputs(spark, base)
    file_sinks.write_parquet(rejects, f"{run_dir(spark, 'promo_pricing')}/rejects")
    return priced


PROMO_PRICING_SQL = with_ctes("""
SELECT txnid, amt, least(amt * 0.10, 200.0) AS discount, amt - least(amt * 0.10, 200.0) AS net_amt
FROM p WHERE amt IS NOT NULL AND amt >= 0
""", p=DISTINCT_PURCHASES_SQL)

# Fee rates per category; any other or null category pays the default rate.
CATEGORY_FEE_RATES = {"Games": 0.05, "Team Sports": 0.04, "Water Sports": 0.06}
DEFAULT_FEE_RATE = 0.03


def category_fee_card(spark: SparkSession, base: str) -> DataFrame:
    """Fee per purchase from the category rate card, default rate elsewhere."""
    card = rules.rate_card(spark, CATEGORY_FEE_RATES)
    rows = _distinct(spark, base, "category", "amt").where(F.col("amt").isNotNull())
    priced = rules.apply_rate_card(rows, card, "category", "amt", DEFAULT_FEE_RATE)
    return priced.select("txnid", "category", "amt", "rate", "fee")


CATEGORY_FEE_CARD_SQL = with_ctes("""
SELECT txnid, category, amt, r AS rate, amt * r AS fee FROM (
  SELECT *, CASE category WHEN 'Games' THEN 0.05 WHEN 'Team Sports' THEN 0.04 WHEN 'Water Sports' THEN 0.06
                 ELSE 0.03 END::DOUBLE AS r FROM p WHERE amt IS NOT NULL) t
""", p=DISTINCT_PURCHASES_SQL)

# Instalment tenures in months and the down-payment share.
TENURES = (24, 60)
DOWN_PAYMENT_SHARE = 0.5


def purchase_instalment_quotes(spark: SparkSession, base: str) -> DataFrame:
    """Interest-free monthly instalment for each tenure and the down payment per purchase."""
    quotes = rules.quote_instalments(_distinct(spark, base, "amt").where(F.col("amt") > 0), "amt", TENURES,
                                     DOWN_PAYMENT_SHARE)
    return quotes.select("txnid", "tenure_months", "amt", "instalment", "down_payment")


PURCHASE_INSTALMENT_QUOTES_SQL = with_ctes("""
SELECT txnid, CAST(t AS INTEGER) AS tenure_months, amt, amt / t AS instalment, amt - amt * 0.5 AS down_payment
FROM p, (VALUES (24), (60)) v(t) WHERE amt > 0
""", p=DISTINCT_PURCHASES_SQL)

# Sales that earn more than this can carry a promotion.
PROMOTE_ABOVE = 20.0


def sale_margin_outputs(spark: SparkSession, base: str) -> tuple[DataFrame, DataFrame]:
    """Per-sale profit with loss and promotion flags, and totals per category.

    Costs come from the stock ledger. Sales without a price or a known cost are left out, as their profit is unknown.
    """
    costs = table(spark, base, "sale_costs").where("cost IS NOT NULL").select("txnid", F.col("cost").alias("_cost"))
    sales = _distinct(spark, base, "category", "amt").where(F.col("amt").isNotNull()).join(costs, "txnid")
    per_sale, per_key = rules.margin_report(sales, F.col("_cost"), F.col("amt"), ["category"], PROMOTE_ABOVE)
    return per_sale.select("txnid", "category", "cost", "price", "profit", "is_loss", "promote"), per_key


def sale_margin_report(spark: SparkSession, base: str) -> DataFrame:
    """Totals per category of the per-sale margin report."""
    return sale_margin_outputs(spark, base)[1]


SALE_MARGIN_REPORT_SQL = with_ctes("""
SELECT category, CAST(count(*) AS BIGINT) AS sales, sum(cost) AS total_cost, sum(amt) AS total_price,
       sum(amt - cost) AS total_profit, CAST(count(*) FILTER (WHERE amt - cost < 0) AS BIGINT) AS loss_sales,
       CAST(count(*) FILTER (WHERE amt - cost > 20.0) AS BIGINT) AS promotable_sales
FROM (SELECT p.*, cost FROM p JOIN sale_costs USING (txnid) WHERE amt IS NOT NULL AND cost IS NOT NULL) t
GROUP BY category
""", p=DISTINCT_PURCHASES_SQL)


# ---------------------------------------------------------------- publishing

def purchase_bucketed_table(spark: SparkSession, base: str, buckets: int = 64) -> DataFrame:
    """Distinct purchases saved as a catalog table hash-bucketed on customer id.

    Later joins and aggregations on ``custid`` against this table skip the shuffle. A second
    run replaces the table.
    """
    table_sinks.ensure_database(spark, DATABASE)
    name = f"{DATABASE}.purchase_bucketed"
    table_sinks.write_bucketed(distinct_purchases(_purchases(spark, base), spread=True), name, buckets, ["custid"], sort=True)
    return spark.table(name).select(*PURCHASE_COLUMNS)


PURCHASE_BUCKETED_TABLE_SQL = DISTINCT_PURCHASES_SQL

PUBLISHED_MONTH_SCHEMA = ("txnid bigint, purchase_date date, custid bigint, amt double, category string, "
                          "product string, city string, state string, spendby string, purchase_month string")


def month_load(purchases: DataFrame) -> DataFrame:
    """Dated, deduplicated purchases with their ``purchase_month`` (yyyy-MM)."""
    dated = dated_purchases(purchases)
    return dated.select("txnid", "purchase_date", "custid", "amt", "category", "product", "city", "state",
                        "spendby", F.date_format("purchase_date", "yyyy-MM").alias("purchase_month"))


def publish_months(spark: SparkSession, load: DataFrame, path: str) -> DataFrame:
    """Overwrite the months present in ``load`` under ``path``; other months stay. Rerunning a
    load leaves the published table unchanged. Returns the published table read back."""
    file_sinks.overwrite_partitions(load, path, ["purchase_month"])
    return spark.read.schema(PUBLISHED_MONTH_SCHEMA).parquet(path)


def purchase_month_publish(spark: SparkSession, base: str) -> DataFrame:
    """Publish dated purchases partitioned by month with month-level replacement."""
    path = f"{run_dir(spark, 'purchase_month_publish')}/purchases_by_month"
    return publish_months(spark, month_load(_purchases(spark, base)), path)


PURCHASE_MONTH_PUBLISH_SQL = with_ctes("""
SELECT txnid, purchase_date, custid, amt, category, product, city, state, spendby,
       strftime(purchase_date, '%Y-%m') AS purchase_month FROM d
""", d=DATED_PURCHASES_SQL)


REQUIRED_COLUMNS = ["txnid", "dt", "custid", "amt"]


def load_complete_purchases(purchases: DataFrame, path: str) -> None:
    """Write purchases to ``path``. A null in a required column raises ``QualityGateError``, and nothing is written."""
    quality.enforce_not_null(purchases, REQUIRED_COLUMNS)
    file_sinks.write_parquet(purchases, path)


def purchase_required_columns_gate(spark: SparkSession, base: str) -> DataFrame:
    """Null counts of the required purchase columns, which tell whether ``load_complete_purchases`` accepts a load."""
    return quality.null_counts(spark, _purchases(spark, base), REQUIRED_COLUMNS)


PURCHASE_REQUIRED_COLUMNS_GATE_SQL = """
SELECT * FROM (VALUES ('txnid', (SELECT count(*) FROM purchases WHERE txnid IS NULL)),
                      ('dt', (SELECT count(*) FROM purchases WHERE dt IS NULL)),
                      ('custid', (SELECT count(*) FROM purchases WHERE custid IS NULL)),
                      ('amt', (SELECT count(*) FROM purchases WHERE amt IS NULL))) v(column_name, null_rows)
"""


def purchase_sample(spark: SparkSession, base: str, fraction: float = 0.2, seed: int = 10) -> DataFrame:
    """A seeded ~20% Bernoulli sample of purchase rows, written as CSV."""
    sample = aggregates.sample_rows(_purchases(spark, base), fraction, seed)
    file_sinks.write_csv(sample, run_dir(spark, "purchase_sample"), header=True)
    return sample


# ---------------------------------------------------------------- numbering, ranking and top-n

def purchase_sequence_number(spark: SparkSession, base: str) -> DataFrame:
    """Gap-free serial number over all distinct purchases by date (nulls last), then txnid."""
    df = _distinct(spark, base, "dt").select("txnid", purchase_date().alias("purchase_date"))
    return sequence_number(df, ["purchase_date", "txnid"], out="sno")


PURCHASE_SEQUENCE_NUMBER_SQL = with_ctes("""
SELECT txnid, purchase_date, row_number() OVER (ORDER BY purchase_date ASC NULLS LAST, txnid) AS sno
FROM (SELECT txnid, CAST(try_strptime(dt, '%m-%d-%Y') AS DATE) AS purchase_date FROM p) t
""", p=DISTINCT_PURCHASES_SQL)


def top_100_purchases(spark: SparkSession, base: str, k: int = 100) -> DataFrame:
    """The ``k`` largest purchases (amount descending, then txnid) with their position."""
    df = _distinct(spark, base, "custid", "amt").where(F.col("amt").isNotNull())
    top = top_k(df, [F.desc("amt"), F.asc("txnid")], k, pos="pos")
    return top.select("pos", "txnid", "custid", "amt")


TOP_100_PURCHASES_SQL = with_ctes("""
SELECT CAST(pos AS INTEGER) AS pos, txnid, custid, amt FROM (
  SELECT *, row_number() OVER (ORDER BY amt DESC, txnid) AS pos FROM p WHERE amt IS NOT NULL) t WHERE pos <= 100
""", p=DISTINCT_PURCHASES_SQL)


def top3_purchases_per_state(spark: SparkSession, base: str) -> DataFrame:
    """The three largest purchases of each state (partial top-n before the shuffle)."""
    df = _distinct(spark, base, "state", "amt").where(F.col("amt").isNotNull())
    return top_n_per_group(df, ["state"], [F.desc("amt"), F.asc("txnid")], 3).select("state", "pos", "txnid", "amt")


TOP3_PURCHASES_PER_STATE_SQL = with_ctes("""
SELECT state, CAST(pos AS INTEGER) AS pos, txnid, amt FROM (
  SELECT *, row_number() OVER (PARTITION BY state ORDER BY amt DESC, txnid) AS pos FROM p WHERE amt IS NOT NULL) t
WHERE pos <= 3
""", p=DISTINCT_PURCHASES_SQL)


def purchase_amount_ranks(spark: SparkSession, base: str) -> DataFrame:
    """Row number, rank and dense rank by amount (descending) within each category.

    All purchases are sorted in parallel, so a dominant category is ranked by many tasks.
    """
    df = _distinct(spark, base, "category", "amt").where(F.col("amt").isNotNull()).select("txnid", "category", "amt")
    return parallel_ranks(df, ["category"], "amt", [F.desc("amt"), F.asc("txnid")])


PURCHASE_AMOUNT_RANKS_SQL = with_ctes("""
SELECT txnid, category, amt,
       CAST(row_number() OVER (PARTITION BY category ORDER BY amt DESC, txnid) AS INTEGER) AS rn,
       CAST(rank() OVER (PARTITION BY category ORDER BY amt DESC) AS INTEGER) AS rnk,
       CAST(dense_rank() OVER (PARTITION BY category ORDER BY amt DESC) AS INTEGER) AS dense_rnk
FROM p WHERE amt IS NOT NULL
""", p=DISTINCT_PURCHASES_SQL)


def second_highest_amount_per_category(spark: SparkSession, base: str) -> DataFrame:
    """All purchases holding the second highest distinct amount of their category."""
    df = _distinct(spark, base, "category", "amt").where(F.col("amt").isNotNull())
    return nth_highest(df, ["category"], "amt", 2).select("category", "txnid", "amt")


SECOND_HIGHEST_AMOUNT_PER_CATEGORY_SQL = with_ctes("""
SELECT category, txnid, amt FROM (
  SELECT *, dense_rank() OVER (PARTITION BY category ORDER BY amt DESC) AS dr FROM p WHERE amt IS NOT NULL) t
WHERE dr = 2
""", p=DISTINCT_PURCHASES_SQL)


# ---------------------------------------------------------------- per-customer sequences

def _customer_dated(spark: SparkSession, base: str) -> DataFrame:
    return dated_purchases(_purchases(spark, base), "custid", "amt").where(F.col("custid").isNotNull())


def _segments():
    return [F.col("purchase_date"), F.floor(F.col("txnid") / F.lit(TXN_SEGMENT_WIDTH))]


def _customer_sequences(spark: SparkSession, base: str) -> DataFrame:
    """Dated purchases of known customers, each customer's together, with the ``segment`` of a busy customer's.

    Copies of a purchase have the same customer and segment, so one shuffle and one sort serve to find them and to
    put purchases in order.
    """
    purchases = _purchases(spark, base).withColumn("purchase_date", purchase_date())
    busy = busy_keys(purchases, "custid")
    together = ["custid", "segment"] if busy else ["custid"]
    segment = F.when(F.col("custid").isin(busy), F.struct(*_segments())).alias("segment")
    placed = purchases.select("txnid", "dt", "custid", "amt", segment).repartition(*together)
    return dated_purchases(placed, "custid", "amt", "segment", order=["custid", "segment", "purchase_date", "txnid"]).where(
        F.col("custid").isNotNull())


def customer_first_last_purchase(spark: SparkSession, base: str) -> DataFrame:
    """Per customer: purchase count, first and second purchase, and last purchase by date."""
    df = _customer_dated(spark, base).select("custid", "txnid", "purchase_date")
    firsts = top_n_per_group(df, ["custid"], [F.asc("purchase_date"), F.asc("txnid")], 2)
    first_two = firsts.groupBy("custid").agg(
        F.max(F.when(F.col("pos") == 1, F.col("txnid"))).alias("first_txnid"),
        F.max(F.when(F.col("pos") == 1, F.col("purchase_date"))).alias("first_date"),
        F.max(F.when(F.col("pos") == 2, F.col("txnid"))).alias("second_txnid"))
    totals = df.groupBy("custid").agg(
        F.count(F.lit(1)).alias("purchases"),
        F.max(F.struct("purchase_date", "txnid")).alias("_last"))
    return totals.join(first_two, "custid", "inner").select(
        "custid", "purchases", "first_txnid", "first_date", "second_txnid",
        F.col("_last.txnid").alias("last_txnid"), F.col("_last.purchase_date").alias("last_date"))


CUSTOMER_FIRST_LAST_PURCHASE_SQL = with_ctes("""
SELECT custid, CAST(count(*) AS BIGINT) AS purchases,
       max(txnid) FILTER (WHERE rn = 1) AS first_txnid, max(purchase_date) FILTER (WHERE rn = 1) AS first_date,
       max(txnid) FILTER (WHERE rn = 2) AS second_txnid,
       max(txnid) FILTER (WHERE rd = 1) AS last_txnid, max(purchase_date) FILTER (WHERE rd = 1) AS last_date
FROM (SELECT *, row_number() OVER (PARTITION BY custid ORDER BY purchase_date, txnid) AS rn,
             row_number() OVER (PARTITION BY custid ORDER BY purchase_date DESC, txnid DESC) AS rd
      FROM d WHERE custid IS NOT NULL) t
GROUP BY custid
""", d=DATED_PURCHASES_SQL)


def purchase_prev_next(spark: SparkSession, base: str) -> DataFrame:
    """Each purchase with the customer's previous and next amounts in date order (0 at the ends)."""
    df = _customer_sequences(spark, base).select("txnid", "custid", "purchase_date", "amt", "segment")
    n = neighbours(df, ["custid"], ["purchase_date", "txnid"], "amt", "segment", "prior_amt", "next_amt")
    return n.select("txnid", "custid", "purchase_date", "amt",
                    F.when(F.col("has_prev"), F.col("prior_amt")).otherwise(F.lit(0.0)).alias("prior_amt"),
                    F.when(F.col("has_next"), F.col("next_amt")).otherwise(F.lit(0.0)).alias("next_amt"))


PURCHASE_PREV_NEXT_SQL = with_ctes("""
SELECT txnid, custid, purchase_date, amt,
       CASE WHEN row_number() OVER w = 1 THEN 0.0 ELSE lag(amt) OVER w END AS prior_amt,
       CASE WHEN row_number() OVER (PARTITION BY custid ORDER BY purchase_date DESC, txnid DESC) = 1 THEN 0.0
            ELSE lead(amt) OVER w END AS next_amt
FROM d WHERE custid IS NOT NULL
WINDOW w AS (PARTITION BY custid ORDER BY purchase_date, txnid)
""", d=DATED_PURCHASES_SQL)


def _trended(spark: SparkSession, base: str) -> DataFrame:
    df = _customer_sequences(spark, base).select("txnid", "custid", "purchase_date", "amt", "segment")
    n = neighbours(df, ["custid"], ["purchase_date", "txnid"], "amt", "segment", "_prev", "_next")
    return n.select("txnid", "custid", "purchase_date", "amt",
                    trend_label(F.col("amt"), F.col("_prev"), F.col("has_prev")).alias("trend"))


def purchase_trend(spark: SparkSession, base: str) -> DataFrame:
    """First, increased, decreased or unchanged against the customer's previous purchase."""
    return _trended(spark, base)


_TREND_SQL = """
SELECT txnid, custid, purchase_date, amt,
       CASE WHEN row_number() OVER w = 1 THEN 'very first trans'
            WHEN amt IS NULL OR lag(amt) OVER w IS NULL THEN NULL
            WHEN amt > lag(amt) OVER w THEN 'purchase increased'
            WHEN amt < lag(amt) OVER w THEN 'purchase decreased'
            ELSE 'no change' END AS trend
FROM d WHERE custid IS NOT NULL
WINDOW w AS (PARTITION BY custid ORDER BY purchase_date, txnid)
"""

PURCHASE_TREND_SQL = with_ctes(_TREND_SQL, d=DATED_PURCHASES_SQL)


def purchase_trend_summary(spark: SparkSession, base: str) -> DataFrame:
    """Count and total amount per customer and trend label."""
    return _trended(spark, base).groupBy("custid", "trend").agg(
        F.count(F.lit(1)).alias("txns"), F.sum("amt").alias("total_amt"))


PURCHASE_TREND_SUMMARY_SQL = with_ctes("""
SELECT custid, trend, CAST(count(*) AS BIGINT) AS txns, sum(amt) AS total_amt FROM t GROUP BY custid, trend
""", d=DATED_PURCHASES_SQL, t=_TREND_SQL)


# ---------------------------------------------------------------- lookups and calendar

def purchase_calendar(spark: SparkSession, base: str, as_of: str = "2024-06-30") -> DataFrame:
    """Calendar attributes, offsets and display text of each dated purchase."""
    d = F.col("purchase_date")
    df = dated_purchases(_purchases(spark, base), "amt")
    return df.select("txnid", "purchase_date",
                     *[c.alias(n) for n, c in date_parts(d).items()],
                     *[c.alias(n) for n, c in date_bounds(d, "Sun").items()],
                     F.datediff(F.to_date(F.lit(as_of)), d).alias("days_to_as_of"),
                     F.date_format(d, "yyyy/MM/dd").alias("date_text"),
                     F.format_number(F.round(F.col("amt"), 2), 2).alias("amt_text"))


PURCHASE_CALENDAR_SQL = with_ctes("""
SELECT txnid, purchase_date, CAST(year(purchase_date) AS INTEGER) AS year, CAST(month(purchase_date) AS INTEGER) AS month,
       CAST(day(purchase_date) AS INTEGER) AS day_of_month, CAST(dayofyear(purchase_date) AS INTEGER) AS day_of_year,
       CAST(dayofweek(purchase_date) + 1 AS INTEGER) AS day_of_week,
       CAST(date_trunc('month', purchase_date) AS DATE) AS month_start, last_day(purchase_date) AS month_end,
       CAST(purchase_date + INTERVAL (7 - dayofweek(purchase_date)) DAY AS DATE) AS next_sunday,
       CAST(DATE '2024-06-30' - purchase_date AS INTEGER) AS days_to_as_of,
       strftime(purchase_date, '%Y/%m/%d') AS date_text,
       CASE WHEN amt IS NULL THEN NULL ELSE format('{:,.2f}', amt) END AS amt_text
FROM d
""", d=DATED_PURCHASES_SQL)


def product_search(spark: SparkSession, base: str, term: str = "ball") -> DataFrame:
    """Purchase rows whose product contains ``term``, ignoring case."""
    df = _purchases(spark, base)
    return df.where(F.lower(F.col("product")).contains(term.lower())).select("txnid", "custid", "product", "amt")


PRODUCT_SEARCH_SQL = """
SELECT txnid, custid, product, amt FROM purchases WHERE contains(lower(product), 'ball')
"""


def customer_purchase_lookup(spark: SparkSession, base: str, custid: int = 4000000) -> DataFrame:
    """All purchase rows of one customer (a pushed-down equality filter)."""
    return _purchases(spark, base).where(F.col("custid") == F.lit(custid))


CUSTOMER_PURCHASE_LOOKUP_SQL = "SELECT * FROM purchases WHERE custid = 4000000"


def purchase_key_skew(spark: SparkSession, base: str, top: int = 10) -> DataFrame:
    """Share of purchase rows held by the heaviest customer ids."""
    return quality.key_skew(_purchases(spark, base), "custid", top).select(
        F.col("pos").cast("int").alias("pos"), "custid", "rows", "share")


PURCHASE_KEY_SKEW_SQL = """
SELECT CAST(pos AS INTEGER) AS pos, custid, rows, rows / (SELECT count(*) FROM purchases)::DOUBLE AS share FROM (
  SELECT custid, CAST(count(*) AS BIGINT) AS rows, row_number() OVER (ORDER BY count(*) DESC, custid) AS pos
  FROM purchases WHERE custid IS NOT NULL GROUP BY custid) t WHERE pos <= 10
"""


# ---------------------------------------------------------------- grids

def state_category_grid(spark: SparkSession, base: str) -> DataFrame:
    """Every state with every category: purchase count and total, zero where none."""
    dp = _distinct(spark, base, "state", "category", "amt")
    states = dp.where(F.col("state").isNotNull()).select("state").distinct()
    categories = dp.where(F.col("category").isNotNull()).select("category").distinct()
    per_pair = dp.groupBy("state", "category").agg(F.count(F.lit(1)).alias("_n"), F.sum("amt").alias("_t"))
    # the grid itself is the product of the two distinct dimension lists
    grid = states.crossJoin(categories)
    return grid.join(per_pair, ["state", "category"], "left").select(
        "state", "category", F.coalesce("_n", F.lit(0)).cast("bigint").alias("txns"),
        F.coalesce("_t", F.lit(0.0)).alias("total_amt"))


STATE_CATEGORY_GRID_SQL = with_ctes("""
SELECT s.state, c.category, CAST(coalesce(n, 0) AS BIGINT) AS txns, coalesce(t, 0.0) AS total_amt
FROM (SELECT DISTINCT state FROM p WHERE state IS NOT NULL) s
CROSS JOIN (SELECT DISTINCT category FROM p WHERE category IS NOT NULL) c
LEFT JOIN (SELECT state, category, count(*) AS n, sum(amt) AS t FROM p GROUP BY 1, 2) a
  ON a.state = s.state AND a.category = c.category
""", p=DISTINCT_PURCHASES_SQL)



def purchase_margin_per_sale(spark: SparkSession, base: str) -> DataFrame:
    """Per-sale cost, price, profit and the loss and promotion flags of the margin report."""
    return sale_margin_outputs(spark, base)[0]


PURCHASE_MARGIN_PER_SALE_SQL = with_ctes("""
SELECT txnid, category, cost, amt AS price, amt - cost AS profit, amt - cost < 0 AS is_loss, amt - cost > 20.0 AS promote
FROM (SELECT p.*, cost FROM p JOIN sale_costs USING (txnid) WHERE amt IS NOT NULL AND cost IS NOT NULL) t
""", p=DISTINCT_PURCHASES_SQL)

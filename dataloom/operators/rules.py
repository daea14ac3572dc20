"""Business rules applied as table jobs: pricing, payroll, rate cards, margins, instalments.

Rates and parameters are columns or small joined rule tables, so one job prices a whole table.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def adjust_amount(c: Column, add: float = 0.0, factor: float = 1.0, where: Column | None = None) -> Column:
    """``c x factor + add``, optionally only on rows matching ``where`` (others unchanged)."""
    adjusted = c * F.lit(factor) + F.lit(add)
    return adjusted if where is None else F.when(where, adjusted).otherwise(c)


def price_orders(df: DataFrame, amount: str, rate: float, cap: float) -> tuple[DataFrame, DataFrame]:
    """Capped promotional discount: ``discount = least(amount x rate, cap)``, ``net_amt``.

    ``rate`` is a fraction. Rows with a negative (or null) amount are returned as rejects
    instead of being priced.
    """
    if rate < 0 or cap < 0:
        raise ValueError("rate and cap must not be negative")
    a = F.col(amount)
    ok = a.isNotNull() & (a >= 0)
    discount = F.least(a * F.lit(rate), F.lit(float(cap)))
    priced = df.where(ok).withColumns({"discount": discount, "net_amt": a - discount})
    rejects = df.where(a.isNotNull() & (a < 0))
    return priced, rejects


def bill_carts(items: DataFrame, keys: Sequence[str], amount: str, rate: float, cap: float, tax_rate: float) -> DataFrame:
    """One bill per ``keys``: the cart total, a capped offer taken once, tax on what is left, and the amount due."""
    if min(rate, cap, tax_rate) < 0:
        raise ValueError("rates and cap must not be negative")
    carts = items.groupBy(*keys).agg(F.count(F.lit(1)).alias("items"), F.sum(amount).alias("cart_amt"))
    discounted = carts.withColumn("discount", F.least(F.col("cart_amt") * F.lit(rate), F.lit(float(cap))))
    net = F.col("cart_amt") - F.col("discount")
    return discounted.withColumns({"tax": net * F.lit(tax_rate), "total_due": net + net * F.lit(tax_rate)})


def apply_rate_card(df: DataFrame, rates: DataFrame, on: str, quantity: str, default: float,
                    rate_col: str = "rate", out: str = "fee") -> DataFrame:
    """Quantity x a rate looked up by ``on`` (exact match), falling back to ``default``.

    The rate card is a small table joined to every row; unmatched and null keys use the default.
    """
    joined = df.join(rates.select(F.col(on).alias("_rk"), F.col(rate_col).alias("_rate")),
                     df[on] == F.col("_rk"), "left")
    rate = F.coalesce(F.col("_rate"), F.lit(float(default)))
    return joined.withColumn(rate_col, rate).withColumn(out, F.col(quantity) * F.col(rate_col)) \
        .drop("_rk", "_rate")


def rate_card(spark, rates: Mapping[str, float], key: str = "category", rate_col: str = "rate") -> DataFrame:
    """A rate card table from a mapping. Joins broadcast it, as the mapping bounds its size."""
    return F.broadcast(spark.createDataFrame([(k, float(v)) for k, v in rates.items()], f"{key} string, {rate_col} double"))


def run_payroll(staff: DataFrame, dept: str, salary: str, profit: float, share: float,
                threshold: int, high_bonus: int, low_bonus: int, pf_rate: float) -> DataFrame:
    """Monthly pay: salary + bonus + department profit share, and the provident-fund figure.

    ``profit_share = profit x share / headcount`` of the department (headcount is one row per
    department, joined back). The bonus is ``high_bonus`` above ``threshold``; a null salary
    gives null bonus, pay and fund.
    """
    heads = staff.groupBy(dept).agg(F.count(F.lit(1)).alias("_heads"))
    joined = staff.join(heads, dept, "left")
    sal = F.col(salary)
    bonus = F.when(sal.isNull(), F.lit(None)).when(sal > threshold, F.lit(high_bonus)).otherwise(F.lit(low_bonus))
    return joined.withColumns({
        "bonus": bonus.cast("int"),
        "profit_share": F.lit(float(profit) * share) / F.col("_heads"),
    }).withColumns({
        "pay": sal + F.col("bonus") + F.col("profit_share"),
        "pf": sal * F.lit(pf_rate),
    }).drop("_heads")


def margin_report(df: DataFrame, cost: Column, price: Column, keys: Sequence[str],
                  promote_above: float) -> tuple[DataFrame, DataFrame]:
    """Profit per sale with loss and promotion flags, and totals per key.

    Returns ``(per_sale, per_key)``: per sale ``profit``, ``is_loss`` and ``promote``; per key
    sales, total cost, price and profit, losses and promotable sales.
    """
    sales = df.withColumns({"cost": cost, "price": price}).withColumn("profit", F.col("price") - F.col("cost"))
    sales = sales.withColumns({"is_loss": F.col("profit") < 0, "promote": F.col("profit") > F.lit(promote_above)})
    per_key = sales.groupBy(*keys).agg(
        F.count(F.lit(1)).alias("sales"), F.sum("cost").alias("total_cost"), F.sum("price").alias("total_price"),
        F.sum("profit").alias("total_profit"), F.count_if(F.col("is_loss")).alias("loss_sales"),
        F.count_if(F.col("promote")).alias("promotable_sales"))
    return sales, per_key


def quote_instalments(df: DataFrame, amount: str, tenures: Sequence[int], down_share: float = 0.5) -> DataFrame:
    """Interest-free instalment ``amount / months`` per tenure (one row each) and the down payment."""
    a = F.col(amount)
    return df.withColumn("tenure_months", F.explode(F.array(*[F.lit(int(t)) for t in tenures]))).withColumns({
        "instalment": F.try_divide(a, F.col("tenure_months")),
        "down_payment": a - a * F.lit(down_share),
    })

"""Physical plans: pushed filters, pruned columns, partial top-n, no Python evaluation, no broadcast
of an unbounded side."""

from __future__ import annotations

import pytest

from dataloom.plans import campaigns, logs, purchases, retail, sensors, staff
from dataloom.plans.common import distinct_purchases


def plan_of(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_lookup_filter_reaches_the_scan(spark, sf01):
    plan = plan_of(purchases.customer_purchase_lookup(spark, sf01))
    assert "PushedFilters: [IsNotNull(custid), EqualTo(custid,4000000)]" in plan


def test_projection_prunes_the_scan(spark, sf01):
    plan = plan_of(purchases.purchase_totals(spark, sf01))
    assert "ReadSchema: struct<txnid:bigint,dt:string,amt:double>" in plan


@pytest.mark.parametrize("job", [purchases.top3_purchases_per_state, purchases.customer_first_last_purchase,
                                 logs.log_triage])
def test_top_n_is_limited_before_the_shuffle(spark, sf01, job):
    plan = plan_of(job(spark, sf01))
    assert "WindowGroupLimit" in plan and "Partial" in plan


def test_not_in_does_not_broadcast_the_subquery(spark, sf01):
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        plan = plan_of(retail.customers_not_in_purchases(spark, sf01))
    finally:
        spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")
    assert "BroadcastNestedLoopJoin" not in plan and "BroadcastHashJoin" not in plan


@pytest.mark.parametrize("job", [purchases.purchase_prev_next, purchases.purchase_amount_ranks, retail.customer_spend,
                                 sensors.sensor_tidy, staff.staff_dept_salary_ranking, logs.log_message_profile])
def test_no_python_evaluation(spark, sf01, job):
    plan = plan_of(job(spark, sf01))
    for node in ("BatchEvalPython", "ArrowEvalPython", "FlatMapGroupsInPandas", "MapInPandas"):
        assert node not in plan


def test_deduplication_combines_before_the_shuffle(spark, sf01):
    plan = plan_of(retail.customer_spend(spark, sf01))
    assert plan.count("HashAggregate") >= 4


def test_bucketed_purchases_join_without_a_shuffle(spark, sf01):
    purchases.purchase_bucketed_table(spark, sf01)
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        left = spark.table("dataloom.purchase_bucketed").select("custid", "amt")
        right = spark.table("dataloom.purchase_bucketed").groupBy("custid").count()
        plan = plan_of(left.join(right, "custid"))
    finally:
        spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")
    assert "SortMergeJoin" in plan
    assert "Exchange hashpartitioning(custid" not in plan


def test_wide_purchases_are_joined_once(spark, sf01):
    assert "Join" not in plan_of(retail.customer_purchase_join(spark, sf01))


def test_purchases_meet_their_copies_before_they_are_compared(spark, sf01):
    plan = plan_of(distinct_purchases(spark.read.parquet(f"{sf01}/purchases.parquet")))
    assert 0 < plan.rindex("HashAggregate") < plan.index("Exchange hashpartitioning(txnid")


@pytest.mark.parametrize("job", [purchases.purchase_prev_next, purchases.purchase_trend_summary])
def test_one_shuffle_serves_copies_and_order_of_purchases(spark, sf01, job):
    assert plan_of(job(spark, sf01)).count("Exchange") == 1


def test_histories_keep_one_row_per_customer_until_the_end(spark, sf01):
    plan = plan_of(campaigns.monthly_histories(spark.read.parquet(f"{sf01}/purchases.parquet"), "2024-12"))
    assert 0 < plan.index("Generate") < plan.index("HashAggregate")

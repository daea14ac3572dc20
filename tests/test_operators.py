"""Operators on small tables built here, including odd rows (nulls, ties, repeats, edge values)."""

from __future__ import annotations

import datetime as dt
import random
import statistics

import numpy as np
import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from dataloom.functions.dates import age_in_years, parse_date
from dataloom.operators import cleanse, joins, quality, rules, sets, windows
from dataloom.operators.cleanse import By

CUSTOMER_SCHEMA = "custid int, custfname string, custlname string, custage smallint, custprofession string"
# Invented customers: key and exact copies, a null id, an all-null row, band-edge ages.
CUSTOMERS = [
    (101, "Ada", "Moss", 12, None),
    (102, "Ben", "Hale", 13, "Pilot"),
    (102, "Ben", "Hale", 13, "Pilot"),
    (103, "Cy", "Reed", 18, "Therapist"),
    (103, "Dee", "Voss", 44, "Musician"),
    (104, "Eli", None, 19, "Writer"),
    (None, "Fay", "Orr", 70, None),
    (None, None, None, None, None),
]
TXN_SCHEMA = ("txnid int, dt string, custid int, amt double, category string, product string, city string, "
              "state string, spendby string")
# Invented transactions.
TXNS = [
    (1, "12-30-2020", 102, 40.0, "Games", "Chess", "Reno", "Nevada", "credit"),
    (2, "01-05-2021", 102, 55.5, "Games", "Darts", "Reno", "Nevada", "cash"),
    (3, "01-05-2021", 102, 55.5, "Outdoor", "Tent", "Reno", "Nevada", "credit"),
    (4, "02-01-2021", 102, 0.0, "Outdoor", "Map", "Reno", "Nevada", "cash"),
    (5, "02-09-2021", 102, 10.0, "Games", "Dice", "Reno", "Nevada", "cash"),
    (6, "01-20-2021", 103, 80.0, "Games", "Chess", "Bend", "Oregon", "credit"),
    (7, "02-11-2021", 999, 5.0, "Games", "Dice", "Bend", "Oregon", "cash"),
]


@pytest.fixture()
def customers(spark):
    return spark.createDataFrame(CUSTOMERS, CUSTOMER_SCHEMA)


@pytest.fixture()
def txns(spark):
    return spark.createDataFrame(TXNS, TXN_SCHEMA)


def test_null_policies(customers):
    assert customers.distinct().count() == 7
    assert cleanse.drop_nulls(customers, "all").count() == 7
    assert cleanse.drop_nulls(customers, "any").count() == 4
    assert cleanse.drop_sparse(customers, 4).count() == 6


def test_keep_best_oldest_per_id(customers):
    best = cleanse.keep_best(customers.where("custid is not null"), ["custid"],
                             [By("custage", descending=True), By("custprofession")])
    rows = {r["custid"]: r for r in best.collect()}
    assert sorted(rows) == [101, 102, 103, 104]
    assert rows[103]["custfname"] == "Dee"


def test_keep_best_is_deterministic_across_partitionings(spark):
    rows = [(k % 5, k % 3, f"n{k % 4}") for k in range(200)]
    df = spark.createDataFrame(rows, "k int, v int, s string")
    picks = set()
    for parts in (1, 3, 11):
        out = cleanse.keep_best(df.repartition(parts), ["k"], [By("v", descending=True)])
        picks.add(tuple(sorted(tuple(r) for r in out.collect())))
    assert len(picks) == 1


def test_keep_greatest_prefers_non_null(spark):
    df = spark.createDataFrame([(1, None, "a"), (1, 5, None), (1, 5, "b"), (2, None, None)], "k int, v int, s string")
    out = {r["k"]: (r["v"], r["s"]) for r in cleanse.keep_greatest(df, ["k"], ["v", "s"]).collect()}
    assert out == {1: (5, "b"), 2: (None, None)}


def test_quality_scores_match_hand_counts(spark):
    rows = [(101, None), (102, "Pilot"), (102, "Pilot"), (103, "Therapist"), (103, "Musician"), (104, "Writer"),
            (None, None), (None, None)]
    df = spark.createDataFrame(rows, "custid int, custprofession string")
    scores = {r["column_name"]: r for r in quality.column_scores(df).collect()}
    assert scores["ALL"]["uniqueness_pct"] == pytest.approx((4 / 6 + 4 / 5) / 2 * 100)
    assert scores["ALL"]["completeness_pct"] == pytest.approx((6 / 8 + 5 / 8) / 2 * 100)


def test_profile_key(customers):
    r = quality.profile_key(customers, "custid").collect()[0]
    assert (r["rows"], r["null_keys"], r["distinct_keys"], r["repeated_keys"], r["surplus_rows"]) == (8, 2, 4, 2, 2)


def test_enforce_not_null_raises(customers):
    with pytest.raises(quality.QualityGateError):
        quality.enforce_not_null(customers, ["custid"])
    assert quality.enforce_not_null(customers.where("custid is not null"), ["custid"]).collect()[0]["null_rows"] == 0


def test_find_non_numeric(spark):
    df = spark.createDataFrame([("1.5",), ("OK",), ("",), (None,), ("1;2",), ("-3e2",), (" 7 ",)], "value string")
    assert sorted(r["value"] for r in quality.find_non_numeric(df, "value").collect()) == ["1;2", "OK"]


def test_join_sizes(customers, txns):
    clean = customers.where("custid is not null").dropDuplicates(["custid"])
    assert joins.join_inner(clean, txns, "custid").count() == 6
    assert joins.join_left(clean, txns, "custid").count() == 8
    assert joins.join_right(clean, txns, "custid").count() == 7
    assert joins.join_full(clean, txns, "custid").count() == 9
    assert joins.join_semi(clean, txns, "custid").count() == 2
    assert joins.join_anti(clean, txns, "custid").count() == 2


def test_not_in_with_a_null_returns_nothing(spark):
    a = spark.createDataFrame([(1,), (2,), (None,)], "k int")
    b = spark.createDataFrame([(1,), (None,)], "k int")
    c = spark.createDataFrame([(1,)], "k int")
    assert joins.filter_in_subquery(a, "k", b, "k", negate=True).count() == 0
    assert [r["k"] for r in joins.filter_in_subquery(a, "k", c, "k", negate=True).collect()] == [2]


def test_broadcast_enrich_adds_values_of_a_mapping(spark, txns):
    out = joins.broadcast_enrich(txns, {"Games": 0.1}, "category", "rate")
    assert out.count() == txns.count() and out.where("rate = 0.1").count() == 5
    assert joins.broadcast_enrich(txns, {}, "category", "rate").where("rate is null").count() == txns.count()


def test_trend_labels_and_ranks(spark, txns):
    dated = txns.withColumn("d", F.to_date("dt", "MM-dd-yyyy"))
    trended = windows.purchase_trend(dated.where("custid = 102"), ["custid"], ["d", "txnid"], "amt",
                                     [F.col("d")])
    labels = [r["trend"] for r in trended.orderBy("d", "txnid").collect()]
    assert labels == ["very first trans", "purchase increased", "no change", "purchase decreased",
                      "purchase increased"]
    ranked = windows.rank_rows(txns.where("txnid <= 5"), [], [F.desc("amt")], [F.asc("txnid")])
    got = {r["txnid"]: (r["rnk"], r["dense_rnk"]) for r in ranked.collect()}
    assert [got[i][0] for i in range(1, 6)] == [3, 1, 1, 5, 4]
    assert [got[i][1] for i in range(1, 6)] == [2, 1, 1, 4, 3]


def test_neighbours_match_lag_and_lead(spark):
    rnd = random.Random(7)
    rows = [(rnd.choice([1, 1, 1, 2, 3]), dt.date(2024, 1, 1) + dt.timedelta(days=rnd.randrange(6)), i,
             rnd.choice([None, 1.0, 2.0, 3.0])) for i in range(300)]
    df = spark.createDataFrame(rows, "k int, d date, id int, v double")
    got = windows.neighbours(df, ["k"], ["d", "id"], "v", [F.col("d"), F.floor(F.col("id") / 16)])
    w = Window.partitionBy("k").orderBy("d", "id")
    want = df.select("id", F.lag("v").over(w).alias("p"), F.lead("v").over(w).alias("n"),
                     F.lag(F.lit(1)).over(w).isNotNull().alias("hp"), F.lead(F.lit(1)).over(w).isNotNull().alias("hn"))
    a = {r["id"]: (r["prev_value"], r["next_value"], r["has_prev"], r["has_next"]) for r in got.collect()}
    b = {r["id"]: (r["p"], r["n"], r["hp"], r["hn"]) for r in want.collect()}
    assert a == b


def test_neighbours_cut_only_keys_with_segments(spark):
    """Key 1 is cut, key 2 is not, and null keys have no neighbours."""
    rows = [(k, i, None if i % 7 == 0 else float(i)) for k in (1, 2, None) for i in range(40)]
    df = spark.createDataFrame(rows, "k int, id int, v double").withColumn("part", F.when(F.col("k") == 1, F.struct(F.floor(F.col("id") / 6))))
    got = windows.neighbours(df, ["k"], ["id"], "v", "part")
    value = {(k, i): v for k, i, v in rows if k}
    assert sorted((r["k"], r["id"], r["prev_value"], r["next_value"], r["has_prev"], r["has_next"]) for r in got.collect()) == [
        (k, i, value.get((k, i - 1)), value.get((k, i + 1)), i > 0, i < 39) for k, i in sorted(value)]


def test_busy_keys_have_many_rows(spark, monkeypatch):
    monkeypatch.setattr(windows, "SORTED_AT_ONCE", 50)
    df = spark.createDataFrame([(k,) for k in [7] * 60 + [8] * 50 + [None] * 70 + list(range(100, 200))], "custid bigint")
    assert windows.busy_keys(df, "custid") == [7]
    assert windows.busy_keys(df.limit(0), "custid") == []


def test_sequence_number_is_gap_free_and_ordered(spark):
    """Ids above 1e12 whose neighbours a double could not tell apart next to a date, and many undated rows."""
    rnd = random.Random(3)
    base = 5 * 10**17
    rows = [(base + i, rnd.choice([None, None, 1, 2, 2, 2, 3, 40])) for i in range(3000)]
    df = spark.createDataFrame(rows, "id bigint, v int")
    out = windows.sequence_number(df.repartition(7), ["v", "id"])
    got = [(r["sno"], r["id"]) for r in out.orderBy("sno").collect()]
    expected = [i for i, _ in sorted(rows, key=lambda r: (r[1] is None, r[1] or 0, r[0]))]
    assert got == list(enumerate(expected, start=1))


def test_sequence_number_of_an_empty_table(spark):
    assert windows.sequence_number(spark.createDataFrame([], "id int"), ["id"]).collect() == []


@pytest.fixture()
def many_partitions(spark):
    """Keeps small sorted tables in several partitions, as large ones are."""
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    yield
    spark.conf.unset("spark.sql.adaptive.coalescePartitions.enabled")


@pytest.mark.parametrize("keys", [["g"], []])
def test_parallel_ranks_match_window_ranks(spark, many_partitions, keys):
    """One value holds half the rows and fills several partitions; some values and groups are null."""
    rnd = random.Random(5)
    rows = [(i, rnd.choice(["a", "a", "a", "a", "b", None]), rnd.choice([7.0, 7.0, 7.0, None, float(rnd.randrange(20)), float("nan")])) for i in range(600)]
    df = spark.createDataFrame(rows, "id int, g string, v double")
    got = windows.parallel_ranks(df, keys, "v", [F.desc("v"), F.asc("id")])
    assert windows.sorted_parts(df, [*keys, F.desc("v"), F.asc("id")]).where("v = 7").select("_part").distinct().count() > 2
    want = windows.rank_rows(df, keys, [F.desc("v")], [F.asc("id")])
    assert sorted(tuple(r) for r in got.select("id", "rn", "rnk", "dense_rnk").collect()) == \
        sorted(tuple(r) for r in want.select("id", "rn", "rnk", "dense_rnk").collect())


def test_top_n_and_nth_highest(spark):
    df = spark.createDataFrame([(1, "x", 5.0), (2, "x", 9.0), (3, "x", 9.0), (4, "x", 7.0), (5, "y", 1.0),
                                (6, None, 3.0), (7, None, 2.0)], "id int, g string, v double")
    top = windows.top_n_per_group(df, ["g"], [F.desc("v"), F.asc("id")], 2)
    assert sorted(r["id"] for r in top.collect()) == [2, 3, 5, 6, 7]
    second = windows.nth_highest(df, ["g"], "v", 2)
    assert sorted(r["id"] for r in second.collect()) == [4, 7]


def test_set_operations(spark):
    a = spark.createDataFrame([(1, None), (1, None), (2, "x")], "k int, s string")
    b = spark.createDataFrame([(1, None), (3, "y")], "k int, s string")
    assert sets.intersect_rows(a, b).count() == 1
    assert sets.except_rows(a, b).collect()[0]["k"] == 2
    assert sets.union_all(a, b).count() == 5 and sets.union_distinct(a, b).count() == 3
    c = spark.createDataFrame([(9,)], "k int")
    assert sets.union_by_name(a, c).where("k = 9 and s is null").count() == 1


def test_dates(spark):
    df = spark.createDataFrame([("2000-02-29", "2024-02-28"), ("2000-02-29", "2024-02-29"), ("1990-07-01", "2024-06-30"),
                                ("2023-02-30", "2024-06-30")], "dob string, as_of string")
    out = df.select(age_in_years(F.try_to_date("dob"), F.to_date("as_of")).alias("a"),
                    parse_date(F.col("dob"), ["yyyy-MM-dd", "dd-MM-yyyy"]).alias("d")).collect()
    assert [r["a"] for r in out] == [23, 24, 33, None]
    assert out[3]["d"] is None


def test_price_orders_rejects_negatives(spark):
    df = spark.createDataFrame([(1, 100.0), (2, 5000.0), (3, -4.0), (4, None)], "id int, amt double")
    priced, rejects = rules.price_orders(df, "amt", 0.1, 200)
    got = {r["id"]: (r["discount"], r["net_amt"]) for r in priced.collect()}
    assert got == {1: (10.0, 90.0), 2: (200.0, 4800.0)}
    assert [r["id"] for r in rejects.collect()] == [3]


def test_payroll(spark):
    df = spark.createDataFrame([(1, "A", 30000), (2, "A", None), (3, "B", 100)], "id int, dept string, sal int")
    got = {r["id"]: (r["bonus"], r["pay"], r["pf"]) for r in
           rules.run_payroll(df, "dept", "sal", 1000000, 0.1, 25000, 2000, 1000, 0.13).collect()}
    assert got[1] == (2000, 30000 + 2000 + 50000.0, pytest.approx(3900.0))
    assert got[2] == (None, None, None)
    assert got[3][1] == 100 + 1000 + 100000.0


def test_lift_marker_and_repeated_columns(spark):
    df = spark.createDataFrame([("t", "STATUS", "OK", "S1", "S1"), ("t", "temp", "1.5", "S1", "S2"),
                                ("t", None, "2", None, None)], "ts string, sensor string, value string, a string, a_b string")
    kept, conflicts = cleanse.drop_repeated_columns(df, {"a_b": "a"})
    assert conflicts.count() == 1 and "a_b" not in kept.columns
    lifted = cleanse.lift_marker(kept, "sensor", "value", "STATUS").collect()
    assert (lifted[0]["sensor"], lifted[0]["value"], lifted[0]["status"]) == (None, None, "OK")
    assert (lifted[1]["status"], lifted[2]["value"]) == (None, "2")


def test_expectations_and_schema_reports(spark, customers):
    checks = {r["check_name"]: (r["violations"], r["passed"]) for r in
              quality.check_expectations(spark, customers, ["custid", "custfname", "custlname", "custage", "custprofession"],
                                         {"custprofession": "Pilot"}).collect()}
    assert checks == {"column_set": (0, True), "no_duplicate_rows": (1, False), "no_pilot": (2, False)}
    report = quality.compare_schemas(spark, ["a", "b", "x"], ["a", "b", "c"]).collect()[0]
    assert (report["common"], report["extra"], report["missing"], report["valid"]) == (["a", "b"], ["x"], ["c"], False)
    headers = spark.createDataFrame([("f1", ["value", "stock", "incr", "maxrate", "stock"]), ("f2", ["stock", "cat"])],
                                    "source_file string, header array<string>")
    got = {r["source_file"]: (r["valid"], r["extra"], r["missing"]) for r in
           quality.header_report(headers, "header", ["stock", "value", "incr", "maxrate"]).collect()}
    assert got == {"f1": (True, [], []), "f2": (False, ["cat"], ["incr", "maxrate", "value"])}
    nulls = {r["column_name"]: r["null_rows"] for r in quality.null_counts(spark, customers, ["custid", "custlname"]).collect()}
    assert nulls == {"custid": 2, "custlname": 2}


def test_trailing_stats_match_a_plain_count(spark):
    """Ten seconds before each row, with ties, repeated rows, null keys and values, and times before 1970."""
    rnd = random.Random(2)
    rows = [(rnd.choice(["a", "b", None]), rnd.randrange(-40, 40), rnd.choice([None, 1.0, 2.5, 7.0])) for _ in range(300)]
    df = spark.createDataFrame(rows, "k string, t int, v double").withColumn("at", F.timestamp_seconds("t"))
    found = windows.trailing_stats(df, ["k"], "at", "v", 10).collect()
    assert sorted(map(str, rows)) == sorted(str((r["k"], r["t"], r["v"])) for r in found)
    for r in found:
        past = [v for k, t, v in rows if k == r["k"] and r["t"] - 10 <= t < r["t"] and v is not None]
        assert r["n"] == len(past)
        assert r["mean"] == (pytest.approx(statistics.mean(past)) if past else None)
        assert r["stddev"] == (pytest.approx(statistics.stdev(past), abs=1e-9) if len(past) > 1 else None)

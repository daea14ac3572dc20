"""Jobs over a few rows written by hand, with results worked out by hand. All names and texts are made up."""

from __future__ import annotations

import datetime as dt
import random

import pytest
from pyspark.sql import functions as F

from dataloom.operators.graphs import connected_components
from dataloom.plans import baskets, campaigns, identity, logs, purchases, retail, sensors

PATRONS = "custid bigint, custfname string, custlname string, custage int, custprofession string"
CRM = "custid bigint, firstname string, lastname string, city string, age int, createdt date, transactamt int, upddt date"
PURCHASES = "txnid bigint, dt string, custid bigint, amt double, category string, product string, city string, state string, spendby string"
LINES = "file_name string, line_no bigint, line string"
SENSORS = "ts string, prod_id string, station_id string, sensor string, value string, station_id_b string, prod_id_b string, part_id string"


@pytest.fixture()
def save(spark, tmp_path):
    def write(name, rows, schema):
        spark.createDataFrame(rows, schema).write.parquet(f"{tmp_path}/{name}.parquet")
        return str(tmp_path)
    return write


def version(custid, first, last, age, day, city="Here", amount=1):
    return (custid, first, last, city, age, dt.date(2024, 1, 1), amount, dt.date(2024, 1, day))


def purchase(txnid, custid, day, amt, product="p"):
    return (txnid, day, custid, amt, "c", product, "x", "y", "cash")


def test_identities_follow_chains_across_sources(spark, save):
    # crm 7 was Ann Oak, then Ann Elm; retail 3 is an Oak and retail 9 an Elm. Retail 4 has the number of a CRM customer.
    save("crm_customers", [version(7, " ann", "Oak", 30, 1), version(7, "Ann", "Elm", 31, 2), version(4, "Bo", "Fir", 50, 1)], CRM)
    base = save("patrons", [(3, "ANN\t", "oak", 30, "Pilot"), (9, "Ann", "Elm", 31, None), (9, "Ann", "Elm", 31, None), (4, "Cy", None, 9, None),
                            (5, "", "Elm", 31, None), (6, "", "Elm", 31, None), (None, "Ann", "Elm", 31, None), (8, "Ann", "Elm", None, None)], PATRONS)
    found = {(r[0], r[1]): tuple(r)[2:] for r in identity.customer_identity_groups(spark, base).collect()}
    ann = ("crm", 7, 3)
    assert found == {("crm", 7): ann, ("retail", 3): ann, ("retail", 9): ann, ("crm", 4): ("crm", 4, 1),
                     **{("retail", i): ("retail", i, 1) for i in (4, 5, 6, 8)}}
    assert {r["custid"]: r["in_crm"] for r in identity.patron_crm_match_report(spark, base).collect()} == {
        3: True, 9: True, 4: False, 5: False, 6: False, 8: False}
    save("purchases", [purchase(1, 3, "01-05-2024", 2.0), purchase(1, 3, "01-05-2024", 2.0), purchase(2, 9, "bad", None), purchase(3, 4, "bad", None),
                       purchase(4, 7, "01-06-2024", 5.0), purchase(5, None, "01-06-2024", 5.0)], PURCHASES)
    view = {(r["group_source"], r["group_custid"]): tuple(r)[2:] for r in identity.customer_single_view(spark, base).collect()}
    assert len(view) == 6
    assert view["crm", 7] == ([7], [3, 9], "Ann", "Elm", 31, "Here", "Pilot", 2, 2.0, dt.date(2024, 1, 5))
    assert view["crm", 4] == ([4], [], "Bo", "Fir", 50, "Here", None, 0, None, None)
    assert view["retail", 4] == ([], [4], "Cy", "na", 9, None, "prof not defined", 1, None, None)


def test_components_of_random_links(spark):
    rnd = random.Random(3)
    links = [(rnd.randrange(80), rnd.randrange(80)) for _ in range(50)] + [(100 + i, 101 + i) for i in range(30)] + [(5, 5), (None, 1)]
    group = {n: n for link in links for n in link if n is not None}
    for _ in group:
        for a, b in links:
            if a is not None:
                group[a] = group[b] = min(group[a], group[b])
    linked = {n for a, b in links if a != b and a is not None for n in (a, b)}
    found = connected_components(spark.createDataFrame(links, "a int, b int")).collect()
    assert sorted(map(tuple, found)) == sorted((n, group[n]) for n in linked)


@pytest.mark.parametrize("range_lines", [1, 3, 100])
def test_errors_take_the_trace_that_follows_them(spark, range_lines):
    lines = ["\tno entry", "2024-01-01 10:00:00 ERROR app - it - broke", "\tat one ", "\t\tat two", "", "\tnot mine", "2024-01-01 10:00:01 INFO a - ok",
             "\tnor mine", "x y  ERROR", "a b ERROR", "\tlast"]
    rows = [("f", i, line) for i, line in enumerate(lines, 1)] + [("g", 1, "\tother file"), ("g", 2, "a b ERROR c - ")]
    found = {(r["file_name"], r["line_no"]): r["trace"] for r in logs.error_entries(spark.createDataFrame(rows, LINES), range_lines).collect()}
    assert found == {("f", 2): ["at one", "at two"], ("f", 10): ["last"], ("g", 2): []}


def test_error_fields(spark, save):
    base = save("log_lines", [("f", 1, "2024-01-01 10:00:00 ERROR app - it - broke"), ("f", 2, "a b ERROR"), ("f", 3, "2024-13-01 10:00:00 ERROR  - ")], LINES)
    found = {r["line_no"]: tuple(r)[2:] for r in logs.log_error_entries(spark, base).collect()}
    assert found == {1: (dt.datetime(2024, 1, 1, 10), "app", "it - broke", []), 2: (None, None, None, []), 3: (None, "", "", [])}


def test_bills_cap_the_offer_once(spark, save):
    rows = [purchase(1, 1, "01-05-2024", 400.0), purchase(1, 1, "01-05-2024", 400.0), purchase(2, 1, "01-05-2024", 200.0), purchase(3, 1, "01-06-2024", 0.0),
            purchase(4, None, "01-05-2024", 1.0), purchase(5, 1, "13-05-2024", 1.0), purchase(6, 1, "01-05-2024", -1.0), purchase(7, 1, "01-05-2024", None),
            purchase(8, 1, "01-05-2024", float("nan"))]
    bills, rejected = baskets.bill_purchases(spark.createDataFrame(rows, PURCHASES))
    found = {r["purchase_date"].day: tuple(r)[2:] for r in bills.collect()}
    assert found == {5: (2, 600.0, 50.0, pytest.approx(99.0), pytest.approx(649.0)), 6: (1, 0.0, 0.0, 0.0, 0.0)}
    assert sorted(r["txnid"] for r in rejected.collect()) == [4, 5, 6, 7, 8]


def test_pairs_of_products(spark, save):
    rows = [purchase(1, 1, "01-05-2024", 1.0, "a"), purchase(2, 1, "01-05-2024", 1.0, "b"), purchase(3, 1, "01-05-2024", 1.0, "b"),
            purchase(4, 2, "01-05-2024", 1.0, "a"), purchase(5, 2, "01-06-2024", 1.0, "b"), purchase(6, 3, "01-06-2024", None, "b"),
            purchase(7, 3, "01-06-2024", 1.0, "a"), purchase(8, None, "01-06-2024", 1.0, "z"), purchase(9, 3, "", 1.0, "z")]
    found = baskets.products_bought_together(spark, save("purchases", rows, PURCHASES)).collect()
    assert [tuple(r) for r in found] == [("a", "b", 2, pytest.approx(2 * 4 / (3 * 3)))]


def test_cohorts_keep_months_without_purchases(spark, save):
    rows = [purchase(1, 1, "11-05-2023", 1.0), purchase(2, 1, "01-05-2024", 1.0), purchase(3, 2, "11-30-2023", 1.0), purchase(4, 3, "01-01-2024", 1.0)]
    found = baskets.customer_cohort_retention(spark, save("purchases", rows, PURCHASES)).collect()
    assert sorted(map(tuple, found)) == [(dt.date(2023, 11, 1), 0, 2, 2, 1.0), (dt.date(2023, 11, 1), 1, 2, 0, 0.0), (dt.date(2023, 11, 1), 2, 2, 1, 0.5),
                                         (dt.date(2024, 1, 1), 0, 1, 1, 1.0)]


def test_parts_keep_their_status_everywhere(spark, save):
    def reading(part, station, sensor, value):
        return ("2024-01-01 00:00:00", "p", station, sensor, value, station, "p", part)

    rows = [reading("1", "s", "heat", "1.5"), reading("1", "t", "STATUS", "OK"), reading("1", "t", "STATUS", "NOK"), reading("2", "s", "heat", "2"),
            reading("2", "s", "heat", "4"), reading("2", "s", "STATUS", "OK"), reading("3", "s", "heat", "5"), reading("3", "s", "STATUS", "ok"),
            reading("2", "s", "heat", "warm")]
    found = sensors.sensor_failure_profile(spark, save("sensor_readings", rows, SENSORS)).collect()
    assert {tuple(r) for r in found} == {("s", "heat", "NOK", 1, 1, 1.5, 1.5, 1.5), ("s", "heat", "OK", 1, 2, 3.0, 2.0, 4.0), ("s", "heat", None, 1, 1, 5.0, 5.0, 5.0)}


def test_customer_files_set_bad_records_aside(spark, tmp_path):
    path = tmp_path / "in.csv"
    path.write_text('1,"Oak, ""Al""\nB ",30,"Pilot"\nten,"Elm, Cy",31,\n2,"Fir, Di"\n3,"Yew, \\",32,""\n4,"Ash, Ed",33,Cook,x\n')
    found = retail.load_customer_file(spark, str(path), f"{tmp_path}/rejected")
    assert sorted(map(tuple, found.collect())) == [(1, 'Oak, "Al"\nB ', 30, "Pilot"), (3, "Yew, \\", 32, None)]
    assert sorted(r[0] for r in spark.read.parquet(f"{tmp_path}/rejected").collect()) == ['2,"Fir, Di"', '4,"Ash, Ed",33,Cook,x', 'ten,"Elm, Cy",31,']
    with pytest.raises(Exception, match="malformed record"):
        retail.load_customer_file(spark, str(path), "unused", strict=True).collect()


def test_cleansed_customers_keep_the_preferred_row(spark, save):
    base = save("patrons", [(1, "A", None, 12, "Therapist"), (1, "A", "B", None, "Cook"), (2, "C", "D", 18, None), (2, "C", "D", 18, "Musician"), (None, "E", "F", 1, "x"),
                            (3, "G", "H", None, "na")], PATRONS.replace("custage int", "custage smallint"))
    found = sorted(map(tuple, retail.retail_customer_cleansed(spark, base).collect()))
    assert found == [(1, "A", "na", 12, "Physician", "Children", "Retail"), (2, "C", "D", 18, "Music Director", "Teen", "Retail"),
                     (3, "G", "H", None, "prof not defined", None, "Retail")]


def test_margins_use_known_costs(spark, save):
    save("sale_costs", [(1, 4.0), (2, None), (3, -2.0), (9, 1.0)], "txnid bigint, cost double")
    base = save("purchases", [purchase(1, 1, "", 30.0), purchase(1, 1, "", 30.0), purchase(2, 1, "", 5.0), purchase(3, 1, "", -3.0), purchase(4, 1, "", 9.0)], PURCHASES)
    assert [tuple(r) for r in purchases.sale_margin_report(spark, base).collect()] == [("c", 2, 2.0, 27.0, 25.0, 1, 1)]


def test_segments_of_few_distinct_customers(spark, save):
    """With fewer distinct points than segments each point is one; equal customers share it, and the highest spend comes first."""
    rows = [purchase(1, 1, "01-10-2024", 5.0), purchase(1, 1, "01-10-2024", 5.0), purchase(2, 2, "01-10-2024", 5.0), purchase(3, 3, "01-01-2024", 70.0),
            purchase(4, 4, "01-10-2024", -3.0), purchase(5, 5, "01-10-2024", None), purchase(6, None, "01-10-2024", 9.0), purchase(7, 6, "bad", 9.0)]
    found = [tuple(r) for r in campaigns.customer_segments(spark, save("purchases", rows, PURCHASES)).orderBy("custid").collect()]
    assert found == [(1, 0, 1, 5.0, 2), (2, 0, 1, 5.0, 2), (3, 9, 1, 70.0, 1), (4, 0, 1, 0.0, 3), (5, 0, 1, 0.0, 3)]
    empty = spark.createDataFrame([], PURCHASES)
    assert campaigns.segment_customers(campaigns.customer_points(empty)).count() == 0


def test_segments_tell_clear_groups_apart(spark):
    rnd = random.Random(5)
    centres = [(0, 0, 0), (9, 0, 0), (0, 9, 0), (0, 0, 9), (9, 9, 9)]
    rows = [(i, float(i % 5), *(c + rnd.random() for c in centres[i % 5])) for i in range(200)]
    points = spark.createDataFrame(rows, "custid int, spend double, x double, y double, z double")
    assert all(r["segment"] == 5 - r["custid"] % 5 for r in campaigns.segment_customers(points).collect())


def test_forecast_learns_from_earlier_months_only(spark):
    """Regular buyers score higher than idle ones, and nothing in the month or after it changes a score."""
    past = [(f"{m:02d}-05-2024", c) for c in range(20) for m in range(1, 12) if c < 10 or (m + c) % 5 == 0]
    later = [("12-01-2024", 3), ("12-31-2024", 15), ("12-09-2024", 99), ("01-01-2025", 4)]

    def forecast(days):
        rows = [purchase(i, c, day, 1.0) for i, (day, c) in enumerate(days)]
        return {r["custid"]: (round(r["score"], 9), r["active"]) for r in campaigns.forecast_activity(spark.createDataFrame(rows, PURCHASES), "2024-12").collect()}

    found, before = forecast(past + later), forecast(past)
    assert set(found) == set(range(20)) and {c for c, (_, active) in found.items() if active} == {3, 15}
    assert {c: s for c, (s, _) in found.items()} == {c: s for c, (s, _) in before.items()}
    assert min(found[c][0] for c in range(10)) > max(found[c][0] for c in range(10, 20))
    assert forecast([("11-05-2024", 1), ("12-05-2024", 1)]) == {1: (0.5, True)}  # no month to learn from
    assert forecast([]) == {}

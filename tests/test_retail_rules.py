"""Retail customer rules on tables built here (made-up people), checked against their SQL."""

from __future__ import annotations

import tempfile

from dataloom.plans import common, retail
from tests.conftest import assert_same_rows, duck_over

PATRONS = "custid bigint, custfname string, custlname string, custage smallint, custprofession string"
# Made-up customers: padded and re-cased names, a tab, a three-member group, nulls, band edges.
ROWS = [
    (1, " Ann", "Lee ", 40, "Therapist"), (2, "ann", "LEE", 40, None), (3, "ANN\t", "lee", 40, "Musician"),
    (3, "Ann", "Lee", 41, "na"), (4, "Bo", None, 12, "Pilot"), (5, None, "Kim", 13, "Pilot"),
    (6, "Cy", "Ng", None, "Writer"), (6, "Cy", "Ng", 18, "Writer"), (None, "Dee", "Orr", 19, None),
    (7, "Eve", "Poe", 19, "Pilot"), (7, "Eve", "Poe", 19, "Pilot"),
]


def _tables(spark):
    folder = tempfile.mkdtemp(prefix="dataloom-retail-")
    spark.createDataFrame(ROWS, PATRONS).write.parquet(f"{folder}/patrons.parquet")
    return folder


def test_possible_duplicates_link_each_member_to_the_group(spark):
    folder = _tables(spark)
    got = retail.patron_possible_duplicates(spark, folder)
    rows = sorted((r["custid_a"], r["custid_b"]) for r in got.collect())
    assert rows == [(1, 2), (1, 3)]
    assert_same_rows(got.collect(), duck_over(folder).sql(retail.PATRON_POSSIBLE_DUPLICATES_SQL).fetchall())


def test_cleansing_rules(spark):
    folder = _tables(spark)
    got = {r["custid"]: r for r in common.cleanse_customers(spark.read.parquet(f"{folder}/patrons.parquet")).collect()}
    assert sorted(got) == [1, 2, 3, 4, 5, 6, 7]
    assert got[3]["custage"] == 41 and got[3]["custprofession"] == "prof not defined"
    assert got[1]["custprofession"] == "Physician" and got[2]["custprofession"] == "prof not defined"
    assert got[4]["custlname"] == "na" and got[4]["agegroup"] == "Children"
    assert got[5]["agegroup"] == "Teen" and got[6]["custage"] == 18 and got[7]["agegroup"] == "Adults"
    assert {r["srcsystem"] for r in got.values()} == {"Retail"}
    expected = duck_over(folder).sql(common.CLEANSED_CUSTOMERS_SQL).fetchall()
    assert_same_rows([tuple(r) for r in got.values()], expected)

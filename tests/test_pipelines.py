"""End-to-end pipelines on the smallest tables and on rows built here."""

from __future__ import annotations

import glob
import os
import tempfile

import pytest
from pyspark.sql import functions as F

from dataloom.operators.quality import QualityGateError
from dataloom.plans import  media, profiles, purchases, quotes, sensors
from dataloom.plans.common import table
from tests.conftest import data_root


@pytest.fixture(scope="module")
def tiny() -> str:
    return os.path.join(data_root(), "sf0.001")


@pytest.fixture()
def out_dir() -> str:
    return tempfile.mkdtemp(prefix="dataloom-pipe-")


def test_profile_pipeline_counts_every_user(spark, tiny):
    docs = table(spark, tiny, "profile_docs")
    out = profiles.profile_pipeline(docs, "2024-06-30")
    elements = docs.select(F.sum(F.size("results"))).collect()[0][0]
    assert out["users"].count() == elements
    assert out["by_gender"].agg(F.sum("users")).collect()[0][0] == elements
    assert out["users"].where(F.col("cell").isNotNull() & ~F.col("cell").rlike(r"^\d{3}-\d{3}-\d{4}$")).count() == 0


def test_sensor_pipeline(spark, tiny):
    raw = table(spark, tiny, "sensor_readings")
    out = sensors.sensor_pipeline(raw)
    readings = out["readings"]
    assert readings.count() <= raw.count()
    assert readings.where(F.col("part_id").isNull() | F.col("ts").isNull()).count() == 0
    assert readings.where(F.col("status").isNotNull() & (F.col("value").isNotNull() | F.col("sensor").isNotNull())).count() == 0
    lost = {r["prod_id"] for r in out["lost"].collect()}
    assert not lost & {r["prod_id"] for r in readings.select("prod_id").distinct().collect()}


def test_media_pipeline_export_is_one_sorted_file(spark, tiny, out_dir):
    stats = media.media_pipeline(table(spark, tiny, "video_log"), out_dir)
    files = glob.glob(f"{out_dir}/videos_export/part-*")
    assert len(files) == 1
    with open(files[0]) as fh:
        durations = [line.split("|")[1] for line in fh.read().splitlines()]
    known = [int(d) for d in durations if d.isdigit()]
    assert known == sorted(known)
    assert stats.agg(F.sum("videos")).collect()[0][0] == len(durations)


def test_curation_pipeline(spark, tiny):
    spark.sql("CREATE DATABASE IF NOT EXISTS curation_test")
    served = quotes.curation_pipeline(spark, table(spark, tiny, "quote_lines"), "2024-06-30",
                                      "curation_test.curated", "curation_test.served")
    assert served.count() == served.distinct().count()
    assert served.na.drop().count() == served.count()
    assert "stock" in spark.table("curation_test.curated").columns


def test_month_publish_rerun_and_partial_reload(spark, tiny, out_dir):
    from dataloom.plans import purchases
    load = purchases.month_load(table(spark, tiny, "purchases"))
    path = f"{out_dir}/months"
    first = sorted(map(tuple, purchases.publish_months(spark, load, path).collect()), key=str)
    again = sorted(map(tuple, purchases.publish_months(spark, load, path).collect()), key=str)
    assert first == again
    june = load.where(F.col("purchase_month") == "2024-06").limit(1)
    after = purchases.publish_months(spark, june, path)
    assert after.where(F.col("purchase_month") == "2024-06").count() == 1
    assert after.where(F.col("purchase_month") != "2024-06").count() == \
        load.where(F.col("purchase_month") != "2024-06").count()


def test_load_with_nulls_in_required_columns_writes_nothing(spark, out_dir):
    schema = "txnid long, dt string, custid long, amt double"
    good, bad = [(1, "01-02-2024", 7, 5.0)], [(2, None, 7, 5.0)]
    with pytest.raises(QualityGateError):
        purchases.load_complete_purchases(spark.createDataFrame(good + bad, schema), f"{out_dir}/refused")
    assert not os.path.exists(f"{out_dir}/refused")
    purchases.load_complete_purchases(spark.createDataFrame(good, schema), f"{out_dir}/loaded")
    assert spark.read.parquet(f"{out_dir}/loaded").count() == 1


def test_purchase_trend_compares_with_the_previous_purchase(spark, out_dir):
    rows = [(5, "01-03-2024", 1, 8.0), (1, "01-02-2024", 1, 9.0), (2, "01-02-2024", 1, 9.0), (3, "01-02-2024", 1, None),
            (4, "01-03-2024", 1, 7.0), (6, "01-04-2024", 1, 2.5), (9, "12-31-2023", 2, 1.0), (10, "01-01-2024", None, 1.0)]
    table_rows = spark.createDataFrame(rows, "txnid long, dt string, custid long, amt double")
    for name in ("category", "product", "city", "state", "spendby"):
        table_rows = table_rows.withColumn(name, F.lit("x"))
    table_rows.write.parquet(f"{out_dir}/purchases.parquet")
    got = {r["txnid"]: r["trend"] for r in purchases.purchase_trend(spark, out_dir).collect()}
    assert got == {1: "very first trans", 2: "no change", 3: None, 4: None, 5: "purchase increased", 6: "purchase decreased",
                   9: "very first trans"}

"""Projections, conformance, text and date expressions, keyed sampling and UDF helpers on built rows."""

from __future__ import annotations

from pyspark.sql import functions as F
from pyspark.sql import types as T

from dataloom.functions.dates import add_audit_columns, date_offsets, format_date
from dataloom.functions.nested import explode_array, flatten_structs
from dataloom.operators import cleanse, columns, rules


def test_trim_and_blank_handling(spark):
    df = spark.createDataFrame([(" a\t", ""), ("\tb ", None)], "x string, y string")
    assert [r["x"] for r in cleanse.trim_columns(df).collect()] == ["a", "b"]
    assert [r["y"] for r in cleanse.blank_to_null(df).collect()] == [None, None]
    assert cleanse.require_keys(df, ["y"]).count() == 0


def test_munge_fills_then_recodes(spark):
    df = spark.createDataFrame([(1, None), (2, "Therapist"), (None, "x")], "k int, p string")
    out = cleanse.munge(df, drop=["k"], fill={"p": "na"}, replace={"na": "none", "Therapist": "Physician"},
                        replace_subset=["p"])
    assert sorted(r["p"] for r in out.collect()) == ["Physician", "none"]


def test_conform_and_projections(spark):
    df = spark.createDataFrame([("12", "x", "3.5"), ("abc", "y", None)], "a string, b string, c string")
    conformed = columns.conform(df, "id int, name string, amount double, missing date", {"id": "a", "name": "b",
                                                                                         "amount": "c"})
    assert [tuple(r) for r in conformed.collect()] == [(12, "x", 3.5, None), (None, "y", None, None)]
    assert columns.rename_columns(df, {"a": "z", "absent": "q"}).columns == ["z", "b", "c"]
    assert columns.select_by_type(conformed, [T.IntegerType, T.DoubleType]).columns == ["id", "amount"]
    tagged = columns.standardize(df, "Retail", {"a": "id"}, drop=["c"])
    assert tagged.columns == ["id", "b", "srcsystem"]
    rule = columns.classify([(F.col("a") == "12", "twelve"), (F.col("b") == "y", "why")], "other")
    assert [r[0] for r in df.select(rule).collect()] == ["twelve", "why"]
    assert columns.filter_text(df, "b", "X", "equals", ignore_case=True).count() == 1


def test_dates_and_audit(spark):
    df = spark.createDataFrame([("2024-03-01 00:05:00",)], "ts string").select(F.to_timestamp("ts").alias("ts"))
    assert df.select(format_date(F.col("ts"))).collect()[0][0] == "2024-03-01 00:05:00"
    audit = df.select(*[c.alias(n) for n, c in add_audit_columns("2024-06-30", "2024-06-30 01:00:00").items()])
    assert str(audit.collect()[0]["load_date"]) == "2024-06-30"
    d = spark.createDataFrame([("2024-01-31",)], "d string").select(F.to_date("d").alias("d"))
    offs = d.select(*[c.alias(n) for n, c in date_offsets(F.col("d"), 30, F.to_date(F.lit("2024-03-31"))).items()])
    r = offs.collect()[0]
    assert str(r["plus_days"]) == "2024-03-01" and r["days_elapsed"] == 60 and r["months_elapsed"] == 2.0


def test_nested_helpers(spark):
    df = spark.createDataFrame([(1, [{"a": {"b": "x"}}, {"a": {"b": "y"}}]), (2, []), (3, None)],
                               "id int, items array<struct<a:struct<b:string>>>")
    flat = flatten_structs(explode_array(df, "items", "it"), {"b": "it.a.b"}, keep=("id",))
    assert sorted(tuple(r) for r in flat.collect()) == [(1, "x"), (1, "y")]


def test_rate_card_and_instalments(spark):
    df = spark.createDataFrame([(1, "Games", 100.0), (2, None, 10.0), (3, "Other", 1.0)], "id int, category string, amt double")
    card = rules.rate_card(spark, {"Games": 0.05})
    fees = {r["id"]: (r["rate"], r["fee"]) for r in rules.apply_rate_card(df, card, "category", "amt", 0.03).collect()}
    assert fees == {1: (0.05, 5.0), 2: (0.03, 0.3), 3: (0.03, 0.03)}
    quotes = rules.quote_instalments(df.where("id = 1"), "amt", [24, 60]).collect()
    assert sorted((r["tenure_months"], round(r["instalment"], 4), r["down_payment"]) for r in quotes) == \
        [(24, 4.1667, 50.0), (60, 1.6667, 50.0)]
    assert [r[0] for r in df.select(rules.adjust_amount(F.col("amt"), 1.0, 2.0, F.col("id") == 1)).collect()] == \
        [201.0, 10.0, 1.0]

"""Sources, framing and sinks: round trips, reject handling, partition replacement, tables, JDBC."""

from __future__ import annotations

import os
import tempfile

import pytest
from pyspark.sql import functions as F
from dataloom.sources import files as sources

SCHEMA = "id int, custfname string, custlname string, custage smallint, custprofession string"
# Invented customer extract: copies, a null id, an all-null row, a short row, a word as id, a trailer.
DIRTY_CSV = """101,Ada,Moss,12,
102,Ben,Hale,13,Pilot
102,Ben,Hale,13,Pilot
103,Cy,Reed,18,Therapist
103,Dee,Voss,44,Musician
104,Eli,,19,Writer
,Fay,Orr,70,
,,,,
105,Gus,Pike,25
abc,Hal,Quinn,40,Pilot
end of extract
"""


@pytest.fixture()
def scratch():
    return tempfile.mkdtemp(prefix="dataloom-io-")


@pytest.fixture()
def dirty_path(scratch):
    path = os.path.join(scratch, "customers.csv")
    with open(path, "w") as fh:
        fh.write(DIRTY_CSV)
    return path


def test_read_policies(spark, dirty_path):
    assert sources.read_with_policy(spark, dirty_path, SCHEMA, "permissive").count() == 11
    kept = sources.read_with_policy(spark, dirty_path, SCHEMA, "dropmalformed")
    assert kept.count() == 8
    assert kept.select("id").count() == 8
    with pytest.raises(Exception):
        sources.read_with_policy(spark, dirty_path, SCHEMA, "failfast").collect()


def test_quarantine_keeps_raw_text(spark, dirty_path):
    clean, rejects = sources.quarantine(spark, dirty_path, SCHEMA)
    assert clean.count() == 8
    raw = sorted(r[sources.CORRUPT_COLUMN] for r in rejects.collect())
    assert raw == ["105,Gus,Pike,25", "abc,Hal,Quinn,40,Pilot", "end of extract"]
    assert clean.count() + rejects.count() == 11


def test_read_evolving_widens_and_aligns(spark, scratch):
    a = os.path.join(scratch, "a")
    b = os.path.join(scratch, "b")
    spark.createDataFrame([(1, "x")], "v int, s string").write.parquet(a)
    spark.createDataFrame([(2.5, 7)], "v double, extra int").write.parquet(b)
    out = sources.read_evolving(spark, [a, b])
    assert dict(out.dtypes) == {"v": "double", "s": "string", "extra": "int"}
    assert out.count() == 2


def test_read_source_rejects_unknown_format(spark, dirty_path):
    with pytest.raises(ValueError):
        sources.read_source(spark, "xml", dirty_path)
    df = sources.read_source(spark, "csv", dirty_path, schema=SCHEMA, mode="permissive")
    assert df.count() == 11


def test_query_files(spark, scratch):
    path = os.path.join(scratch, "q")
    spark.range(5).write.parquet(path)
    assert sources.query_files(spark, "parquet", path, "SELECT count(*) AS n FROM src").collect()[0]["n"] == 5


def test_file_readers(spark, scratch):
    os.makedirs(os.path.join(scratch, "tree", "a", "b"))
    with open(os.path.join(scratch, "tree", "a", "one.csv"), "w") as fh:
        fh.write("k,v\n1,x\n")
    with open(os.path.join(scratch, "tree", "a", "b", "two.csv"), "w") as fh:
        fh.write("k,v\n2,y\n")
    with open(os.path.join(scratch, "tree", "a", "b", "skip.txt"), "w") as fh:
        fh.write("not,csv\n")
    tree = sources.read_file_tree(spark, os.path.join(scratch, "tree"), "csv", glob="*.csv", header="true")
    assert sorted(r["k"] for r in tree.collect()) == ["1", "2"]
    inferred = sources.read_inferred(spark, os.path.join(scratch, "tree", "a", "one.csv"))
    assert dict(inferred.dtypes)["k"] == "int"
    typed = sources.read_typed(spark, os.path.join(scratch, "tree", "a", "one.csv"), [("k", "bigint"), ("v", "string")],
                               header=True)
    assert typed.collect()[0]["k"] == 1
    named = sources.read_delimited(spark, os.path.join(scratch, "tree", "a", "one.csv"), names=["a", "b"])
    assert named.columns == ["a", "b"] and named.count() == 2
    lines = sources.read_lines(spark, os.path.join(scratch, "tree", "a", "one.csv"), sep=",", with_file=True)
    assert lines.collect()[1]["fields"] == ["1", "x"]
    path = os.path.join(scratch, "events.json")
    with open(path, "w") as fh:
        fh.write('{"id": 1, "tags": ["a"]}\n{"id": 2}\n')
    assert sources.read_json_lines(spark, path, "id int, tags array<string>").where("tags is null").count() == 1
    doc = os.path.join(scratch, "doc.json")
    with open(doc, "w") as fh:
        fh.write('{\n "results": [\n  {"name": {"first": "A"}},\n  {"name": {"first": "B"}}\n ]\n}\n')
    docs = sources.read_json_documents(spark, doc, "results array<struct<name:struct<first:string>>>")
    assert docs.select(F.explode("results")).count() == 2


def test_quoted_fields_under_every_policy(spark, tmp_path):
    path = tmp_path / "quoted.csv"
    path.write_text('1,"Smith, Ann",30\n2,"Lee",31\n3,Short\n4,Poe,old\n')
    schema = "id int, name string, age int"
    good = [(1, "Smith, Ann", 30), (2, "Lee", 31)]
    rows = [tuple(r) for r in sources.read_with_policy(spark, str(path), schema, "permissive").orderBy("id").collect()]
    assert rows == [*good, (3, "Short", None), (4, "Poe", None)]
    assert sorted(map(tuple, sources.read_with_policy(spark, str(path), schema, "dropmalformed").collect())) == good
    with pytest.raises(Exception, match="malformed record"):
        sources.read_with_policy(spark, str(path), schema, "failfast").collect()
    clean, rejects = sources.quarantine(spark, str(path), schema)
    assert sorted(map(tuple, clean.collect())) == good
    assert sorted(r[sources.CORRUPT_COLUMN] for r in rejects.collect()) == ["3,Short", "4,Poe,old"]


def test_quotes_breaks_and_backslashes_in_fields(spark, tmp_path):
    path = tmp_path / "odd.csv"
    many = '""' * 10_000
    path.write_text('1,"a ""b"", c",30\n2,"two\nlines",31\n3,back\\slash,32\n4,"back\\",33\n' f'5,"{many}",34\n' '6,"bad\nrecord"\n')
    clean, rejects = sources.quarantine(spark, str(path), "id int, name string, age int")
    assert sorted(map(tuple, clean.collect())) == [(1, 'a "b", c', 30), (2, "two\nlines", 31), (3, "back\\slash", 32), (4, "back\\", 33),
                                                   (5, '"' * 10_000, 34)]
    assert [r[0] for r in rejects.collect()] == ['6,"bad\nrecord"']
    assert clean.select("age").count() == 5 and rejects.count() == 1
    with pytest.raises(Exception, match="malformed record"):
        sources.read_with_policy(spark, str(path), "id int, name string, age int", "failfast").select("id").count()


def test_sql_over_files_may_name_the_alias_in_text(spark, tmp_path):
    spark.range(3).write.parquet(str(tmp_path / "t"))
    assert sources.query_files(spark, "parquet", str(tmp_path / "t"), "select 'src' as a, count(*) as n from src").first() == ("src", 3)


def test_amounts_round_half_up(spark):
    from dataloom.functions.dates import format_amount
    assert spark.sql("select 0.125D as x").select(format_amount(F.col("x"))).first()[0] == "0.13"

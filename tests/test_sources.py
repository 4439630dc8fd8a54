"""Scans and sinks: round trips on small hand-made rows with awkward values."""

import datetime
import os

import pytest
from pyspark.errors import AnalysisException
from pyspark.sql import functions as F

from tabprep.operators import relational
from tabprep.plans import orders
from tabprep.sources import files, records, releases

SCHEMA = "id string, note string, n int, at timestamp_ntz"
ROWS = [
    (" a ", "x/y & z", 1, datetime.datetime(2024, 1, 2, 3, 4, 5, 123456)),
    ("b", "", None, None),
    ("c", None, 3, datetime.datetime(2023, 12, 31, 23, 59, 59, 1)),
    ("c", None, 3, datetime.datetime(2023, 12, 31, 23, 59, 59, 1)),
    ("d", 'quote " and, comma', -4, datetime.datetime(2024, 2, 29)),
]


def test_csv_round_trip_and_write_modes(spark, tmp_path):
    df = spark.createDataFrame(ROWS, SCHEMA)
    path = str(tmp_path / "csv")
    back = orders.csv_roundtrip(df, path, mode="overwrite")
    assert sorted(map(tuple, back.collect()), key=str) == sorted(ROWS, key=str)
    again = orders.csv_roundtrip(df, path, mode="overwrite")
    assert again.count() == len(ROWS)
    before = sorted(os.listdir(path))
    with pytest.raises(AnalysisException):
        files.write_csv(df, path, mode="error")
    assert sorted(os.listdir(path)) == before


def test_staged_parquet_merges_schemas(spark, tmp_path):
    df = spark.createDataFrame([(1, "a", 2.5), (2, None, None)], "k int, s string, x double")
    path = str(tmp_path / "stage")
    files.write_parquet(df, path, mode="overwrite")
    files.write_parquet(df.drop("x"), path, mode="append")
    out = files.scan_parquet(spark, path).select("k", "s", "x")
    assert sorted(map(tuple, out.collect()), key=str) == sorted([(1, "a", 2.5), (2, None, None), (1, "a", None), (2, None, None)], key=str)


def test_json_reader_keeps_back_to_back_objects(spark, tmp_path):
    from tabprep.plans.cars import LISTING_SCHEMA

    folder = tmp_path / "json"
    folder.mkdir()
    (folder / "a.json").write_text('{"car_model": "800", "price": 1.5}\n{"car_model": "x y", "year_of_manufacture": 2001}\n')
    (folder / "b.json").write_text('{\n  "car_model": "p"\n}{\n  "car_model": "q", "fuel": "D"\n}\n')
    (folder / "c.json").write_text("")
    (folder / "d.json").write_text('{"car_model": "m1"}{"car_model": "m2"}\n{"car_model": "m3"}\n')
    out = files.scan_json(spark, f"{folder}/*.json", LISTING_SCHEMA, file_name=True)
    got = sorted((r.file_name, r.car_model, r.year_of_manufacture, r.price, r.fuel) for r in out.collect())
    assert got == [
        ("a.json", "800", None, 1.5, None),
        ("a.json", "x y", 2001, None, None),
        ("b.json", "p", None, None, None),
        ("b.json", "q", None, None, "D"),
        ("d.json", "m1", None, None, None),
        ("d.json", "m2", None, None, None),
        ("d.json", "m3", None, None, None),
    ]


def test_text_reader_keeps_lines_whole(spark, tmp_path):
    folder = tmp_path / "text"
    folder.mkdir()
    (folder / "t.txt").write_text("a b \t\n\nlast", encoding="utf-8")
    out = files.scan_text(spark, str(folder), file_name=True)
    assert [r.value for r in out.collect()] == ["a b \t", "", "last"]


def test_key_lookups_return_all_matches_in_order(spark):
    df = spark.createDataFrame([("C1", "o3", 3), ("C1", "o1", 1), ("C2", "o2", 2), ("C1", "o2", 2)], "c string, o string, d int")
    assert [r.o for r in relational.key_lookup(df, "c", "C1", "o").collect()] == ["o1", "o2", "o3"]
    assert [r.o for r in relational.key_range_lookup(df, "c", "C1", "d", 2, 3).collect()] == ["o2", "o3"]


def test_csv_with_doubled_quotes_and_reordered_columns(spark, tmp_path):
    from tabprep.plans.cars import LISTING_SCHEMA

    folder = tmp_path / "csv"
    folder.mkdir()
    (folder / "a.csv").write_text('car_model,year_of_manufacture,price,fuel\n"say ""a"", b",2001,1.5,Petrol\n')
    (folder / "b.csv").write_text("fuel,price,car_model,year_of_manufacture\nDiesel,,x,1999\n")
    rows = files.ingest_folder(spark, str(folder), LISTING_SCHEMA).orderBy("file_name").collect()
    assert [(r.car_model, r.year_of_manufacture, r.price, r.fuel) for r in rows] == [('say "a", b', 2001, 1.5, "Petrol"), ("x", 1999, None, "Diesel")]
    assert files.scan_csv(spark, f"{folder}/a.csv").first().car_model == 'say "a", b'


def test_sampled_rows_do_not_depend_on_file_splits(spark, tmp_path):
    from tabprep.plans import flights

    source = spark.range(4000).withColumnRenamed("id", "flight_id")
    files.write_csv(source.repartition(2), str(tmp_path / "few"))
    files.write_csv(source.repartition(9), str(tmp_path / "many"))
    few, many = (flights.sample_export(spark, str(tmp_path / n), str(tmp_path / f"{n}-out"), 0.1) for n in ("few", "many"))
    assert {r[0] for r in few.collect()} == {r[0] for r in many.collect()} and few.count() > 300


def test_json_objects_survive_damage_and_text_that_looks_like_a_boundary(spark, tmp_path):
    from tabprep.plans.cars import LISTING_SCHEMA

    folder = tmp_path / "json"
    folder.mkdir()
    # objects damaged on purpose for this test
    (folder / "a.json").write_text('{"car_model": "a} {b", "price": 1}\n{"car_model": "lost", "price": }\n{"car_model": "x"\n{"car_model": "y"}\n')
    (folder / "b.json").write_text('{\n  "car_model": "p, {q",\n  "price": 2\n}\n\n{\n  "car_model": "r \\" }{ s"\n}{"car_model": "t"}  {\r\n"fuel": "D"}')
    (folder / "c.json").write_text('[{"car_model": "m1"},\n {"car_model": "m2"}]\n[]\n')
    out = files.scan_json(spark, f"{folder}/*.json", LISTING_SCHEMA, file_name=True, with_position=True, damaged="bad")
    got = [(r.file_name, r.car_model, r.fuel, r.bad) for r in out.orderBy("file_name", "_block", "_row", "_part").collect()]
    assert got == [
        ("a.json", "a} {b", None, None),
        ("a.json", None, None, '{"car_model": "lost", "price": }'),
        ("a.json", None, None, '{"car_model": "x"'),
        ("a.json", "y", None, None),
        ("b.json", "p, {q", None, None),
        ("b.json", 'r " }{ s', None, None),
        ("b.json", "t", None, None),
        ("b.json", None, "D", None),
        ("c.json", "m1", None, None),
        ("c.json", "m2", None, None),
    ]
    assert files.scan_json(spark, f"{folder}/b.json", LISTING_SCHEMA).count() == 4


@pytest.fixture
def tiny_splits(spark):
    """File splits of a few bytes, so that records reach from one task into the next."""
    names = ("spark.sql.files.maxPartitionBytes", "spark.sql.files.openCostInBytes")
    before = {n: spark.conf.get(n) for n in names}
    for n in names:
        spark.conf.set(n, "60")
    yield
    for n, value in before.items():
        spark.conf.set(n, value)


def test_json_objects_across_file_splits(spark, tmp_path, tiny_splits):
    import json

    rows = [{"k": k, "s": "}{" * (k % 4) + "x" * k, "more": {"list": [{"a": k}, {"a": 2}]}} for k in range(40)]
    (tmp_path / "all.json").write_text("".join(json.dumps(r, indent=k % 3) for k, r in enumerate(rows)))
    schema = spark.createDataFrame([], "k int, s string, more struct<list: array<struct<a: int>>>").schema
    found = files.scan_json(spark, str(tmp_path / "all.json"), schema, with_position=True).orderBy("_block", "_row", "_part").collect()
    assert [(r.k, r.s, [x.a for x in r.more.list]) for r in found] == [(r["k"], r["s"], [r["k"], 2]) for r in rows]


def test_csv_fields_with_line_breaks_across_file_splits(spark, tmp_path, tiny_splits):
    rows = [(k, None if k % 5 == 0 else "\n".join(["", 'say "hi"', "a,b", "long " * (k % 7)][: k % 4 + 1]), k / 4) for k in range(60)]
    df = spark.createDataFrame(rows, "k int, s string, x double")
    back = orders.csv_roundtrip(df, str(tmp_path / "csv"), mode="overwrite")
    assert sorted(map(tuple, back.collect())) == rows
    inferred = files.scan_csv(spark, str(tmp_path / "csv"))
    assert [t for _, t in inferred.dtypes] == ["int", "string", "double"] and inferred.count() == 60
    assert {r.k for r in inferred.where("s like '%hi%a,b%'").collect()} == {k for k, s, _ in rows if s and "a,b" in s}


def test_listing_files_with_missing_and_further_columns(spark, tmp_path):
    from tabprep.plans.cars import LISTING_SCHEMA

    (tmp_path / "a.csv").write_text('price,car_model\n1.5,"two\nlines"\n')
    (tmp_path / "b.csv").write_text("seller,fuel,color,price,car_model,year_of_manufacture,place\nS,Diesel,red,2,x,1999,\n")
    (tmp_path / "c.csv").write_text("price,car_model\n")
    rows = files.ingest_folder(spark, str(tmp_path), LISTING_SCHEMA).orderBy("file_name").collect()
    assert [(r.car_model, r.year_of_manufacture, r.price, r.fuel) for r in rows] == [("two\nlines", None, 1.5, None), ("x", 1999, 2.0, "Diesel")]


def test_a_step_publishes_all_its_tables_or_none(spark, tmp_path):
    root = str(tmp_path / "tables")
    assert releases.current(spark, root) == {}
    assert releases.publish(spark, root, {"a": spark.range(3), "b": spark.range(5)}) == {"a": 3, "b": 5}
    old = releases.read(spark, root, "a")

    def fails(tables):
        broken = tables["b"].select(F.raise_error(F.lit("stop")).alias("x"))
        return {"a": spark.range(9), "b": broken}

    with pytest.raises(Exception, match="stop"):
        releases.run_step(spark, root, ["b"], fails)
    assert {name: t["n_rows"] for name, t in releases.current(spark, root).items()} == {"a": 3, "b": 5}
    assert releases.run_step(spark, root, ["a"], lambda t: {"a": t["a"].where("id > 0"), "c": t["a"]}, drop=["b"]) == {"a": 2, "c": 3}
    assert set(releases.current(spark, root)) == {"a", "c"}
    assert (old.count(), releases.read(spark, root, "a").count()) == (3, 2)
    with pytest.raises(KeyError):
        releases.read(spark, root, "b")


def test_records_open_each_file_once(spark, tmp_path):
    """What follows the first look at the files works on stored lines."""
    (tmp_path / "a.csv").write_text('x,y\n1,"two\nlines"\n')
    (tmp_path / "b.csv").write_text("x,y\n2,b\n")
    (tmp_path / "a.json").write_text('{"x": 1}\n{"x":\n2}\n')
    for found, expected in (
        (records.csv_records(spark, f"{tmp_path}/*.csv"), ["1,\"two\nlines\"", "2,b", "x,y", "x,y"]),
        (records.json_records(spark, f"{tmp_path}/*.json"), ['{"x": 1}', '{"x":\n2}']),
    ):
        assert sorted(r.value for r in found.collect()) == sorted(expected)
        assert not [name for name in found.inputFiles() if str(tmp_path) in name]

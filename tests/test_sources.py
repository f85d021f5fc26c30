"""Readers, the model store and their rules, on small files the tests write (made-up rows)."""

import math
import os
import zipfile

import pytest
from pyspark.sql.types import DoubleType, IntegerType, StringType, StructField, StructType

from starmart.sources.csv import csv_reader, read_csv, same_multiset, type_columns
from starmart.sources import store
from starmart.sources.store import RUNS, read_model, write_model
from starmart.sources.zipped import read_zipped_csv

SCHEMA = StructType([
    StructField("k", IntegerType()), StructField("amt", DoubleType()), StructField("fee", DoubleType()),
])


def _write(path, text):
    os.makedirs(os.path.dirname(path), exist_ok=True)
    with open(path, "w", encoding="utf-8") as f:
        f.write(text)


def test_csv_binds_columns_by_header_name(spark, scratch):
    _write(f"{scratch}/t/part.csv", "k,ts,amt,fee\n01037,2020-02-03 10:00:00,5.5,1.5\n")
    rows = read_csv(spark, f"{scratch}/t", SCHEMA).collect()
    assert [tuple(r) for r in rows] == [(1037, 5.5, 1.5)]


def test_csv_missing_declared_column_fails(spark, scratch):
    _write(f"{scratch}/t/part.csv", "k,amt\n1,2.0\n")
    with pytest.raises(ValueError, match="fee"):
        read_csv(spark, f"{scratch}/t", SCHEMA)


def test_csv_bad_cells_become_null_and_are_counted(spark, scratch):
    _write(f"{scratch}/t/part.csv", "fee,amt,k\nNaN,abc,7\n,,x\n")
    typed = type_columns(csv_reader(spark).load(f"{scratch}/t"), SCHEMA)
    rows = sorted(typed.checked.collect(), key=lambda r: str(r.k))
    assert rows[0].k == 7 and rows[0].amt is None and math.isnan(rows[0].fee) and rows[0]["__bad_cells"] == 1
    assert rows[1].k is None and rows[1].amt is None and rows[1].fee is None and rows[1]["__bad_cells"] == 1


def test_csv_keeps_empty_string_apart_from_null(spark, scratch):
    _write(f"{scratch}/t/part.csv", 'a,b\n"",\n" x ",y\n')
    schema = StructType([StructField("a", StringType()), StructField("b", StringType())])
    rows = {tuple(r) for r in read_csv(spark, f"{scratch}/t", schema).collect()}
    assert rows == {("", None), (" x ", "y")}


def test_same_multiset_counts_repeats_nulls_and_nan(spark):
    a = spark.createDataFrame([(1, float("nan")), (1, float("nan")), (None, 2.0)], "x int, y double")
    b = spark.createDataFrame([(None, 2.0), (1, float("nan")), (1, float("nan"))], "x int, y double")
    c = spark.createDataFrame([(None, 2.0), (1, float("nan"))], "x int, y double")
    assert same_multiset(a, b)
    assert not same_multiset(a, c)


def test_zipped_csv_reads_matching_members_of_every_archive(spark, scratch):
    root = f"{scratch}/zips"
    os.makedirs(root)
    members = {
        "a.zip": ("order_items_1.csv", 'amt,k,fee\n1.5,1,0.5\n,2,NaN\n'),
        "b.zip": ("order_items_2.csv", 'k,fee,amt\n3,,2.25\n3,,2.25\n'),
    }
    for name, (member, text) in members.items():
        with zipfile.ZipFile(f"{root}/{name}", "w") as z:
            z.writestr(member, text)
            z.writestr("notes.txt", "k,amt,fee\n99,99,99\n")
    rows = read_zipped_csv(spark, root, "order_items_*.csv", SCHEMA).collect()
    got = sorted((r.k, r.amt, "nan" if r.fee is not None and math.isnan(r.fee) else r.fee) for r in rows)
    assert got == [(1, 1.5, 0.5), (2, None, "nan"), (3, 2.25, None), (3, 2.25, None)]


def test_model_store_replaces_tables_as_one_set(spark, scratch):
    root = f"{scratch}/model"
    three = spark.createDataFrame([(1,), (2,), (3,)], "x int")
    one = spark.createDataFrame([(9,)], "x int")
    write_model({"t": three, "u": three}, root)
    write_model({"t": one, "u": one}, root)
    back = read_model(spark, root, ["t", "u"])
    assert [r.x for r in back["t"].collect()] == [9]
    assert [r.x for r in back["u"].collect()] == [9]


def test_uncommitted_run_leaves_published_tables(spark, scratch):
    root = f"{scratch}/model"
    write_model({"t": spark.createDataFrame([(1,)], "x int")}, root)
    # a run that stopped before it was published
    spark.createDataFrame([(5,)], "x int").write.parquet(f"{root}/{RUNS}/stopped/t")
    assert [r.x for r in read_model(spark, root, ["t"])["t"].collect()] == [1]


def test_reading_while_a_run_is_written_gives_one_complete_run(spark, scratch, monkeypatch):
    root = f"{scratch}/model"
    old, new = ({name: spark.createDataFrame([(x,)], "x int") for name in "abcdef"} for x in (1, 2))
    write_model(old, root)
    seen, publish = [], store._publish

    def read_first(*args):
        seen.append({r.x for t in read_model(spark, root, list("abcdef")).values() for r in t.collect()})
        publish(*args)

    monkeypatch.setattr(store, "_publish", read_first)
    assert write_model(new, root) == dict.fromkeys("abcdef", 1)
    assert seen == [{1}]
    assert {r.x for t in read_model(spark, root, list("abcdef")).values() for r in t.collect()} == {2}


def test_csv_files_of_one_folder_bind_by_their_own_headers(spark, scratch):
    _write(f"{scratch}/t/part-1.csv", "k,amt,fee\n1,100.5,0.5\n")
    _write(f"{scratch}/t/part-2.csv", "fee,amt,other,k\n0.25,200.5,x,2\n")
    schema = StructType([f for f in SCHEMA.fields if f.name != "ts"])
    rows = read_csv(spark, f"{scratch}/t", schema).collect()
    assert sorted((r.k, r.amt, r.fee) for r in rows) == [(1, 100.5, 0.5), (2, 200.5, 0.25)]
    _write(f"{scratch}/t/part-3.csv", "k,fee\n3,1.0\n")
    with pytest.raises(ValueError):
        read_csv(spark, f"{scratch}/t", schema)


def test_csv_headers_are_found_without_loading_whole_files(spark, scratch):
    _write(f"{scratch}/t/part-1.csv", "k,amt,fee\n1,100.5,0.5\n")
    _write(f"{scratch}/t/part-2.csv", "fee,amt,k\n0.25,200.5,2\n")
    _write(f"{scratch}/t/part-3.csv", "")
    schema = StructType([f for f in SCHEMA.fields if f.name != "ts"])
    limit = "spark.sql.sources.binaryFile.maxLength"  # for files that are loaded as one value
    spark.conf.set(limit, 10)
    try:
        assert read_csv(spark, f"{scratch}/t", schema).count() == 2
    finally:
        spark.conf.unset(limit)


def test_csv_positional_binding_follows_field_order(spark, scratch):
    _write(f"{scratch}/t/part.csv", "k,ts,amt,fee\n01037,2020-02-03 10:00:00,5.5,1.5\n")
    rows = read_csv(spark, f"{scratch}/t", SCHEMA, bind="position").collect()
    assert [tuple(r) for r in rows] == [(1037, None, 5.5)]


def test_zipped_csv_handles_quoting_and_empty_members(spark, scratch):
    root = f"{scratch}/zips"
    os.makedirs(root)
    schema = StructType([StructField("k", IntegerType()), StructField("note", StringType())])
    with zipfile.ZipFile(f"{root}/a.zip", "w") as z:
        z.writestr("dir/items_1.csv", 'note,k\n"a, b",1\n"line\nbreak",2\n"",3\n,4\n')
        z.writestr("items_2.csv", "k,note\n")
    rows = sorted(tuple(r) for r in read_zipped_csv(spark, root, "items_*.csv", schema).collect())
    assert rows == [(1, "a, b"), (2, "line\nbreak"), (3, ""), (4, None)]


def test_csv_load_report_flags_differences_and_bad_cells(spark, scratch):
    from starmart.sources.csv import csv_load_report

    schemas = {"t": SCHEMA, "u": SCHEMA}
    _write(f"{scratch}/csv/t/part.csv", "fee,amt,k\n1.5,5.5,1\n1.5,5.5,1\n")
    _write(f"{scratch}/csv/u/part.csv", "k,amt,fee\n2,x,1.0\n")
    expected = {
        "t": spark.createDataFrame([(1, 5.5, 1.5), (1, 5.5, 1.5)], SCHEMA),
        "u": spark.createDataFrame([(2, 3.0, 1.0)], SCHEMA),
    }
    report = {r.table_name: r for r in csv_load_report(spark, f"{scratch}/csv", expected, schemas).collect()}
    assert (report["t"].rows_read, report["t"].bad_cells, report["t"].matches) == (2, 0, True)
    assert (report["u"].rows_read, report["u"].bad_cells, report["u"].matches) == (1, 1, False)


def test_quoted_line_breaks_stay_inside_their_value(spark, scratch):
    with open(f"{scratch}/a.csv", "w") as file:
        file.write('k,city\n1,"two\nlines, ""quoted"""\n2,one\n')
    schema = StructType([StructField("k", IntegerType()), StructField("city", StringType())])
    assert {tuple(r) for r in read_csv(spark, scratch, schema).collect()} == {(1, 'two\nlines, "quoted"'), (2, "one")}


def test_members_of_one_archive_in_every_packing(spark, scratch):
    packings = [zipfile.ZIP_DEFLATED, zipfile.ZIP_STORED, zipfile.ZIP_BZIP2, zipfile.ZIP_LZMA]
    with zipfile.ZipFile(f"{scratch}/all.zip", "w") as archive:
        for i in range(40):
            archive.writestr(f"part/{i}.csv", f'city,k\n"é {i}\n",{i}\n' * (i > 0), packings[i % 4])
        archive.writestr("notes.txt", "not a table")
    schema = StructType([StructField("k", IntegerType()), StructField("city", StringType())])
    assert {tuple(r) for r in read_zipped_csv(spark, scratch, "*.csv", schema).collect()} == {(i, f"é {i}\n") for i in range(1, 40)}

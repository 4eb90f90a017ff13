"""Uploaded CSV files: Spark reading equals a plain csv-module reading."""

from __future__ import annotations

import os

import duckdb
import pytest

import csv_reference as ref
from compare import normalise
from petalflow.operators import uploads as U
from petalflow.plans import upload_jobs
from petalflow.plans.storage import ATTEMPT, read_written


def _lines(folder):
    return duckdb.sql(f"select file_name, line_no, line from '{folder}/specimen_lines.parquet'").fetchall()


@pytest.mark.parametrize("folder_name", ["sf0.01", "odd"])
def test_load_and_validate_equal_brute_force(spark, data_dir, folder_name):
    folder = f"{data_dir}/{folder_name}"
    rows = _lines(folder)
    loaded = normalise([tuple(r) for r in upload_jobs.load_specimen_csv(spark, folder).collect()])
    assert loaded == normalise(ref.load(rows))
    checked = normalise([tuple(r) for r in upload_jobs.validate_specimen_files(spark, folder).collect()])
    assert checked == normalise(ref.validate(rows))


def _frame(spark, files):
    rows = [(name, i + 1, line) for name, lines in files.items() for i, line in enumerate(lines)]
    return spark.createDataFrame(rows, "file_name string, line_no int, line string")


def test_small_files_cover_each_check(spark):
    # Made-up uploads, one per check, plus quoting, BOM and missing-token cases.
    files = {
        "ok.csv": ["\ufeffId,SepalLengthCm,Species,Notes\r", '1,5.1,aurora,"a, ""b"""', "2,inf,borealis,x",
                   "", "3,-1e2,aurora,"],
        "long.csv": ["Id,Species,F", "1,a,2,9"],
        "noid.csv": ["Species,F", "a,1", "b,2"],
        "empty.csv": ["Id,Species,F"],
        "nulls.csv": ["Id,Species,F", "1,a,NA", "2,b"],
        "oneclass.csv": ["Id,Species,F", "1,a,1", "2,a,2"],
        "nofeat.csv": ["Id,Species", "1,a", "2,b"],
        "text.csv": ["Id,Species,F,Notes", "1,a,1,hello", "2,b,x,3"],
    }
    df = _frame(spark, files)
    got = {r["file_name"]: (r["passed"], r["failed_check"], r["detail"])
           for r in U.validate_specimen_files(df).collect()}
    assert got["long.csv"] == (False, 0, "")
    assert got["noid.csv"] == (False, 2, "Id")
    assert got["empty.csv"] == (False, 3, "")
    assert got["nulls.csv"] == (False, 4, "F")
    assert got["oneclass.csv"] == (False, 5, "")
    assert got["nofeat.csv"] == (False, 6, "")
    assert got["text.csv"] == (False, 7, "F,Notes")
    assert got["ok.csv"] == (False, 4, "Notes")
    loaded = {(r["file_name"], r["line_no"]): r for r in U.load_specimen_csv(df).collect()}
    assert loaded[("ok.csv", 2)]["notes"] == 'a, "b"'
    assert loaded[("ok.csv", 3)]["sepal_length_cm"] == float("inf")
    assert loaded[("ok.csv", 5)]["sepal_length_cm"] == -100.0
    assert ("ok.csv", 4) not in loaded
    assert loaded[("nulls.csv", 3)]["status"] == "ragged"


def test_ingest_twice_adds_nothing(spark, odd, scratch):
    lines = spark.read.parquet(f"{odd}/specimen_lines.parquet")
    first = upload_jobs.ingest_uploads(lines, f"{scratch}/rows", f"{scratch}/rejected").count()
    again = upload_jobs.ingest_uploads(lines, f"{scratch}/rows", f"{scratch}/rejected").count()
    assert first == again
    rows = normalise([tuple(r) for r in read_written(spark, f"{scratch}/rows", "ingested=*").drop("ingested").collect()])
    passed = {r[0] for r in ref.validate(_lines(odd)) if r[2]}
    expected = [(r[0], r[1], *r[3:9]) for r in ref.load(_lines(odd)) if r[0] in passed and r[2] == "ok"]
    assert rows == normalise(expected)


def test_files_on_storage_read_like_stored_lines(spark, odd, scratch):
    by_file = {}
    for name, line_no, line in _lines(odd):
        by_file.setdefault(name, {})[line_no] = line
    for i, (name, lines) in enumerate(sorted(by_file.items())):
        text = "\n".join(lines[n] for n in sorted(lines))
        with open(f"{scratch}/upload_{i:03d}.csv", "w", encoding="utf-8", newline="") as handle:
            handle.write(text)
    names = {f"upload_{i:03d}.csv": name for i, name in enumerate(sorted(by_file))}
    got = normalise([(names[r["file_name"].rsplit("/", 1)[1]], *tuple(r)[1:])
                     for r in upload_jobs.load_csv_files(spark, scratch).collect()])
    want = normalise([tuple(r) for r in upload_jobs.load_specimen_csv(spark, odd).collect()])
    assert got == want


def test_ingest_after_a_partial_run_leaves_the_same_rows(spark, odd, scratch):
    lines = spark.read.parquet(f"{odd}/specimen_lines.parquet")
    some = lines.where("pmod(hash(file_name), 3) = 0")
    upload_jobs.ingest_uploads(some, f"{scratch}/a_rows", f"{scratch}/a_rejected")
    upload_jobs.ingest_uploads(lines, f"{scratch}/a_rows", f"{scratch}/a_rejected")
    upload_jobs.ingest_uploads(lines, f"{scratch}/b_rows", f"{scratch}/b_rejected")
    for name in ("rows", "rejected"):
        a = normalise([tuple(r) for r in read_written(spark, f"{scratch}/a_{name}", "ingested=*").drop("ingested").collect()])
        b = normalise([tuple(r) for r in read_written(spark, f"{scratch}/b_{name}", "ingested=*").drop("ingested").collect()])
        assert a == b


def test_missing_path_fails_first(spark, scratch):
    with pytest.raises(FileNotFoundError):
        upload_jobs.validate_csv_files(spark, f"{scratch}/no-such-folder/*.csv")
    with open(f"{scratch}/one.csv", "w", encoding="utf-8") as handle:
        handle.write("Id,SepalLengthCm,Species\n1,5.0,a\n2,6.0,b\n")
    got = upload_jobs.validate_csv_files(spark, f"{scratch}/*.csv").collect()
    assert [(r["data_rows"], r["passed"]) for r in got] == [(2, True)]


def test_windows_file_with_byte_order_mark(spark, scratch):
    # A made-up upload saved the way spreadsheet programs on Windows save CSV files.
    text = "\ufeffId,SepalLengthCm,SepalWidthCm,Species\r\n1,5.1,3.5,aurora\r\n2,\"6,4\",3.2,borealis\r\n\r\n3,inf,NA,aurora\r\n"
    with open(f"{scratch}/win.csv", "w", encoding="utf-8", newline="") as handle:
        handle.write(text)
    rows = {r["line_no"]: r for r in upload_jobs.load_csv_files(spark, f"{scratch}/win.csv").collect()}
    assert sorted(rows) == [2, 3, 5]
    assert (rows[2]["id"], rows[2]["sepal_length_cm"], rows[2]["species"]) == (1, 5.1, "aurora")
    assert (rows[3]["status"], rows[3]["sepal_length_cm"]) == ("bad_value", None)
    assert (rows[5]["sepal_length_cm"], rows[5]["sepal_width_cm"]) == (float("inf"), None)
    verdict = upload_jobs.validate_csv_files(spark, f"{scratch}/win.csv").first()
    assert (verdict["data_rows"], verdict["failed_check"], verdict["detail"]) == (3, 4, "SepalWidthCm")


def test_line_numbers_across_many_splits(spark, scratch):
    from petalflow.sources.text_lines import read_lines
    want = []
    for f in range(3):
        lines = ["Id,SepalLengthCm,Species"] + [f"{i},{i / 10},sp{i % 3}" for i in range(400 * (f + 1))]
        with open(f"{scratch}/f{f}.csv", "w", encoding="utf-8") as handle:
            handle.write("\n".join(lines) + "\n")
        want += [(f"f{f}.csv", i + 1, line) for i, line in enumerate(lines)]
    previous = spark.conf.get("spark.sql.files.maxPartitionBytes")
    spark.conf.set("spark.sql.files.maxPartitionBytes", "2048")  # many splits per file
    try:
        assert spark.read.text(scratch).rdd.getNumPartitions() > 3
        got = sorted((r[0].rsplit("/", 1)[1], r[1], r[2]) for r in read_lines(spark, scratch).collect())
    finally:
        spark.conf.set("spark.sql.files.maxPartitionBytes", previous)
    assert got == sorted(want)


def test_short_lines_and_many_quotes(spark):
    # Made-up lines: short by one, two and all fields; quotes in mid-field; a very long quoted field.
    long_field = '"' + "a," * 20 + '""' * 50_000 + '"'
    df = _frame(spark, {"f.csv": ["Id,SepalLengthCm,Species,Notes", "1,5.0,a", "2,5.0", "3", '4,5.0,b,x"y,z"w',
                                  f"5,5.0,c,{long_field}", '6,5.0,d,""']})
    got = {r["line_no"]: r for r in U.load_specimen_csv(df).collect()}
    assert [got[n]["status"] for n in (2, 3, 4, 5, 6)] == ["ragged"] * 3 + ["ok"] * 2
    assert got[2]["id"] is None and got[5]["notes"] == "xy,zw"
    assert got[6]["notes"] == "a," * 20 + '"' * 50_000
    assert got[7]["notes"] is None
    assert U.validate_specimen_files(df).first()["failed_check"] == 4


def test_a_stopped_ingestion_is_completed(spark, odd, scratch):
    lines = spark.read.parquet(f"{odd}/specimen_lines.parquet")
    # What a run leaves that was stopped while it wrote: some rows, no success marker. Made up for the test.
    U.accepted_rows(lines).limit(5).write.parquet(f"{scratch}/rows/ingested=t0/{ATTEMPT}=0")
    os.remove(f"{scratch}/rows/ingested=t0/{ATTEMPT}=0/_SUCCESS")
    got = upload_jobs.ingest_uploads(lines, f"{scratch}/rows", f"{scratch}/rejected")
    assert normalise([tuple(r) for r in got.collect()]) == normalise(
        [tuple(r) for r in U.accepted_rows(lines).collect()])


def test_from_files_to_metrics(spark, sf001):
    rows = {r["split"]: r for r in upload_jobs.train_from_uploads(spark, sf001).collect()}
    assert set(rows) == {"train", "test"} and rows["train"]["rows"] > rows["test"]["rows"] > 0
    assert all(0 <= rows[s][m] <= 1 for s in rows for m in upload_jobs.METRICS)

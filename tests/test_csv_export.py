"""Export-file parsing, validation and the CSV round trip, on made-up files."""

import csv
import io
import os

import duckdb
import pytest
from pyspark.sql import functions as F

from compare import normalized

from storelens.plans import jobs
from storelens.plans import duckdb_sql as sql
from storelens.schema import CSV_MISSING_TOKENS, EXPORT_CSV_COLUMNS, EXPORT_CSV_HEADER_LINE
from storelens.sources import csv_export

HEADER = EXPORT_CSV_HEADER_LINE


def rec(app, name, about, **kw):
    fields = [app, name, '"Oct 21, 2018"', "0 - 20000", "5", "4.99", "Indie", "10", "2", "1", "60", "0", "30", "0", "0", "0", about]
    return ",".join(fields)


# Made-up export files: BOM, CRLF, quoted commas/quotes/newlines, NA tokens, a short record.
FILES = [
    (1, 10, "a.csv", "﻿" + HEADER + "\n" + rec("11", "Plain", "text") + "\n" + rec("12", '"Comma, ""quoted"""', '"line one\nline two"')),
    (2, 10, "b.csv", HEADER + "\r\n" + rec("21", " padded ", "NA") + "\r\n" + rec('"22"', "Ünïcödé", '"crlf\r\ninside"') + "\r\n"),
    (3, 11, "c.csv", "AppID,Name\n" + "31,Short,Oct 2018,0 - 20000,5,1,Indie,1,1,1,1,1\n" + "x1,,N/A,#N/A,None,,,,,,,,,,,,\n"),
    (4, 11, "d.csv", HEADER + "\n" + rec("41", "Whole", "ok") + "\n" + "42,Cut,Oct 2018,0 - 20000,5,1,Indie,1,1,1,1,1"),
]


def files_frame(spark):
    return spark.createDataFrame(FILES, "file_id long, batch_id long, file_name string, body string")


def test_scan_values(spark):
    rows = {(r.file_id, r.record_no): r for r in csv_export.csv_export_scan(files_frame(spark)).collect()}
    assert sorted(rows) == [(1, 1), (1, 2), (2, 1), (2, 2), (3, 1), (3, 2), (4, 1), (4, 2)]
    assert rows[(4, 2)].app_id == 42 and rows[(4, 2)].median_playtime_forever is None
    assert rows[(1, 2)].name == 'Comma, "quoted"'
    assert rows[(1, 2)].about_the_game == "line one\nline two"
    assert rows[(2, 1)].name == " padded " and rows[(2, 1)].about_the_game is None
    assert rows[(2, 2)].app_id == 22 and rows[(2, 2)].about_the_game == "crlf\r\ninside"
    assert rows[(3, 1)].median_playtime_2w is None and rows[(3, 1)].avg_playtime_forever == "1"
    assert rows[(3, 2)].app_id is None and rows[(3, 2)].release_date is None and rows[(3, 2)].name is None


def test_validation(spark):
    got = {r.file_id: (r.header_ok, r.n_records, r.n_short, r.crlf) for r in csv_export.export_file_validation(files_frame(spark)).collect()}
    assert got == {1: (True, 2, 0, False), 2: (True, 2, 0, True), 3: (False, 2, 0, False), 4: (True, 2, 1, False)}


def test_round_trip_is_exact(spark, scratch):
    scanned = csv_export.csv_export_scan(files_frame(spark))
    extra = spark.createDataFrame(
        [(9, 1, None, "", "\ttab\t", 'q"', "x,y", None, None, None, None, None, None, None, None, None, None, None, None)],
        csv_export.SCANNED_RECORD_SCHEMA,
    )
    data = scanned.unionByName(extra)
    path = os.path.join(scratch, "out")
    csv_export.csv_sink(data, path)
    back = csv_export.csv_scan(spark, path, csv_export.SCANNED_RECORD_SCHEMA)
    assert sorted(map(tuple, back.collect()), key=repr) == sorted(map(tuple, data.collect()), key=repr)


def test_round_trip_job(spark, data_dir):
    folder = os.path.join(data_dir, "sf0.01")
    scanned = jobs.csv_export_scan(spark, folder)
    back = jobs.csv_export_roundtrip(spark, folder)
    assert sorted(map(tuple, back.collect()), key=repr) == sorted(map(tuple, scanned.collect()), key=repr)


def test_scan_row_counts_match_validation(spark, data_dir):
    folder = os.path.join(data_dir, "sf0.01")
    per_file = jobs.csv_export_scan(spark, folder).groupBy("file_id").count()
    checks = jobs.export_file_validation(spark, folder)
    joined = checks.join(per_file, "file_id", "left").where(F.coalesce(F.col("count"), F.lit(0)) != F.col("n_records"))
    assert joined.count() == 0
    assert checks.where(~F.col("header_ok")).count() == 0


def test_round_trip_keeps_nul_and_empty_texts(spark, scratch):
    # Made-up texts around the mark that stands for an empty text.
    texts = ["\x00", "\x00\x00", "\x00a", "", None, " a ", "b\x00"]
    rows = spark.createDataFrame(list(enumerate(texts)), "id int, text string")
    path = os.path.join(scratch, "nul")
    csv_export.csv_sink(rows, path)
    assert dict(map(tuple, csv_export.csv_scan(spark, path, rows.schema).collect())) == dict(enumerate(texts))


def parsed_by_python(files):
    """Records as Python's csv module reads them."""
    for file in files:
        records = [r for r in csv.reader(io.StringIO(file.body.removeprefix("\ufeff"), newline="")) if r]
        for number, record in enumerate(records[1:], 1):
            yield file.file_id, number, *(None if v in CSV_MISSING_TOKENS else v for v in record + [""] * (len(EXPORT_CSV_COLUMNS) - len(record)))


def as_texts(records):
    return sorted(((r[0], r[1], None if r[2] is None else str(r[2]), *r[3:]) for r in map(tuple, records.collect())), key=repr)


@pytest.mark.parametrize("tables", ["sf0.01", "odd"])
def test_equals_the_csv_module(spark, data_dir, scratch, tables):
    files = spark.read.parquet(os.path.join(data_dir, tables, "export_files.parquet"))
    expected = sorted(parsed_by_python(files.collect()), key=repr)
    scanned = csv_export.csv_export_scan(files)
    assert as_texts(scanned) == expected
    assert "Python" not in scanned._jdf.queryExecution().toString() and "MapIn" not in scanned._jdf.queryExecution().toString()
    files.select("file_id", "body").write.partitionBy("file_id").text(os.path.join(scratch, "files"))
    spark.conf.set("spark.sql.files.maxPartitionBytes", "1500")  # several blocks to each file
    try:
        assert as_texts(csv_export.read_export_files(spark, os.path.join(scratch, "files"))) == expected
    finally:
        spark.conf.unset("spark.sql.files.maxPartitionBytes")


def test_marks_and_blank_lines_inside_texts(spark, scratch):
    # Made-up texts that look like the marks used while a file is cut.
    odd = ["\x01", "\x011", "\x010\x012", '""', "a\rb", "\n\n", "\r\n,", "x\x01"]
    body = HEADER + "\n\n" + "".join('1,"' + t.replace('"', '""') + '"\r\n\r\n' for t in odd) + "2,lone\rreturn"
    files = spark.createDataFrame([(5, body)], "file_id long, body string")
    names = lambda df: [r.name for r in df.orderBy("record_no").collect()]
    assert names(csv_export.csv_export_scan(files)) == [*odd, "lone\rreturn"]
    files.write.partitionBy("file_id").text(os.path.join(scratch, "f"))
    assert names(csv_export.read_export_files(spark, os.path.join(scratch, "f"))) == [*odd, "lone\rreturn"]


def test_clean_csv_export(spark, data_dir, scratch):
    """The records of the files, cleaned by the rules stated in SQL."""
    files = spark.read.parquet(os.path.join(data_dir, "sf0.01", "export_files.parquet"))
    path = os.path.join(scratch, "delivered")
    files.select("file_id", "body").write.partitionBy("file_id").text(path)
    con = duckdb.connect()
    con.execute(f"CREATE TABLE scanned (file_id BIGINT, record_no BIGINT, {', '.join(f'{c} VARCHAR' for c in EXPORT_CSV_COLUMNS)})")
    con.executemany(f"INSERT INTO scanned VALUES ({', '.join('?' * (2 + len(EXPORT_CSV_COLUMNS)))})", list(parsed_by_python(files.collect())))
    con.execute(
        "CREATE VIEW app_snapshots AS SELECT *, file_id * 1000 + record_no AS record_id, 0 AS batch_id, NULL AS crawled_at, "
        "NULL AS supported_languages, NULL AS developers, NULL AS publishers FROM scanned"
    )
    cleaned = jobs.clean_csv_export(spark, path)
    expected = con.execute(sql.CLEAN_CATALOG)
    names = [d[0] for d in expected.description]
    shared = [c for c in names if c in cleaned.columns and c != "app_id"]
    rows = [(r[0] // 1000, r[0] % 1000, *(r[names.index(c)] for c in shared)) for r in expected.fetchall()]
    assert rows and normalized(cleaned.select("file_id", "record_no", *shared).collect()) == normalized(rows)

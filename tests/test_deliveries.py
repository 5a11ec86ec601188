"""The current catalog merged from delivered CSV files."""

import datetime as dt
import os

from storelens.operators.cleaning import clean_file_records
from storelens.plans import jobs
from storelens.schema import EXPORT_CSV_HEADER_LINE as HEADER
from storelens.sources.tables import read_table


def line(app, name, date="2018-10-21"):
    return f"{app},{name},{date},0 - 20000,5,4.99,Indie,10,2,1,60,0,30,0,0,0,text"


# Made-up files: (file_id, batch_id, file_name, body).
FILES = [
    (1, 10, "a.csv", "\n".join([HEADER, line(1, "old"), line(2, "only here"), line("", "no id"), line(3, "no date", "soon")])),
    (2, 11, "b.csv", "\n".join([HEADER, line(1, "new"), line(4, "early", "2013-05-01"), line("x", "two reasons", "soon")])),
    (3, 99, "c.csv", "\n".join([HEADER, line(1, "unknown batch"), line(5, "first"), line(5, "second")])),
    (4, 11, "d.csv", "\n".join(["AppID,Name", line(1, "wrong header"), line("", "wrong header, too")])),
]
BATCHES = [(10, dt.datetime(2025, 1, 1)), (11, dt.datetime(2025, 2, 1))]
EXPECTED = {1: ("new", 2, 1), 2: ("only here", 1, 2), 5: ("second", 3, 3)}
SET_ASIDE = [(1, 3, "no_app_id"), (1, 4, "no_date"), (2, 2, "before_2014"), (2, 3, "no_app_id"), (4, 1, "bad_header"), (4, 2, "bad_header")]


def deliver(spark, folder, files):
    spark.createDataFrame(files, "file_id bigint, batch_id bigint, file_name string, body string").write.mode("overwrite").parquet(f"{folder}/export_files.parquet")
    spark.createDataFrame(BATCHES, "batch_id bigint, exported_at timestamp_ntz").write.mode("overwrite").parquet(f"{folder}/export_batches.parquet")
    return {r.app_id: (r.name, r.file_id, r.record_no) for r in jobs.catalog_from_deliveries(spark, folder).collect()}


def test_newest_export_wins(spark, scratch):
    assert deliver(spark, scratch, FILES) == EXPECTED
    aside = spark.read.parquet(jobs.set_aside_path(spark, scratch)).collect()
    assert sorted((r.file_id, r.record_no, r.reason) for r in aside) == SET_ASIDE


def test_late_and_repeated_deliveries_change_nothing(spark, scratch):
    for delivery in (FILES[1:2], FILES[2:], FILES[:1], FILES):
        got = deliver(spark, scratch, delivery)
    assert got == EXPECTED


def test_equals_a_plain_reduction(spark, data_dir):
    folder = os.path.join(data_dir, "sf0.01")
    got = {r.app_id: (r.file_id, r.record_no, r.name, r.labels, r.satisfaction_ratio) for r in jobs.catalog_from_deliveries(spark, folder).collect()}
    right = {r.file_id for r in jobs.export_file_validation(spark, folder).collect() if r.header_ok}
    batch = {r.batch_id: r.exported_at for r in read_table(spark, folder, "export_batches").collect()}
    exported = {r.file_id: batch.get(r.batch_id) or dt.datetime.min for r in read_table(spark, folder, "export_files").collect()}
    cleaned = [r for r in clean_file_records(jobs.csv_export_scan(spark, folder)).collect() if r.file_id in right and r.app_id is not None]
    newest = {r.app_id: r for r in sorted(cleaned, key=lambda r: (exported[r.file_id], r.file_id, r.record_no))}
    assert got == {a: (r.file_id, r.record_no, r.name, r.labels, r.satisfaction_ratio) for a, r in newest.items()}

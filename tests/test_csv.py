import datetime as dt
import os

from pyspark.sql import functions as F
from silverline.schema import CSV_LINES_SCHEMA
from silverline.sources.csv import EventCsv, read_csv_lines, slice_lines
from silverline.sources.tables import raw_table
from tests.helpers import t

STANDARD = "event_time,event_type,product_id,category_id,category_code,brand,price,user_id,user_session"

# Made-up file contents for the test: header variants, quoting, tokens and bad values.
FILES = {
    "a.csv": [
        STANDARD,
        '2026-03-05 10:00:00 UTC,view,1,2000000000000000001,a.b,"acme, inc",9.5,7,s1',
        '2026-03-05T01:30:00+03:00,VIEW,14.0,7,,NA,-2.0,3,',
        '"2026-03-05 10:00:00.5Z","say ""hi""", 12.7 ,7,x, NA ,1,2,s2',
        "not-a-time,cart,12.7,7,x,null,1,2,s2",
        "2026-02-30 10:00:00,cart,-12.7,-7,x,#N/A,1e3,2,s2",
    ],
    "b.csv": [
        "id,user_session,user_id,price,brand,category_code,category_id,product_id,event_type,event_time,source",
        "1,s9,5,1.25,b,c.d,8,99,cart,2026-03-06 00:00:00,web",
    ],
    "c.csv": ["event_type,product_id,ts", "view,1,2026-03-01 00:00:00 UTC"],
    "d.csv": [STANDARD, "2026-03-01 00:00:00,view,sku-1x,1,,,,1,s", "2026-03-01 00:00:00,view,2,1,,,,1,s"],
    "e.csv": ["event_time,event_type,product_id,category_id,category_code,price,user_id", "2026-03-07 08:00:00,cart,5,6,,free,1"],
}


def lines_frame(spark, files=FILES):
    rows = [(name, i + 1, line) for name, lines in files.items() for i, line in enumerate(lines)]
    return spark.createDataFrame(rows, CSV_LINES_SCHEMA)


def test_scan_picks_fields_by_header_name(spark):
    csv = EventCsv(lines_frame(spark))
    rows = {(r.file_name, r.line_no): r for r in csv.scan().collect()}
    assert ("c.csv", 2) not in rows  # no event_time column
    assert {r.file_name for r in csv.files_without_event_time().collect()} == {"c.csv"}
    a2 = rows[("a.csv", 2)]
    assert a2.brand == "acme, inc" and a2.category_id == "2000000000000000001"
    assert rows[("a.csv", 3)].user_session == ""
    assert rows[("a.csv", 4)].event_type == 'say "hi"' and rows[("a.csv", 4)].product_id == " 12.7 "
    b = rows[("b.csv", 2)]
    assert (b.event_time, b.product_id, b.user_session, b.price) == ("2026-03-06 00:00:00", "99", "s9", "1.25")
    assert rows[("e.csv", 2)].brand is None and rows[("e.csv", 2)].user_session is None


def test_normalize_and_parse(spark):
    csv = EventCsv(lines_frame(spark))
    norm = {(r.file_name, r.line_no): r for r in csv.normalized().collect()}
    assert norm[("a.csv", 3)].brand is None and norm[("a.csv", 3)].category_code is None
    assert norm[("a.csv", 4)].brand == " NA "
    times = {(r.file_name, r.line_no): r.event_time for r in csv.event_times().collect()}
    assert times[("a.csv", 2)] == t("2026-03-05 10:00:00")
    assert times[("a.csv", 3)] == t("2026-03-04 22:30:00")
    assert times[("a.csv", 4)] == t("2026-03-05 10:00:00.500000")
    assert times[("a.csv", 5)] is None and times[("a.csv", 6)] is None


def test_numbers_and_failed_files(spark):
    csv = EventCsv(lines_frame(spark))
    failed = {r.file_name: r.reason for r in csv.failed_files().collect()}
    assert set(failed) == {"a.csv", "c.csv", "d.csv", "e.csv"}  # ' 12.7 ' and '1e3' are not numbers in a.csv
    good = EventCsv(lines_frame(spark, {"a.csv": FILES["a.csv"][:3] + FILES["a.csv"][4:5], "b.csv": FILES["b.csv"]}))
    nums = {(r.file_name, r.line_no): r for r in good.numbers().collect()}
    assert nums[("a.csv", 2)].category_id == 2000000000000000001
    assert nums[("a.csv", 3)].product_id == 14 and nums[("a.csv", 3)].price == -2.0
    assert nums[("a.csv", 4)].product_id == 12
    rows = good.rows().collect()
    assert len(rows) == 4 and {r.file_name for r in rows} == {"a.csv", "b.csv"}


def test_slices(spark):
    lines = lines_frame(spark, {"f.csv": [STANDARD] + [f"2026-03-01 00:00:0{i},view,{i},1,,,,1,s" for i in range(6)]})
    reqs = spark.createDataFrame(
        [(1, "f.csv", 0, 2), (2, "f.csv", 2, None), (3, "f.csv", -5, 1), (4, "f.csv", 0, 0), (5, "f.csv", 99, 1),
         (6, "missing.csv", 0, None)],
        "request_id long, file_name string, skip_rows long, max_rows long",
    )
    got = sorted((r.request_id, r.line_no) for r in slice_lines(reqs, lines).collect())
    assert got == [(1, 2), (1, 3), (2, 4), (2, 5), (2, 6), (2, 7), (3, 2)]


def test_read_csv_lines_round_trip(spark, tmp_path):
    # Files on disk, several splits per file, numbered back into lines.
    body = [STANDARD] + [f"2026-03-01 00:00:00,view,{i},1,,,,1,s" for i in range(3000)]
    for name in ("x.csv", "y.csv"):
        (tmp_path / name).write_text("\n".join(body) + "\n")
    spark.conf.set("spark.sql.files.maxPartitionBytes", "16k")
    try:
        got = read_csv_lines(spark, str(tmp_path)).collect()
    finally:
        spark.conf.unset("spark.sql.files.maxPartitionBytes")
    want = {(n, i + 1, line) for n in ("x.csv", "y.csv") for i, line in enumerate(body)}
    assert {(r.file_name, r.line_no, r.line) for r in got} == want


def test_slices_of_kept_lines_skip_what_they_do_not_need(spark, tmp_path):
    # Made-up CSV files written to disk.
    files = tmp_path / "in"
    files.mkdir()
    for name in ("x.csv", "y.csv"):
        (files / name).write_text("\n".join([STANDARD] + [f"2026-03-01 00:00:00,view,{i},1,,,,1,s" for i in range(500)]) + "\n")
    kept = str(tmp_path / "lines")
    first = EventCsv.from_files(spark, str(files), keep=kept)
    again = EventCsv.from_files(spark, str(files), keep=kept)
    assert first.lines.count() == again.lines.count() == 1002
    assert all("/lines/" in path for path in again.lines.inputFiles())
    huge = 2**63 - 1
    reqs = spark.createDataFrame(
        [(1, "x.csv", 100, 3), (2, "x.csv", 102, 2), (3, "y.csv", huge, huge), (4, "y.csv", 498, None), (5, None, 0, None)],
        "request_id long, file_name string, skip_rows long, max_rows long",
    )
    got = slice_lines(reqs, again.lines)
    assert sorted((r.request_id, r.line_no) for r in got.collect()) == [(1, 102), (1, 103), (1, 104), (2, 104), (2, 105), (4, 500), (4, 501)]
    one = slice_lines(reqs.where("request_id = 1"), again.lines)
    plan = spark._jvm.PythonSQLUtils.explainString(one._jdf.queryExecution(), "formatted")
    pushed = next(line for line in plan.splitlines() if "PushedFilters" in line)
    assert "GreaterThan(line_no,101)" in pushed and "LessThanOrEqual(line_no,104)" in pushed
    assert slice_lines(reqs.limit(0), again.lines).count() == 0

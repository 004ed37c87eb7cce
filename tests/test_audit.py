"""Audit reports over hand-written rows and against the laws they must keep."""

import datetime as dt

from silverline import jobs
from silverline.plans import audit
from silverline.schema import SILVER_SCHEMA
from silverline.sources.csv import EventCsv, read_csv_lines
from silverline.sources.tables import REPLACE, raw_table
from tests.helpers import raw_frame

DAY = dt.datetime(2026, 3, 1)


def test_gap_reasons(spark):
    good = {"event_time": DAY, "event_type": "view", "product_id": 1, "user_session": "a"}
    changes = [{}, {"event_time": None}, {"product_id": None}, {"event_type": "click"}, {"event_type": None}, {"product_id": -1},
               {"category_id": -1}, {"user_id": -1}, {"user_session": "bot"}, {"user_session": "bot"}, {"user_session": "bot"}]
    rows = [good | {"user_session": str(i)} | change for i, change in enumerate(changes)]
    got = {r.outcome: r.row_count for r in audit.gap_reasons(raw_frame(spark, rows), cap=2).collect()}
    assert got == {"written": 1, "null_event_time": 1, "null_product_id": 1, "unknown_event_type": 2, "oversized_session": 3,
                   "negative_product_id": 1, "negative_category_id": 1, "negative_user_id": 1}


def test_reports_add_up(spark, data_dir):
    tables, cap = f"{data_dir}/sf0.01", 100  # a cap that removes the busiest sessions of these tables
    reasons = jobs.count_gap_reasons(spark, tables, cap).collect()
    assert sum(r.row_count for r in reasons) == jobs.raw_events(spark, tables).count()
    assert any(r.outcome == "oversized_session" for r in reasons)
    written = sum(r.row_count for r in reasons if r.outcome == "written")
    assert written == sum(r.row_count for r in jobs.silver_daily_counts(spark, tables, cap).collect())


def test_funnel(spark):
    rows = [("view", "a"), ("VIEW", "a"), ("view", "b"), ("purchase", "c"), ("cart", "")]
    silver = spark.createDataFrame([(DAY.date(), "x", "", t, s) for t, s in rows],
                                   "event_date date, top_category string, sub_category string, event_type string, user_session string")
    assert [tuple(r)[3:] for r in audit.category_funnel(silver).collect()] == [(2, 0, 1)]


def lines(spark, values):
    header = "event_time,event_type,product_id,category_id,category_code,brand,price,user_id,user_session"
    body = [header, *(f"{day} 00:00:00 UTC,view,{product},1,c,b,1.0,1,s" for day, product in values)]
    return EventCsv(spark.createDataFrame([("f", i + 1, x) for i, x in enumerate(body)], "file_name string, line_no long, line string"))


def test_lines_keep_their_numbers_when_splits_change(spark, tmp_path):
    path = tmp_path / "big.csv"
    path.write_text("".join(f"{i}\n" for i in range(1, 900_001)))
    spark.conf.set("spark.sql.files.minPartitionNum", "2")
    spark.conf.set("spark.sql.files.openCostInBytes", "1000")
    try:
        numbered = read_csv_lines(spark, str(path))
        spark.conf.set("spark.sql.files.minPartitionNum", "6")
        assert numbered.where("line_no = cast(line as bigint)").count() == 900_000
    finally:
        spark.conf.unset("spark.sql.files.minPartitionNum")
        spark.conf.unset("spark.sql.files.openCostInBytes")


class TableInMemory:
    """Stands in for a database table."""

    schema = SILVER_SCHEMA

    def __init__(self):
        self.rows = None

    def ensure(self, spark):
        self.rows = self.rows or spark.createDataFrame([], self.schema)

    def exists(self, spark):
        return self.rows is not None

    def write(self, df, mode):
        stored = df.sparkSession.createDataFrame(df.collect(), self.schema)
        self.rows = stored if mode == REPLACE else self.rows.unionByName(stored)

    def read_ranges(self, spark):
        return self.rows

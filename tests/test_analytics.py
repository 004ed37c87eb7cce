"""Reports over silver against DuckDB, over the small tables and rows made up for the test."""

import datetime as dt

import duckdb
import pytest

from silverline import jobs
from silverline.operators import analytics
from silverline.plans import audit, runs
from silverline.schema import SILVER_SCHEMA
from silverline.sources.tables import APPEND, TimeRanges, raw_table, silver_table, write_sorted_silver
from tests.helpers import bag, raw_frame
from tests.test_audit import lines

REPORTS = {
    analytics.session_summary: analytics.SESSION_SUMMARY_SQL,
    analytics.abandoned_carts: analytics.ABANDONED_CARTS_SQL,
    analytics.sales_report: analytics.SALES_REPORT_SQL,
    analytics.user_retention: analytics.USER_RETENTION_SQL,
}


def odd_silver(spark):
    """Rows that tie in time, change case, repeat, or have no known session, user or price."""
    day = dt.datetime(2026, 3, 1)
    kinds, nan = ["view", "CART", "cart", "remove_from_cart", "Purchase", "purchase"], float("nan")
    rows = []
    for i in range(400):
        time = day + dt.timedelta(hours=i * 7 % 90 // 3)
        rows.append((time, kinds[i * 5 % 6], i % 7, 0, "a.b", ["", "a", "B"][i % 3], "b", "", [nan, 1.5, -2.0, nan, 9.0][i % 5], i * 3 % 11, ["", "s", "t", "u", "S"][i * i % 5],
                     time.date(), time.hour, 1))
    return spark.createDataFrame(rows + rows[:20], SILVER_SCHEMA)


@pytest.mark.parametrize("report", REPORTS, ids=lambda f: f.__name__)
def test_reports(spark, data_dir, report):
    for silver in (odd_silver(spark), jobs.full_snapshot(spark, f"{data_dir}/sf0.001", 40), odd_silver(spark).limit(0)):
        con = duckdb.connect()
        con.register("silver", silver.toArrow())
        expected = con.execute(REPORTS[report])
        got = report(silver)
        assert [d[0] for d in expected.description] == got.columns
        assert bag(got.collect()) == bag(expected.fetchall())


def test_tables_are_created_once_and_by_a_full_run(spark, scratch, data_dir):
    got = {(r.table_name, r.column_name): (r.column_type, r.row_count) for r in jobs.ensure_tables(spark, f"{data_dir}/sf0.001").collect()}
    rows = jobs.raw_events(spark, f"{data_dir}/sf0.001").count()
    assert len(got) == 23 and got["raw", "event_time"] == ("timestamp_ntz", rows) and got["silver", "event_hour"] == ("int", 0)
    wh = runs.Warehouse.at(spark, scratch("wh"))
    events = raw_frame(spark, [{"event_time": dt.datetime(2026, 3, 1), "event_type": "view", "product_id": 1}])
    for _ in range(2):
        runs.run_full_snapshot(spark, events, wh)
        assert {r.table_name: r.row_count for r in audit.table_columns(spark, {"raw": wh.raw, "silver": wh.silver}).collect()} == {"raw": 0, "silver": 1}
    wh.raw.write(events, APPEND)
    wh.ensure_tables()
    assert wh.raw.count() == 1


def test_a_busy_date_is_written_by_several_tasks(spark, scratch, monkeypatch):
    monkeypatch.setattr("silverline.sources.tables.LEAST_TASK_ROWS", 100)
    silver = spark.range(4000).selectExpr(
        "timestamp_ntz'2026-03-02 00:00:00' + make_dt_interval(0, 0, 0, id * 7919 % 86400) AS event_time", "'view' AS event_type", "id AS product_id"
    )
    late = silver.limit(50).selectExpr("event_time + INTERVAL 3 DAYS AS event_time", "event_type", "product_id")
    rows = silver.union(late).selectExpr(*[
        f.name if f.name in silver.columns else f"CAST({ {'event_date': 'event_time'}.get(f.name, '0') } AS {f.dataType.simpleString()}) AS {f.name}" for f in SILVER_SCHEMA
    ])
    assert TimeRanges.of(rows).ranges == 4
    table = silver_table(spark, scratch("busy"))
    write_sorted_silver(table, rows, APPEND)
    report = audit.sorted_layout_report(table).collect()
    assert [(r.row_count, r.sorted) for r in sorted(report)] == [(4000, True), (50, True)]
    assert table.read(with_files=True).where("event_date = '2026-03-02'").select("file").distinct().count() == 4

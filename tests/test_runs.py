"""The incremental scenario: ties, late rows, empty runs, full rebuilds, failures and retries."""

from silverline.plans import drills, runs
from silverline.sources import tables
from tests.helpers import raw_frame, t


def _row(time, event_type, session):
    return {"event_time": t(f"2026-03-01 {time}"), "event_type": event_type, "product_id": 1, "user_id": 1,
            "user_session": session}


LOAD1 = [_row("10:00:00", "view", "s1"), _row("10:00:01", "view", "s1"), _row("10:00:05", "error", "s2")]
LOAD2 = [_row("10:00:05", "view", "s3"), _row("10:00:03", "view", "s3"), _row("10:00:06", "cart", "s1"),
         _row("10:00:07", "view", "s4")]


def _times(df):
    return sorted(r.event_time.strftime("%H:%M:%S") for r in df.collect())


def test_incremental_scenario(spark, scratch):
    wh = runs.Warehouse.at(spark, scratch("scenario"))
    first = raw_frame(spark, LOAD1)
    both = raw_frame(spark, LOAD1 + LOAD2)
    m = runs.run_full_snapshot(spark, first, wh, cap=2)
    assert (m.rows_read, m.rows_written, m.mark) == (3, 2, t("2026-03-01 10:00:05"))
    m = runs.run_incremental(spark, both, wh, cap=2)
    assert (m.rows_read, m.rows_written, m.mark) == (2, 2, t("2026-03-01 10:00:07"))
    assert _times(wh.silver.read()) == ["10:00:00", "10:00:01", "10:00:06", "10:00:07"]
    m = runs.run_incremental(spark, both, wh, cap=2)
    assert (m.rows_read, m.rows_written, m.write_mode) == (0, 0, "append")
    m = runs.run_full_snapshot(spark, both, wh, cap=2)
    assert (m.rows_read, m.rows_written) == (7, 3)
    assert _times(wh.silver.read()) == ["10:00:03", "10:00:05", "10:00:07"]
    status = {r.status for r in wh.ledger.status().collect()}
    assert status == {"success"} and wh.ledger.status().count() == 4


def test_empty_full_run_keeps_table_and_mark(spark, scratch):
    wh = runs.Warehouse.at(spark, scratch("empty"))
    runs.run_full_snapshot(spark, raw_frame(spark, LOAD1), wh, cap=2)
    m = runs.run_full_snapshot(spark, raw_frame(spark, []), wh, cap=2)
    assert (m.rows_read, m.rows_written) == (0, 0)
    assert wh.silver.read().count() == 2 and wh.marks.value("events_hwm") == t("2026-03-01 10:00:05")


def test_failed_full_run_refuses_increments(spark, scratch):
    first, second = raw_frame(spark, LOAD1), raw_frame(spark, LOAD2)
    wh = runs.Warehouse.at(spark, scratch("recover"))
    out = drills.failed_full_recovery(spark, first, second, wh, 2)
    step2 = _times(out.where("step = 2"))
    step4 = _times(out.where("step = 4"))
    assert step2 == ["10:00:00", "10:00:01"]
    assert step4 == ["10:00:03", "10:00:05", "10:00:07"]
    assert sorted(r.status for r in wh.ledger.status().collect()) == ["failed", "failed", "success", "success"]


def test_batch_filtered_to_nothing_is_written(spark, scratch):
    wh = runs.Warehouse.at(spark, scratch("nothing"))
    runs.run_full_snapshot(spark, raw_frame(spark, LOAD1), wh, cap=2)
    only_invalid = raw_frame(spark, [_row("11:00:00", "error", "s9"), _row("11:00:01", "wishlist", "s9")])
    m = runs.run_full_snapshot(spark, only_invalid, wh, cap=2)
    assert (m.rows_read, m.rows_written, m.rows_rejected) == (2, 0, 0)
    assert wh.silver.read().count() == 0
    assert wh.marks.value("events_hwm") == t("2026-03-01 11:00:01")


def test_batch_of_several_tasks_filtered_to_nothing_still_advances_the_mark(spark, scratch, monkeypatch):
    monkeypatch.setattr(tables, "LEAST_TASK_ROWS", 1)
    wh = runs.Warehouse.at(spark, scratch("nothing-stored"))
    runs.run_full_snapshot(spark, raw_frame(spark, LOAD1), wh, cap=2)
    path = scratch("only-invalid")
    raw_frame(spark, [_row("11:00:00", "error", "s9"), _row("11:00:01", "wishlist", "s9")]).write.parquet(path)
    m = runs.run_incremental(spark, spark.read.parquet(path), wh, cap=2)
    assert (m.rows_read, m.rows_written, m.rows_rejected) == (2, 0, 0)
    assert wh.marks.value("events_hwm") == t("2026-03-01 11:00:01")

from silverline.cli import run
from tests.helpers import raw_frame, t
from tests.test_csv import FILES


def test_command_line_flow(spark, scratch, tmp_path):
    raw_path = scratch("raw-parquet")
    rows = [{"event_time": t(f"2026-03-01 10:00:0{i}"), "event_type": "view", "product_id": i, "user_session": "s"}
            for i in range(4)]
    raw_frame(spark, rows[:2]).write.parquet(raw_path)
    wh = scratch("cli-wh")
    full = run(spark, ["full", "--raw", raw_path, "--warehouse", wh])
    assert (full["rows_read"], full["rows_written"], full["write_mode"]) == (2, 2, "replace_entire_table")
    raw_frame(spark, rows[2:]).write.mode("append").parquet(raw_path)
    inc = run(spark, ["incremental", "--raw", raw_path, "--warehouse", wh])
    assert (inc["rows_read"], inc["rows_written"], inc["write_mode"]) == (2, 2, "append")
    assert run(spark, ["counts", "--raw", raw_path, "--warehouse", wh]) == {"source_rows": 4, "target_rows": 4}
    history = run(spark, ["history", "--warehouse", wh])["items"]
    assert [h["mode"] for h in history] == ["incremental", "full"]
    assert run(spark, ["status", "--warehouse", wh, "--id", history[0]["id"]])["status"] == "success"
    # Made-up CSV file for the test.
    (tmp_path / "b.csv").write_text("\n".join(FILES["b.csv"]) + "\n")
    table = scratch("cli-raw")
    assert run(spark, ["load-csv", "--csv", str(tmp_path), "--raw-table", table, "--file", "b.csv"])["rows_loaded"] == 1
    reset = run(spark, ["reset", "--raw-table", table, "--warehouse", wh])["stores"]
    assert {r["store"]: r["row_count"] for r in reset} == {"raw": 0, "silver": 0, "hwm": 0}

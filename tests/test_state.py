import datetime as dt

import pytest

from silverline.operators.conform import conform_silver_types
from silverline.plans import audit, runs
from silverline.plans.transform import silver_transform
from silverline.schema import HWM_SCHEMA, LEDGER_SCHEMA
from silverline.sources.ledger import RunLedger, UnknownRun, run_history, run_status
from silverline.sources.marks import MarkStore, current_marks
from silverline.sources.tables import REPLACE, raw_table, silver_table, write_sorted_silver
from tests.helpers import raw_frame, t


def test_current_marks_compare_names_exactly(spark):
    rows = [("events_hwm", "event_time", t("2026-03-20 00:00:00"), 1), ("events_hwm", "event_time", None, 3),
            ("events_hwm", "event_time", t("2026-03-01 00:00:00"), 2), ("Events_HWM", "event_time", t("2026-03-02 00:00:00"), 1),
            ("events_hwm ", "event_time", t("2026-03-03 00:00:00"), 1), ("events_hwm", "event_time", None, 3)]
    cur = {r.name: (r.value, r.batch_id) for r in current_marks(spark.createDataFrame(rows, HWM_SCHEMA)).collect()}
    assert cur == {"events_hwm": (None, 3), "Events_HWM": (t("2026-03-02 00:00:00"), 1),
                   "events_hwm ": (t("2026-03-03 00:00:00"), 1)}


def test_mark_store_set_and_clear(spark, scratch):
    store = MarkStore(spark, scratch("marks"))
    assert store.set("a", t("2026-03-01 00:00:00"), "event_time") == 1
    assert store.set("a", t("2026-02-01 00:00:00")) == 2  # may go down
    assert store.clear("a") == 3 and store.value("a") is None
    assert store.clear("unknown") is None
    fresh = MarkStore(spark, store.root)
    assert fresh.get("a")["expression"] == "event_time" and fresh.top_batch("a") == 3
    assert store.rows().count() == 3


def _ledger_rows():
    base = dict(mode="full", started_at=t("2026-03-01 00:00:00"))
    out = []
    for i in range(130):
        rid = f"r{i:03d}"
        out.append(dict(id=rid, seq=0, status="pending", **{**base, "started_at": None}))
        if i % 10 == 9:
            continue  # still pending
        out.append(dict(id=rid, seq=1, status="running", **base))
        if i % 10 == 8:
            continue  # still running
        status = "failed" if i % 7 == 0 else "success"
        out.append(dict(id=rid, seq=2, status=status, finished_at=t("2026-03-02 00:00:00") + dt.timedelta(minutes=i // 2),
                        **base))
    out.append(dict(out[-1]))  # an exact repeat
    return [{c: r.get(c) for c in LEDGER_SCHEMA.fieldNames()} for r in out]


def test_run_status_and_history(spark):
    ledger = spark.createDataFrame(_ledger_rows(), LEDGER_SCHEMA)
    status = {r.id: r.status for r in run_status(ledger).collect()}
    assert len(status) == 130 and status["r009"] == "pending" and status["r008"] == "running"
    assert status["r007"] == "failed" and status["r001"] == "success"
    hist = run_history(run_status(ledger), 100).collect()
    assert [r.recency for r in hist] == list(range(1, 101))
    keys = [(r.finished_at, r.id) for r in hist]
    assert keys == sorted(keys, key=lambda k: (-k[0].timestamp(), k[1]))
    assert all(r.status in ("success", "failed") for r in hist)


def test_unknown_run_is_an_error(spark, scratch):
    ledger = RunLedger(spark, scratch("ledger"))
    ledger.record([{"id": "x", "seq": 0, "mode": "full", "status": "pending"}])
    assert ledger.status_of("x")["status"] == "pending"
    with pytest.raises(UnknownRun):
        ledger.status_of("y")


def test_sorted_layout(spark, scratch, data_dir):
    from silverline import jobs

    table = silver_table(spark, scratch("layout"))
    rows = jobs.conform_silver_types(spark, f"{data_dir}/sf0.001")
    write_sorted_silver(table, rows, REPLACE)
    report = audit.sorted_layout_report(table).collect()
    assert all(r.sorted for r in report)
    assert sum(r.row_count for r in report) == rows.count()


def test_layout_report_finds_disorder_between_pieces_of_a_file(spark, scratch, monkeypatch):
    monkeypatch.setattr(audit, "PIECE_ROWS", 2)
    for seconds, in_order in (((0, 1, 2, 3), True), ((0, 3, 1, 2), False)):
        raw = [{"event_time": t(f"2026-03-01 10:00:0{s}"), "event_type": "view", "product_id": i} for i, s in enumerate(seconds)]
        table = silver_table(spark, scratch("pieces"))
        silver = conform_silver_types(silver_transform(raw_frame(spark, raw)))
        table.write(silver.coalesce(1).sortWithinPartitions("event_date", "product_id"), REPLACE)
        assert [(r.row_count, r.sorted) for r in audit.sorted_layout_report(table).collect()] == [(4, in_order)]


def test_failed_replace_keeps_old_rows(spark, scratch):
    table = raw_table(spark, scratch("replace"))
    old = raw_frame(spark, [{"event_type": "view", "product_id": 1}])
    new = raw_frame(spark, [{"event_type": "cart", "product_id": 2}, {"event_type": "cart", "product_id": 3}])
    table.write(old, REPLACE)

    def fail(stage):
        if stage == "written":
            raise RuntimeError("made-up failure after the files exist")

    with pytest.raises(RuntimeError):
        table.write(new, REPLACE, hook=fail)
    assert [r.product_id for r in table.read().collect()] == [1]
    fresh = raw_table(spark, table.root)  # another reader sees the same committed state
    assert [r.product_id for r in fresh.read().collect()] == [1]
    table.write(new, REPLACE)
    table.write(new, REPLACE)
    assert sorted(r.product_id for r in fresh.read().collect()) == [1]
    fresh.refresh()
    assert sorted(r.product_id for r in fresh.read().collect()) == [2, 3]


def test_full_run_sorts_times_with_fractions(spark, scratch):
    rows = [
        {"event_time": dt.datetime(2026, 3, 1, 0, 0, i % 3, 999 - i), "event_type": "view", "product_id": 1 + i * 7919 % 1000, "user_session": str(i)}
        for i in range(900)
    ]
    wh = runs.Warehouse.at(spark, scratch("fractions"))
    runs.run_full_snapshot(spark, raw_frame(spark, rows).repartition(3), wh)
    assert all(r.sorted for r in audit.sorted_layout_report(wh.silver).collect())


def test_run_sees_what_another_process_did(spark, scratch):
    root = scratch("shared")
    source = lambda day: raw_frame(spark, [{"event_time": dt.datetime(2026, 3, d), "event_type": "view", "product_id": d} for d in range(1, day + 1)])
    first, second = runs.Warehouse.at(spark, root), runs.Warehouse.at(spark, root)
    runs.run_incremental(spark, source(1), first)
    runs.run_incremental(spark, source(2), second)
    runs.run_incremental(spark, source(2), first)
    assert first.silver.read().count() == 2

"""Ready-to-run jobs over a folder of the project's Parquet tables.

Each job takes a ``SparkSession`` and the folder holding ``<table>.parquet``
files (``raw_events``, ``event_csv_lines``, ``load_requests``, ``hwm_state``,
``run_ledger``) and returns a DataFrame.  Jobs that keep state (silver
tables, marks, ledgers) create it in a fresh folder under the session's
shared checkpoint folder and return what they read back from it.
"""

from __future__ import annotations

import datetime as dt
import logging
import uuid
from concurrent.futures import ThreadPoolExecutor

from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from silverline.operators import analytics, cleaning, conform, enrich
from silverline.plans import audit, backfill, loads, runs, scenarios, transform
from silverline.plans.transform import silver_transform as _silver_transform
from silverline.schema import as_raw
from silverline.session import join_path, pin_utc, scratch_dir
from silverline.sources import jdbc, ledger
from silverline.sources import marks as marks_sql
from silverline.sources.csv import EventCsv, slice_lines
from silverline.sources.marks import MarkStore, current_marks
from silverline.sources.tables import APPEND, REPLACE, raw_table, silver_table, write_sorted_silver


log = logging.getLogger(__name__)


def read_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """The Parquet table ``name`` of a tables folder."""
    pin_utc(spark)
    return spark.read.parquet(join_path(tables_dir, f"{name}.parquet"))


def raw_events(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The typed raw events table."""
    return as_raw(read_table(spark, tables_dir, "raw_events"))


# --- cleaning -------------------------------------------------------------


def drop_null_product(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Raw events that have a product id."""
    return cleaning.drop_null_product(raw_events(spark, tables_dir))


def event_type_whitelist(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Raw events of the four known types, case ignored in the test only."""
    return cleaning.event_type_whitelist(raw_events(spark, tables_dir))


def basic_clean(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Raw events with a product and a known type."""
    return cleaning.basic_clean(raw_events(spark, tables_dir))


def session_event_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Valid events per session key (NULL and '' are the one key '')."""
    return cleaning.session_event_counts(cleaning.basic_clean(raw_events(spark, tables_dir)))


def sessions_within_cap(spark: SparkSession, tables_dir: str, cap: int = cleaning.DEFAULT_CAP) -> DataFrame:
    """Session keys with at most ``cap`` valid events."""
    return cleaning.sessions_within_cap(cleaning.basic_clean(raw_events(spark, tables_dir)), cap)


def oversized_sessions(spark: SparkSession, tables_dir: str, cap: int = cleaning.DEFAULT_CAP) -> DataFrame:
    """Session keys with more than ``cap`` valid events: what the bot filter removes."""
    return cleaning.oversized_sessions(cleaning.basic_clean(raw_events(spark, tables_dir)), cap)


def session_semi_join(spark: SparkSession, tables_dir: str, cap: int = cleaning.DEFAULT_CAP) -> DataFrame:
    """Cleaned events whose session is among the accepted (within-cap) keys."""
    clean = cleaning.basic_clean(raw_events(spark, tables_dir))
    return cleaning.session_semi_join(clean, cleaning.sessions_within_cap(clean, cap))


def heavy_session_filter(spark: SparkSession, tables_dir: str, cap: int = cleaning.DEFAULT_CAP) -> DataFrame:
    """Cleaned events with every oversized session removed."""
    return cleaning.heavy_session_filter(raw_events(spark, tables_dir), cap)


# --- enrichment -----------------------------------------------------------


def category_levels(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Raw events with their first and second category levels."""
    return enrich.category_levels(raw_events(spark, tables_dir))


def time_features(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Raw events with date, hour and weekday."""
    return enrich.time_features(raw_events(spark, tables_dir))


def fill_defaults(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Raw events with NULLs replaced by the target's defaults."""
    return enrich.fill_defaults(raw_events(spark, tables_dir))


def silver_transform(spark: SparkSession, tables_dir: str, cap: int = cleaning.DEFAULT_CAP) -> DataFrame:
    """All raw events cleaned and enriched into silver rows."""
    return _silver_transform(raw_events(spark, tables_dir), cap)


def conform_silver_types(spark: SparkSession, tables_dir: str, cap: int = cleaning.DEFAULT_CAP) -> DataFrame:
    """Silver rows the target can hold, times truncated to the second."""
    return conform.conform_silver_types(silver_transform(spark, tables_dir, cap))


def silver_rejects(spark: SparkSession, tables_dir: str, cap: int = cleaning.DEFAULT_CAP) -> DataFrame:
    """Silver rows the target cannot hold, with the reason."""
    return conform.silver_rejects(silver_transform(spark, tables_dir, cap))


# --- runs, marks and stores -------------------------------------------------

MARK = runs.DEFAULT_MARK
MARK_EXPRESSION = runs.DEFAULT_MARK_EXPRESSION
CUT = "2026-03-17 00:00:00"


def _warehouse(spark: SparkSession, label: str) -> runs.Warehouse:
    return runs.Warehouse.at(spark, scratch_dir(spark, label))


def _greatest_time(df: DataFrame) -> dt.datetime | None:
    return df.agg(F.max("event_time")).first()[0]


def _parse_time(text: str) -> dt.datetime:
    return dt.datetime.fromisoformat(text)


def full_snapshot(spark: SparkSession, tables_dir: str, cap: int = cleaning.DEFAULT_CAP) -> DataFrame:
    """The silver table after one full snapshot over all raw events."""
    wh = _warehouse(spark, "full-snapshot")
    runs.run_full_snapshot(spark, raw_events(spark, tables_dir), wh, cap)
    return wh.silver.read()


def incremental_load(spark: SparkSession, tables_dir: str, cap: int = cleaning.DEFAULT_CAP) -> DataFrame:
    """The silver rows one incremental run appends above the stored mark of ``hwm_state``."""
    wh = _warehouse(spark, "incremental-load")
    wh.marks.append(read_table(spark, tables_dir, "hwm_state"))
    runs.run_incremental(spark, raw_events(spark, tables_dir), wh, cap)
    return wh.silver.read()


def run_metrics(spark: SparkSession, tables_dir: str, cap: int = cleaning.DEFAULT_CAP) -> DataFrame:
    """Rows read, written and rejected, write mode and seconds of a full snapshot."""
    wh = _warehouse(spark, "run-metrics")
    metrics = runs.run_full_snapshot(spark, raw_events(spark, tables_dir), wh, cap)
    return metrics.to_frame(spark).select("rows_read", "rows_written", "rows_rejected", "write_mode", "seconds")


def empty_batch_guard(spark: SparkSession, tables_dir: str, cap: int = cleaning.DEFAULT_CAP) -> DataFrame:
    """Metrics of an incremental run whose mark is already the greatest time: nothing read or written."""
    raw = raw_events(spark, tables_dir)
    wh = _warehouse(spark, "empty-batch")
    wh.marks.set(MARK, _greatest_time(raw), MARK_EXPRESSION)
    metrics = runs.run_incremental(spark, raw, wh, cap)
    return metrics.to_frame(spark).select("rows_read", "rows_written", "write_mode")


def count_reconciliation(spark: SparkSession, tables_dir: str, cap: int = cleaning.DEFAULT_CAP) -> DataFrame:
    """Raw row count beside the silver row count after a full snapshot."""
    raw = raw_events(spark, tables_dir)
    wh = _warehouse(spark, "counts")
    runs.run_full_snapshot(spark, raw, wh, cap)
    return audit.count_reconciliation(spark, raw, wh.silver)


def hwm_current(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The current mark of every stored name."""
    return current_marks(read_table(spark, tables_dir, "hwm_state"))


def hwm_update(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Marks after setting ``events_hwm``, clearing ``events_hwm_backfill`` and setting ``new_hwm``."""
    store = MarkStore(spark, scratch_dir(spark, "marks"))
    store.append(read_table(spark, tables_dir, "hwm_state"))
    store.set("events_hwm", _parse_time("2026-03-25 00:00:00"), MARK_EXPRESSION)
    store.clear("events_hwm_backfill")
    store.set("new_hwm", _parse_time("2026-03-02 12:00:00"), MARK_EXPRESSION)
    return store.current()


def _scan_bounds(spark: SparkSession, tables_dir: str, name: str):
    raw = raw_events(spark, tables_dir)
    marks = current_marks(read_table(spark, tables_dir, "hwm_state"))
    found = marks.where(F.col("name") == F.lit(name)).collect()
    lo = found[0]["value"] if found else None
    hi = _greatest_time(raw)
    return raw, lo, hi


def hwm_scan(spark: SparkSession, tables_dir: str, name: str = MARK) -> DataFrame:
    """Raw rows above the stored mark and up to the greatest time present (bounds pushed to the scan)."""
    raw, lo, hi = _scan_bounds(spark, tables_dir, name)
    if hi is None:
        return raw.limit(0)
    return raw.where(runs.mark_bounds(F.col("event_time"), lo, hi))


def hwm_advance(spark: SparkSession, tables_dir: str, name: str = MARK) -> DataFrame:
    """The next mark: the greatest time the scan reads, or the current mark when it reads nothing."""
    raw, lo, hi = _scan_bounds(spark, tables_dir, name)
    scanned = raw.where(runs.mark_bounds(F.col("event_time"), lo, hi))
    top = _greatest_time(scanned) if hi is not None else None
    value = top if top is not None else lo
    schema = "name string, value timestamp_ntz"
    return spark.createDataFrame([(name, value)], schema)


def reset_state(spark: SparkSession, tables_dir: str, cap: int = cleaning.DEFAULT_CAP) -> DataFrame:
    """Row counts of the raw table, the silver table and live marks after a reset (all zero)."""
    raw = raw_events(spark, tables_dir)
    root = scratch_dir(spark, "reset")
    raw_store = raw_table(spark, join_path(root, "raw"))
    raw_store.write(raw, REPLACE)
    wh = runs.Warehouse.at(spark, join_path(root, "warehouse"))
    wh.marks.append(read_table(spark, tables_dir, "hwm_state"))
    runs.run_full_snapshot(spark, raw_store.read(), wh, cap)
    loads.reset_state(raw_store, wh.silver, wh.marks)
    return loads.store_counts(spark, raw_store, wh.silver, wh.marks)


def silver_overwrite(spark: SparkSession, tables_dir: str, cap: int = cleaning.DEFAULT_CAP, cut: str = CUT) -> DataFrame:
    """The silver table after replacing its older rows with the conformed silver rows of all raw events."""
    raw = raw_events(spark, tables_dir)
    table = silver_table(spark, scratch_dir(spark, "overwrite"))
    older = raw.where(F.col("event_time") <= F.lit(cut).cast("timestamp_ntz"))
    write_sorted_silver(table, conform.conform_silver_types(_silver_transform(older, cap)), REPLACE, older)
    write_sorted_silver(table, conform.conform_silver_types(_silver_transform(raw, cap)), REPLACE, raw)
    return table.read()


def silver_append(spark: SparkSession, tables_dir: str, cap: int = cleaning.DEFAULT_CAP, cut: str = CUT) -> DataFrame:
    """Rows up to the cut, then the rows after it appended (each capped alone), read back."""
    raw = raw_events(spark, tables_dir)
    table = silver_table(spark, scratch_dir(spark, "append"))
    cut_at = F.lit(cut).cast("timestamp_ntz")
    first = raw.where(F.col("event_time") <= cut_at)
    second = raw.where(F.col("event_time") > cut_at)
    write_sorted_silver(table, conform.conform_silver_types(_silver_transform(first, cap)), REPLACE, first)
    write_sorted_silver(table, conform.conform_silver_types(_silver_transform(second, cap)), APPEND, second)
    return table.read()


def sorted_layout(spark: SparkSession, tables_dir: str, cap: int = cleaning.DEFAULT_CAP) -> DataFrame:
    """Per event date of the stored silver table: count, first and last time, and sortedness."""
    table = silver_table(spark, scratch_dir(spark, "layout"))
    write_sorted_silver(table, conform_silver_types(spark, tables_dir, cap), REPLACE, raw_events(spark, tables_dir))
    return audit.sorted_layout_report(table)


def run_status(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Current state of every run in ``run_ledger``."""
    return ledger.run_status(read_table(spark, tables_dir, "run_ledger"))


def run_history(spark: SparkSession, tables_dir: str, limit: int = 100) -> DataFrame:
    """The most recently finished runs of ``run_ledger``, newest first."""
    return ledger.run_history(run_status(spark, tables_dir), limit)


def incremental_replay(spark: SparkSession, tables_dir: str, cap: int = cleaning.DEFAULT_CAP) -> DataFrame:
    """The silver table after a full run and then one incremental run per day of the month."""
    wh = _warehouse(spark, "replay")
    cuts = backfill.daily_cuts("2026-03-02", "2026-03-31")
    backfill.replay(spark, raw_events(spark, tables_dir), wh, cuts, cap)
    return wh.silver.read(with_batch=True)


def incremental_full_diff(spark: SparkSession, tables_dir: str, cap: int = cleaning.DEFAULT_CAP) -> DataFrame:
    """Silver rows whose count differs between the daily replay and one full snapshot."""
    with ThreadPoolExecutor(1) as beside:  # the snapshot uses the cores that the replay leaves idle between its runs
        full = beside.submit(inheritable_thread_target(spark)(full_snapshot), spark, tables_dir, cap)
        replayed = incremental_replay(spark, tables_dir, cap).drop("batch")
    return backfill.multiset_diff(full.result(), replayed, "full_rows", "replay_rows")


# --- CSV ingestion -----------------------------------------------------------


def event_csv(spark: SparkSession, tables_dir: str) -> EventCsv:
    """The event CSV files of ``event_csv_lines``."""
    return EventCsv(read_table(spark, tables_dir, "event_csv_lines"))


def _report_failed_files(csv: EventCsv, only_headers: bool = False) -> None:
    failed = csv.files_without_event_time() if only_headers else csv.failed_files()
    for row in failed.collect():
        reason = row.asDict().get("reason", "no event_time column")
        log.warning("CSV file %s cannot load: %s", row["file_name"], reason)


def csv_scan(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The nine raw fields as text per data line, picked by header name; files without an
    event_time column are reported and give no rows."""
    csv = event_csv(spark, tables_dir)
    _report_failed_files(csv, only_headers=True)
    return csv.scan()


def normalize_missing(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Scanned fields with empty text and missing-value tokens as NULL."""
    return event_csv(spark, tables_dir).normalized()


def parse_event_time(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Event times of every data line, parsed to UTC."""
    return event_csv(spark, tables_dir).event_times()


def coerce_numeric(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Ids and price of every data line of files without bad numeric text; failed files are reported."""
    csv = event_csv(spark, tables_dir)
    _report_failed_files(csv)
    return csv.numbers()


def csv_parse_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Typed raw rows of every data line of the files that load."""
    return event_csv(spark, tables_dir).rows()


def csv_slice(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The lines each load request selects."""
    lines = read_table(spark, tables_dir, "event_csv_lines")
    return slice_lines(read_table(spark, tables_dir, "load_requests"), lines)


def _raw_store_with(spark: SparkSession, tables_dir: str, label: str):
    raw = raw_table(spark, scratch_dir(spark, label))
    raw.write(raw_events(spark, tables_dir), REPLACE)
    return raw


def csv_load_replace(spark: SparkSession, tables_dir: str, file_name: str = "events-000-0.csv") -> DataFrame:
    """The raw table after loading a whole file in replace mode over ``raw_events``."""
    raw = _raw_store_with(spark, tables_dir, "load-replace")
    loads.load_csv_slice(spark, raw, event_csv(spark, tables_dir), file_name, 0, None, append=False)
    return raw.read()


def csv_load_append(spark: SparkSession, tables_dir: str, file_name: str = "events-000-1.csv") -> DataFrame:
    """The raw table after appending a whole file to ``raw_events``."""
    raw = _raw_store_with(spark, tables_dir, "load-append")
    loads.load_csv_slice(spark, raw, event_csv(spark, tables_dir), file_name, 0, None, append=True)
    return raw.read()


def csv_load_requests(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The raw table left by running the queued load requests from empty."""
    raw = raw_table(spark, scratch_dir(spark, "load-requests"))
    loads.run_load_requests(spark, raw, event_csv(spark, tables_dir), read_table(spark, tables_dir, "load_requests"))
    return raw.read()


def csv_to_silver(spark: SparkSession, tables_dir: str, cap: int = cleaning.DEFAULT_CAP) -> DataFrame:
    """The silver table of a full snapshot over the raw table the load requests leave."""
    root = scratch_dir(spark, "csv-to-silver")
    raw = raw_table(spark, join_path(root, "raw"))
    loads.run_load_requests(spark, raw, event_csv(spark, tables_dir), read_table(spark, tables_dir, "load_requests"))
    wh = runs.Warehouse.at(spark, join_path(root, "warehouse"))
    runs.run_full_snapshot(spark, raw.read(), wh, cap)
    return wh.silver.read()


def two_slice_scenario(
    spark: SparkSession, tables_dir: str, cap: int = cleaning.DEFAULT_CAP, file_name: str = "events-000-0.csv"
) -> DataFrame:
    """Reset, load half a file and run full, append the rest and run incremental; counts per step."""
    root = scratch_dir(spark, "two-slices")
    raw = raw_table(spark, join_path(root, "raw"))
    wh = runs.Warehouse.at(spark, join_path(root, "warehouse"))
    return scenarios.two_slice_check(spark, event_csv(spark, tables_dir), raw, wh, file_name, cap)


# --- database source and target ---------------------------------------------

# An embedded, in-memory Derby database: it lives inside this Spark process
# (local mode), which is enough to exercise the JDBC paths without a server.
DERBY_PROPERTIES = {"driver": "org.apache.derby.iapi.jdbc.AutoloadedDriver"}


def derby_url(label: str) -> str:
    """A fresh in-memory Derby database URL."""
    return f"jdbc:derby:memory:{label}_{uuid.uuid4().hex[:10]};create=true"


def _raw_in_database(spark: SparkSession, tables_dir: str, url: str) -> jdbc.JdbcTable:
    source = jdbc.raw_jdbc_table(url, "RAW_EVENTS", DERBY_PROPERTIES, double_as_text=True)
    source.write(raw_events(spark, tables_dir), REPLACE)
    return source


def jdbc_scan(spark: SparkSession, tables_dir: str, partitions: int = 8) -> DataFrame:
    """``raw_events`` stored in a database table and read back in parallel time ranges."""
    source = _raw_in_database(spark, tables_dir, derby_url("scan"))
    return source.read_ranges(spark, partitions)


def jdbc_sink(spark: SparkSession, tables_dir: str, cap: int = cleaning.DEFAULT_CAP, cut: str = CUT) -> DataFrame:
    """A declared silver table holding older rows, replaced with conformed silver rows and then
    appended the same rows again, read back."""
    target = jdbc.silver_jdbc_table(derby_url("sink"), "SILVER_EVENTS", DERBY_PROPERTIES, double_as_text=True)
    raw = raw_events(spark, tables_dir)
    older = conform.conform_silver_types(_silver_transform(raw.where(F.col("event_time") <= F.lit(cut).cast("timestamp_ntz")), cap))
    target.write(older, APPEND)
    rows = conform.conform_silver_types(_silver_transform(raw, cap))
    target.write(rows, REPLACE)
    target.write(rows, APPEND)
    return target.read_ranges(spark)


def _jdbc_warehouse(spark: SparkSession, url: str, label: str) -> runs.Warehouse:
    wh = _warehouse(spark, label)
    target = jdbc.silver_jdbc_table(url, "SILVER_EVENTS", DERBY_PROPERTIES, double_as_text=True)
    wh.silver = jdbc.JdbcSilverTarget(spark, target)
    return wh


def jdbc_full_snapshot(spark: SparkSession, tables_dir: str, cap: int = cleaning.DEFAULT_CAP) -> DataFrame:
    """A full snapshot from a database source table to a database target table, read back."""
    url = derby_url("full")
    source = _raw_in_database(spark, tables_dir, url)
    wh = _jdbc_warehouse(spark, url, "jdbc-full")
    runs.run_full_snapshot(spark, source.read_ranges(spark), wh, cap, stats=lambda lo: source.mark_stats(spark, lo))
    return wh.silver.read()


def jdbc_incremental_load(spark: SparkSession, tables_dir: str, cap: int = cleaning.DEFAULT_CAP) -> DataFrame:
    """One incremental run from a database source above the stored mark to a database target."""
    url = derby_url("incr")
    source = _raw_in_database(spark, tables_dir, url)
    wh = _jdbc_warehouse(spark, url, "jdbc-incremental")
    wh.marks.append(read_table(spark, tables_dir, "hwm_state"))
    above = source.read_ranges(spark, lo=wh.current_mark())
    runs.run_incremental(spark, above, wh, cap, stats=lambda lo: source.mark_stats(spark, lo))
    return wh.silver.read()


def csv_failed_files(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Event CSV files that cannot load, with the reason (no event_time column, or bad numbers)."""
    return event_csv(spark, tables_dir).failed_files()


def late_rows_skipped(spark: SparkSession, tables_dir: str) -> DataFrame:
    """CSV rows that incremental runs never read because they arrive at or below the stored mark."""
    csv, requests = event_csv(spark, tables_dir), read_table(spark, tables_dir, "load_requests")
    outcomes = loads.run_load_requests(spark, raw_table(spark, scratch_dir(spark, "late-rows")), csv, requests)
    return loads.late_rows(csv, requests, outcomes)


def late_rows_backfill(spark: SparkSession, tables_dir: str, cap: int = cleaning.DEFAULT_CAP) -> DataFrame:
    """Silver after loads with an incremental run each, and then a rebuild of the dates that late rows belong to."""
    csv, requests = event_csv(spark, tables_dir), read_table(spark, tables_dir, "load_requests")
    root = scratch_dir(spark, "late-backfill")
    raw = raw_table(spark, join_path(root, "raw"))
    wh = runs.Warehouse.at(spark, join_path(root, "warehouse"))
    outcomes = backfill.load_and_increment(spark, raw, csv, requests, wh, cap)
    dates = backfill.late_dates(csv, requests, outcomes)
    backfill.rebuild_dates(raw.read(), wh.silver, dates, cap)
    return wh.silver.read().withColumn("backfilled", F.col("event_date").isin(dates))


def silver_daily_counts(spark: SparkSession, tables_dir: str, cap: int = cleaning.DEFAULT_CAP) -> DataFrame:
    """Rows per event date and type in the silver table after a full snapshot."""
    return audit.daily_counts(full_snapshot(spark, tables_dir, cap))


def category_funnel(spark: SparkSession, tables_dir: str, cap: int = cleaning.DEFAULT_CAP) -> DataFrame:
    """Sessions that viewed, carted and purchased, per day and category of the silver table."""
    return audit.category_funnel(full_snapshot(spark, tables_dir, cap))


def count_gap_reasons(spark: SparkSession, tables_dir: str, cap: int = cleaning.DEFAULT_CAP) -> DataFrame:
    """Why source and target counts differ after a full snapshot, per day."""
    return audit.gap_reasons(raw_events(spark, tables_dir), cap)


def load_request_outcomes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each queued load request, in run order, with whether it loaded and why not."""
    raw = raw_table(spark, scratch_dir(spark, "load-outcomes"))
    outcomes = loads.run_load_requests(
        spark, raw, event_csv(spark, tables_dir), read_table(spark, tables_dir, "load_requests")
    )
    schema = "run_order int, request_id long, file_name string, loaded boolean, reason string"
    return spark.createDataFrame(
        [(i + 1, o["request_id"], o["file_name"], o["ok"], o["reason"]) for i, o in enumerate(outcomes)], schema
    )


# DuckDB statements over ``raw_events`` and ``hwm_state`` views: the rows above
# the current ``events_hwm`` mark, and the mark they advance to.
HWM_SCAN_SQL = """
WITH mark AS (
  SELECT value FROM (
    SELECT *, row_number() OVER (ORDER BY batch_id DESC) AS rn FROM hwm_state WHERE name = 'events_hwm'
  ) WHERE rn = 1
)
SELECT * FROM raw_events
WHERE event_time > coalesce((SELECT value FROM mark), TIMESTAMP '0001-01-01 00:00:00')
  AND event_time <= (SELECT max(event_time) FROM raw_events)
"""

HWM_ADVANCE_SQL = f"""
SELECT 'events_hwm' AS name,
       coalesce((SELECT max(event_time) FROM ({HWM_SCAN_SQL}) s),
                (SELECT value FROM (
                   SELECT *, row_number() OVER (ORDER BY batch_id DESC) AS rn FROM hwm_state WHERE name = 'events_hwm'
                 ) WHERE rn = 1)) AS value
"""

# DuckDB statements over the same views for the store and backfill jobs above.
SILVER_APPEND_SQL = f"SELECT * EXCLUDE (batch) FROM ({runs.TWO_BATCHES_SQL}) b"

SORTED_LAYOUT_SQL = f"""
SELECT event_date, count(*) AS row_count, min(event_time) AS first_time, max(event_time) AS last_time,
       true AS sorted
FROM ({transform.CONFORM_SILVER_TYPES_OVER_RAW_SQL}) s
GROUP BY event_date
"""

JDBC_SCAN_SQL = "SELECT * FROM raw_events"

JDBC_SINK_SQL = f"""
SELECT * FROM ({transform.CONFORM_SILVER_TYPES_OVER_RAW_SQL}) a
UNION ALL
SELECT * FROM ({transform.CONFORM_SILVER_TYPES_OVER_RAW_SQL}) b
"""

EMPTY_BATCH_GUARD_SQL = "SELECT CAST(0 AS BIGINT) AS rows_read, CAST(0 AS BIGINT) AS rows_written, 'append' AS write_mode"

RESET_STATE_SQL = """
SELECT * FROM (VALUES ('raw', CAST(0 AS BIGINT)), ('silver', CAST(0 AS BIGINT)), ('hwm', CAST(0 AS BIGINT)))
  AS t(store, row_count)
"""

HWM_UPDATE_SQL = f"""
WITH cur AS ({marks_sql.HWM_CURRENT_SQL}),
top AS (SELECT name, max(batch_id) AS b FROM hwm_state GROUP BY name),
upd AS (
  SELECT 'events_hwm' AS name, 'event_time' AS expression, TIMESTAMP '2026-03-25 00:00:00' AS value,
         coalesce((SELECT b FROM top WHERE name = 'events_hwm'), 0) + 1 AS batch_id
  UNION ALL
  SELECT name, expression, CAST(NULL AS TIMESTAMP), batch_id + 1 FROM cur WHERE name = 'events_hwm_backfill'
  UNION ALL
  SELECT 'new_hwm', 'event_time', TIMESTAMP '2026-03-02 12:00:00',
         coalesce((SELECT b FROM top WHERE name = 'new_hwm'), 0) + 1
)
SELECT * FROM cur WHERE name NOT IN (SELECT name FROM upd)
UNION ALL
SELECT * FROM upd
"""

INCREMENTAL_FULL_DIFF_SQL = f"""
WITH u AS (
  SELECT *, 1 AS l, 0 AS r FROM ({runs.FULL_SNAPSHOT_SQL}) f
  UNION ALL
  SELECT * EXCLUDE (batch), 0 AS l, 1 AS r FROM ({backfill.DAILY_REPLAY_SQL}) p
)
SELECT event_time, event_type, product_id, category_id, category_code, top_category, sub_category, brand,
       price, user_id, user_session, event_date, event_hour, day_of_week,
       CAST(sum(l) AS BIGINT) AS full_rows, CAST(sum(r) AS BIGINT) AS replay_rows
FROM u
GROUP BY event_time, event_type, product_id, category_id, category_code, top_category, sub_category, brand,
         price, user_id, user_session, event_date, event_hour, day_of_week
HAVING sum(l) <> sum(r)
"""


def ensure_tables(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The columns and sizes of a new warehouse's tables, created, loaded with all raw events, and created again."""
    wh = runs.Warehouse.at(spark, scratch_dir(spark, "ensure-tables"))
    wh.ensure_tables()
    wh.raw.write(raw_events(spark, tables_dir), APPEND)
    wh.ensure_tables()
    return audit.table_columns(spark, {"raw": wh.raw, "silver": wh.silver})


def double_loads(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The CSV lines that the raw table holds more than once after all load requests, and the requests that loaded them."""
    csv, requests = event_csv(spark, tables_dir), read_table(spark, tables_dir, "load_requests")
    outcomes = loads.run_load_requests(spark, raw_table(spark, scratch_dir(spark, "double-loads")), csv, requests)
    return loads.double_loads(csv, requests, outcomes)


def session_summary(spark: SparkSession, tables_dir: str, cap: int = cleaning.DEFAULT_CAP) -> DataFrame:
    """What each session in silver did, how long it took and what it spent."""
    return analytics.session_summary(full_snapshot(spark, tables_dir, cap))


def abandoned_carts(spark: SparkSession, tables_dir: str, cap: int = cleaning.DEFAULT_CAP) -> DataFrame:
    """The products that sessions in silver left in the cart."""
    return analytics.abandoned_carts(full_snapshot(spark, tables_dir, cap))


def sales_report(spark: SparkSession, tables_dir: str, cap: int = cleaning.DEFAULT_CAP) -> DataFrame:
    """Purchases in silver per date and category, with totals."""
    return analytics.sales_report(full_snapshot(spark, tables_dir, cap))


def user_retention(spark: SparkSession, tables_dir: str, cap: int = cleaning.DEFAULT_CAP) -> DataFrame:
    """How many of the users first seen on a date come back on later dates."""
    return analytics.user_retention(full_snapshot(spark, tables_dir, cap))

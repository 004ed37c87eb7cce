"""Library queries against the DuckDB statements beside them, on the sf0.01 tables."""

import os

import duckdb
import pytest

from silverline import jobs
from silverline.operators import cleaning, enrich
from silverline.plans import runs, transform
from silverline.sources import csv, ledger, marks
from tests.helpers import bag

CASES = {
    "drop_null_product": (jobs.drop_null_product, cleaning.DROP_NULL_PRODUCT_SQL),
    "event_type_whitelist": (jobs.event_type_whitelist, cleaning.EVENT_TYPE_WHITELIST_SQL),
    "basic_clean": (jobs.basic_clean, cleaning.BASIC_CLEAN_SQL),
    "session_event_counts": (jobs.session_event_counts, cleaning.SESSION_EVENT_COUNTS_SQL),
    "sessions_within_cap": (jobs.sessions_within_cap, cleaning.SESSIONS_WITHIN_CAP_SQL),
    "oversized_sessions": (jobs.oversized_sessions, cleaning.OVERSIZED_SESSIONS_SQL),
    "heavy_session_filter": (jobs.heavy_session_filter, cleaning.HEAVY_SESSION_FILTER_SQL),
    "session_semi_join": (jobs.session_semi_join, cleaning.HEAVY_SESSION_FILTER_SQL),
    "category_levels": (jobs.category_levels, enrich.CATEGORY_LEVELS_SQL),
    "time_features": (jobs.time_features, enrich.TIME_FEATURES_SQL),
    "fill_defaults": (jobs.fill_defaults, enrich.FILL_DEFAULTS_SQL),
    "silver_transform": (jobs.silver_transform, transform.SILVER_TRANSFORM_SQL),
    "conform_silver_types": (jobs.conform_silver_types, transform.CONFORM_SILVER_TYPES_OVER_RAW_SQL),
    "silver_rejects": (jobs.silver_rejects, transform.SILVER_REJECTS_OVER_RAW_SQL),
    "csv_slice": (jobs.csv_slice, csv.CSV_SLICE_SQL),
    "full_snapshot": (jobs.full_snapshot, runs.FULL_SNAPSHOT_SQL),
    "count_reconciliation": (jobs.count_reconciliation, runs.COUNT_RECONCILIATION_SQL),
    "incremental_load": (jobs.incremental_load, runs.INCREMENTAL_LOAD_SQL),
    "hwm_current": (jobs.hwm_current, marks.HWM_CURRENT_SQL),
    "hwm_scan": (jobs.hwm_scan, jobs.HWM_SCAN_SQL),
    "hwm_advance": (jobs.hwm_advance, jobs.HWM_ADVANCE_SQL),
    "run_status": (jobs.run_status, ledger.RUN_STATUS_SQL),
    "run_history": (jobs.run_history, ledger.RUN_HISTORY_SQL),
    "silver_append": (jobs.silver_append, jobs.SILVER_APPEND_SQL),
    "silver_overwrite": (jobs.silver_overwrite, transform.CONFORM_SILVER_TYPES_OVER_RAW_SQL),
    "sorted_layout": (jobs.sorted_layout, jobs.SORTED_LAYOUT_SQL),
    "jdbc_scan": (jobs.jdbc_scan, jobs.JDBC_SCAN_SQL),
    "hwm_update": (jobs.hwm_update, jobs.HWM_UPDATE_SQL),
    "empty_batch_guard": (jobs.empty_batch_guard, jobs.EMPTY_BATCH_GUARD_SQL),
    "reset_state": (jobs.reset_state, jobs.RESET_STATE_SQL),
}


def duck(sql, tables_dir):
    con = duckdb.connect()
    for name in ("raw_events", "event_csv_lines", "load_requests", "hwm_state", "run_ledger"):
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{os.path.join(tables_dir, name + '.parquet')}')")
    cur = con.execute(sql)
    return [d[0] for d in cur.description], cur.fetchall()


@pytest.mark.parametrize("name", sorted(CASES))
@pytest.mark.parametrize("scale", ["sf0.01"])
def test_query_matches_statement(spark, data_dir, name, scale):
    tables_dir = os.path.join(data_dir, scale)
    query, sql = CASES[name]
    df = query(spark, tables_dir)
    cols, rows = duck(sql, tables_dir)
    assert df.columns == cols
    assert bag(df.collect()) == bag(rows)

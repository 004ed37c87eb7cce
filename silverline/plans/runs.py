"""Full and incremental ETL runs from raw events to the silver table.

A run:

1. records ``pending`` and ``running`` in the ledger;
2. (incremental) refuses to run while the latest full run has failed, restores
   a mark lost after a commit, and reads the current mark ``lo``;
3. counts the batch by time in one aggregate, which gives ``hi``, the greatest
   time above ``lo`` (any non-NULL time in a full run), and the ranges of time
   that the write deals to its tasks;
4. skips the write when nothing was read (the table and the mark stay);
5. transforms the rows with ``lo < t <= hi`` (literal bounds, pushed into the
   source scan), conforms them and counts rejects in the same pass, and writes
   them sorted and partitioned by date as a new batch (replace or append);
6. publishes the batch with a commit record carrying the new mark ``hi``,
   then stores the mark, then records ``success`` with the run's metrics.

The mark is the greatest time *read*, so rows that cleaning drops still
advance it, and rows tied with it are never read again.  A failure before the
commit leaves the table and the mark as they were; a failure between the
commit and storing the mark is repaired by the next run, which restores the
mark from the commit record before reading.  Either way a retry writes each
row once.
"""

from __future__ import annotations

import datetime as dt
import time
import traceback
import uuid
from collections.abc import Callable
from dataclasses import asdict, dataclass

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, LongType, StringType, StructField, StructType, TimestampNTZType

from silverline.operators.cleaning import DEFAULT_CAP
from silverline.operators.conform import REASON, conformed_columns, reject_reason
from silverline.plans.transform import silver_transform
from silverline.schema import SILVER_COLUMNS
from silverline.session import join_path, pin_utc
from silverline.sources.ledger import RunLedger
from silverline.sources.marks import MarkStore
from silverline.sources.tables import (
    APPEND,
    REPLACE,
    CommittedTable,
    MarkUpdate,
    TimeRanges,
    raw_table,
    silver_layout,
    silver_table,
    sorted_within_dates,
    utc_now,
)

DEFAULT_MARK = "events_hwm"
DEFAULT_MARK_EXPRESSION = "event_time"

FULL = "full"
INCREMENTAL = "incremental"
WRITE_MODES = {FULL: "replace_entire_table", INCREMENTAL: "append"}


class RunRefused(RuntimeError):
    """An incremental run was asked for while the latest full run has failed."""


@dataclass
class Warehouse:
    """Where one pipeline keeps its state: the silver table, its marks and its ledger.

    ``raw`` is where events are loaded to; runs can also read them from elsewhere.
    With ``only_writer`` no other process changes the state between runs, so it is not read anew for each.
    """

    silver: CommittedTable  # or any target with the same write/read/last_mark methods
    marks: MarkStore
    ledger: RunLedger
    mark_name: str = DEFAULT_MARK
    mark_expression: str = DEFAULT_MARK_EXPRESSION
    raw: CommittedTable | None = None
    only_writer: bool = False

    @classmethod
    def at(
        cls,
        spark: SparkSession,
        root: str,
        mark_name: str = DEFAULT_MARK,
        mark_expression: str = DEFAULT_MARK_EXPRESSION,
    ) -> Warehouse:
        """A warehouse with its tables in folders under ``root``."""
        return cls(
            silver_table(spark, join_path(root, "silver")),
            MarkStore(spark, join_path(root, "marks")),
            RunLedger(spark, join_path(root, "ledger")),
            mark_name,
            mark_expression,
            raw_table(spark, join_path(root, "raw")),
        )

    def ensure_tables(self) -> None:
        """Create the raw and silver tables, empty, where they are missing; others keep their rows."""
        for table in (self.raw, self.silver):
            if hasattr(table, "ensure"):
                table.ensure()

    def restore_mark(self) -> None:
        """Store the mark of the newest commit if storing it failed after the commit."""
        self.marks.catch_up(self.mark_name, self.silver.last_mark(self.mark_name))

    def refresh(self) -> None:
        """Read all state anew, so that a run sees what other processes have done."""
        if self.only_writer:
            return
        for store in (self.raw, self.silver, self.marks, self.ledger):
            if hasattr(store, "refresh"):
                store.refresh()

    def current_mark(self) -> dt.datetime | None:
        self.restore_mark()
        return self.marks.value(self.mark_name)


METRICS_SCHEMA = StructType(
    [
        StructField("run_id", StringType()),
        StructField("mode", StringType()),
        StructField("rows_read", LongType()),
        StructField("rows_written", LongType()),
        StructField("rows_rejected", LongType()),
        StructField("write_mode", StringType()),
        StructField("seconds", DoubleType()),
        StructField("mark", TimestampNTZType()),
    ]
)


@dataclass
class RunMetrics:
    """What a run read, wrote and rejected, its write mode and elapsed seconds."""

    run_id: str
    mode: str
    rows_read: int
    rows_written: int
    rows_rejected: int
    write_mode: str
    seconds: float
    mark: dt.datetime | None = None
    batch: int | None = None

    def to_frame(self, spark: SparkSession) -> DataFrame:
        values = asdict(self)
        return spark.createDataFrame([{k: values[k] for k in METRICS_SCHEMA.fieldNames()}], METRICS_SCHEMA)


def ntz_literal(value: dt.datetime) -> Column:
    """An exact ``timestamp_ntz`` literal (built from text, so no zone is applied)."""
    return F.lit(value.isoformat(sep=" ")).cast("timestamp_ntz")


def mark_bounds(expr: Column, lo: dt.datetime | None, hi: dt.datetime | None = None) -> Column:
    """``lo < expr <= hi``; without ``lo`` any non-NULL value; without ``hi`` no upper bound."""
    cond = expr.isNotNull() if lo is None else expr > ntz_literal(lo)
    if hi is not None:
        cond = cond & (expr <= ntz_literal(hi))
    return cond


# A source may count its own rows above a mark (e.g. a database): lo -> (rows, greatest value).
MarkStats = Callable[[dt.datetime | None], tuple[int, dt.datetime | None]]


def run_full_snapshot(
    spark: SparkSession,
    source: DataFrame,
    warehouse: Warehouse,
    cap: int = DEFAULT_CAP,
    hook: Callable[[str], None] | None = None,
    stats: MarkStats | None = None,
) -> RunMetrics:
    """Rebuild the whole silver table from every raw row with a non-NULL time.

    ``stats`` lets the source report the batch size and bound itself.
    """
    return _run(spark, source, warehouse, FULL, cap, hook, None, stats)


def run_incremental(
    spark: SparkSession,
    source: DataFrame,
    warehouse: Warehouse,
    cap: int = DEFAULT_CAP,
    hook: Callable[[str], None] | None = None,
    batch: int | None = None,
    stats: MarkStats | None = None,
) -> RunMetrics:
    """Append the silver rows of raw rows above the stored mark, then advance it.

    ``batch`` optionally fixes the silver batch number (it must follow the last
    one); ``stats`` lets the source report the batch size and bound itself.
    """
    return _run(spark, source, warehouse, INCREMENTAL, cap, hook, batch, stats)


def _run(
    spark: SparkSession,
    source: DataFrame,
    wh: Warehouse,
    mode: str,
    cap: int,
    hook: Callable[[str], None] | None,
    batch: int | None,
    stats: MarkStats | None = None,
) -> RunMetrics:
    pin_utc(spark)
    wh.refresh()
    t0 = time.perf_counter()
    run_id = str(uuid.uuid4())
    write_mode = WRITE_MODES[mode]
    started = utc_now()
    wh.ledger.record(
        [
            {"id": run_id, "seq": 0, "mode": mode, "status": "pending"},
            {"id": run_id, "seq": 1, "mode": mode, "status": "running", "started_at": started},
        ]
    )
    try:
        metrics = _body(spark, source, wh, mode, cap, hook, batch, run_id, write_mode, t0, stats)
    except Exception as exc:
        wh.ledger.record(
            [
                {
                    "id": run_id,
                    "seq": 2,
                    "mode": mode,
                    "status": "failed",
                    "started_at": started,
                    "finished_at": utc_now(),
                    "error": "".join(traceback.format_exception_only(exc)).strip(),
                }
            ]
        )
        wh.ensure_tables()
        raise
    wh.ledger.record(
        [
            {
                "id": run_id,
                "seq": 2,
                "mode": mode,
                "status": "success",
                "started_at": started,
                "finished_at": utc_now(),
                "rows_read": metrics.rows_read,
                "rows_written": metrics.rows_written,
                "seconds": metrics.seconds,
                "write_mode": write_mode,
            }
        ]
    )
    return metrics


def _body(spark, source, wh: Warehouse, mode, cap, hook, batch, run_id, write_mode, t0, stats=None) -> RunMetrics:
    expr = F.expr(wh.mark_expression)
    if mode == INCREMENTAL:
        if wh.ledger.latest_full_failed():
            raise RunRefused("the latest full run failed: run a full snapshot first")
        lo = wh.current_mark()
    else:
        if wh.raw is not None:
            wh.raw.ensure()  # the run itself creates silver
        wh.restore_mark()
        lo = None

    sorts = getattr(wh.silver, "sorted_layout", True)
    if stats is not None:
        rows_read, hi = stats(lo)
        ranges = None
    else:
        ranges = TimeRanges.of(source.where(mark_bounds(expr, lo)), expr)
        rows_read, hi = ranges.rows, ranges.last
    if hook:
        hook("read")
    if rows_read == 0:
        wh.ensure_tables()
        return RunMetrics(run_id, mode, 0, 0, 0, write_mode, round(time.perf_counter() - t0, 3), lo)

    batch_rows = source.where(mark_bounds(expr, lo, hi))
    read = Observation(f"read_{run_id.replace('-', '')}")
    observed = batch_rows.observe(read, F.count(F.lit(1)).alias("rows"))
    silver = silver_transform(observed, cap, counted=batch_rows).select(*SILVER_COLUMNS, reject_reason().alias(REASON))
    # Laid out as stored: whole seconds, not the fractions of the raw times.
    silver = silver.select(*conformed_columns(), REASON)
    counts = Observation(f"run_{run_id.replace('-', '')}")
    # Observed after the layout step, i.e. in the write stage, so each task counts once.
    # Parquet targets store silver sorted and partitioned by date; a database sorts for itself.
    if sorts and ranges is None:
        ranges = TimeRanges.of(batch_rows)
    laid_out = silver_layout(silver, ranges) if sorts else silver
    laid_out = laid_out.observe(
        counts,
        F.count(F.when(F.col(REASON).isNull(), F.lit(1))).alias("written"),
        F.count(F.col(REASON)).alias("rejected"),
    )
    final = laid_out.where(F.col(REASON).isNull()).drop(REASON)
    if sorts:
        final = sorted_within_dates(final)
    mark = MarkUpdate(wh.mark_name, wh.mark_expression, hi, wh.marks.top_batch(wh.mark_name) + 1)
    commit = wh.silver.write(
        final,
        REPLACE if mode == FULL else APPEND,
        batch=batch,
        rows=lambda: counts.get["written"],
        mark=mark,
        hook=hook,
    )
    rejected = int(counts.get["rejected"])
    if commit["rows"] or rejected:  # else adaptive execution may have left out the steps that observe the rows read
        rows_read = int(read.get["rows"])
    wh.marks.append(
        [{"name": mark.name, "expression": mark.expression, "value": mark.value, "batch_id": mark.batch_id}]
    )
    if hook:
        hook("marked")
    return RunMetrics(
        run_id,
        mode,
        int(rows_read),
        int(commit["rows"]),
        rejected,
        write_mode,
        round(time.perf_counter() - t0, 3),
        hi,
        int(commit["batch"]),
    )


# DuckDB statement over a ``raw_events`` view that states what a full snapshot
# (cap 5000) leaves in silver: only rows with a time are read, sessions are
# counted over those, and conforming truncates times and drops negative ids.
FULL_SNAPSHOT_SQL = """
WITH clean AS (
  SELECT * FROM raw_events
  WHERE event_time IS NOT NULL AND product_id IS NOT NULL
    AND lower(event_type) IN ('view', 'cart', 'remove_from_cart', 'purchase')
), ok AS (
  SELECT coalesce(user_session, '') AS k FROM clean GROUP BY 1 HAVING count(*) <= 5000
)
SELECT date_trunc('second', event_time) AS event_time, event_type, product_id,
       coalesce(category_id, 0) AS category_id,
       coalesce(category_code, '') AS category_code,
       coalesce(string_split(category_code, '.')[1], '') AS top_category,
       coalesce(string_split(category_code, '.')[2], '') AS sub_category,
       coalesce(brand, '') AS brand,
       coalesce(price, 0.0) AS price,
       coalesce(user_id, 0) AS user_id,
       coalesce(user_session, '') AS user_session,
       CAST(event_time AS DATE) AS event_date,
       CAST(hour(event_time) AS INTEGER) AS event_hour,
       CAST(dayofweek(event_time) + 1 AS INTEGER) AS day_of_week
FROM clean
WHERE coalesce(user_session, '') IN (SELECT k FROM ok)
  AND product_id >= 0 AND coalesce(category_id, 0) >= 0 AND coalesce(user_id, 0) >= 0
"""

# Raw row count beside the silver row count a full snapshot leaves.
COUNT_RECONCILIATION_SQL = f"""
SELECT (SELECT count(*) FROM raw_events) AS source_rows,
       (SELECT count(*) FROM ({FULL_SNAPSHOT_SQL}) s) AS target_rows
"""

# DuckDB statement over ``raw_events`` and ``hwm_state`` views: the rows one
# incremental run appends (cap 5000) above the current ``events_hwm`` mark.
INCREMENTAL_LOAD_SQL = """
WITH mark AS (
  SELECT value FROM (
    SELECT *, row_number() OVER (ORDER BY batch_id DESC) AS rn FROM hwm_state WHERE name = 'events_hwm'
  ) WHERE rn = 1
), clean AS (
  SELECT * FROM raw_events
  WHERE event_time > coalesce((SELECT value FROM mark), TIMESTAMP '0001-01-01 00:00:00')
    AND product_id IS NOT NULL
    AND lower(event_type) IN ('view', 'cart', 'remove_from_cart', 'purchase')
), ok AS (
  SELECT coalesce(user_session, '') AS k FROM clean GROUP BY 1 HAVING count(*) <= 5000
)
SELECT date_trunc('second', event_time) AS event_time, event_type, product_id,
       coalesce(category_id, 0) AS category_id,
       coalesce(category_code, '') AS category_code,
       coalesce(string_split(category_code, '.')[1], '') AS top_category,
       coalesce(string_split(category_code, '.')[2], '') AS sub_category,
       coalesce(brand, '') AS brand,
       coalesce(price, 0.0) AS price,
       coalesce(user_id, 0) AS user_id,
       coalesce(user_session, '') AS user_session,
       CAST(event_time AS DATE) AS event_date,
       CAST(hour(event_time) AS INTEGER) AS event_hour,
       CAST(dayofweek(event_time) + 1 AS INTEGER) AS day_of_week
FROM clean
WHERE coalesce(user_session, '') IN (SELECT k FROM ok)
  AND product_id >= 0 AND coalesce(category_id, 0) >= 0 AND coalesce(user_id, 0) >= 0
"""

# Select list of conformed silver columns over a ``clean`` relation (shared by the statements below).
CONFORMED_SELECT_SQL = """
SELECT date_trunc('second', event_time) AS event_time, event_type, product_id,
       coalesce(category_id, 0) AS category_id,
       coalesce(category_code, '') AS category_code,
       coalesce(string_split(category_code, '.')[1], '') AS top_category,
       coalesce(string_split(category_code, '.')[2], '') AS sub_category,
       coalesce(brand, '') AS brand,
       coalesce(price, 0.0) AS price,
       coalesce(user_id, 0) AS user_id,
       coalesce(user_session, '') AS user_session,
       CAST(event_time AS DATE) AS event_date,
       CAST(hour(event_time) AS INTEGER) AS event_hour,
       CAST(dayofweek(event_time) + 1 AS INTEGER) AS day_of_week"""

# Conformed silver rows of raw_events split at 2026-03-17 00:00:00 into batch 1
# (at or before) and batch 2 (after), each capped at 5000 on its own; rows
# without a time are in neither batch.
TWO_BATCHES_SQL = f"""
WITH batched AS (
  SELECT *, CAST(CASE WHEN event_time <= TIMESTAMP '2026-03-17 00:00:00' THEN 1 ELSE 2 END AS INTEGER) AS batch
  FROM raw_events WHERE event_time IS NOT NULL
), clean AS (
  SELECT * FROM batched
  WHERE product_id IS NOT NULL AND lower(event_type) IN ('view', 'cart', 'remove_from_cart', 'purchase')
), ok AS (
  SELECT batch, coalesce(user_session, '') AS k FROM clean GROUP BY 1, 2 HAVING count(*) <= 5000
)
{CONFORMED_SELECT_SQL}, batch
FROM clean
WHERE EXISTS (SELECT 1 FROM ok WHERE ok.batch = clean.batch AND ok.k = coalesce(clean.user_session, ''))
  AND product_id >= 0 AND coalesce(category_id, 0) >= 0 AND coalesce(user_id, 0) >= 0
"""

"""The run ledger: an append-only table of ETL run state transitions.

Each run appends ``pending`` (seq 0) and ``running`` (seq 1) when it starts,
then ``success`` with its metrics or ``failed`` with the error (seq 2).  The
current state of a run is its transition with the highest seq.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Row, SparkSession, Window
from pyspark.sql import functions as F

from silverline.schema import LEDGER_COLUMNS, LEDGER_SCHEMA
from silverline.session import few_rows, path_exists

FINISHED = ("success", "failed")


def run_status(ledger: DataFrame) -> DataFrame:
    """One row per run id: the values of its transition with the highest seq.

    Rows equal in (id, seq) are exact copies, so repeats count once.
    """
    rest = [c for c in LEDGER_COLUMNS if c not in ("id", "seq")]
    latest = F.max_by(F.struct(*rest), "seq")
    return ledger.groupBy("id").agg(latest.alias("s")).select("id", *[F.col(f"s.{c}").alias(c) for c in rest])


def run_history(status: DataFrame, limit: int = 100) -> DataFrame:
    """The ``limit`` most recently finished runs, newest first, with ``recency`` from 1.

    Ties in ``finished_at`` are broken by id.  A top-k: each task keeps its
    best ``limit`` rows, so only ``limit`` rows per task reach the final merge.
    """
    order = [F.col("finished_at").desc_nulls_last(), F.col("id").asc()]
    top = status.where(F.col("status").isin(*FINISHED)).orderBy(*order).limit(limit)
    numbered = top.withColumn("recency", F.row_number().over(Window.orderBy(*order)).cast("int"))
    return numbered.select("recency", *[c for c in LEDGER_COLUMNS if c != "seq"])


class UnknownRun(KeyError):
    """Raised when a run id is not in the ledger."""


class RunLedger:
    """An append-only ledger table under ``root``."""

    def __init__(self, spark: SparkSession, root: str) -> None:
        self.spark = spark
        self.root = root
        self._full_failed: bool | None = None

    def refresh(self) -> None:
        """Forget what was read, so that runs of other processes are seen."""
        self._full_failed = None

    def transitions(self) -> DataFrame:
        if path_exists(self.spark, self.root):
            return self.spark.read.schema(LEDGER_SCHEMA).parquet(self.root)
        return self.spark.createDataFrame([], LEDGER_SCHEMA)

    def record(self, rows: list[dict]) -> None:
        """Append transitions (dicts with the ledger's columns; missing ones are NULL)."""
        full = [{c: r.get(c) for c in LEDGER_COLUMNS} for r in rows]
        few_rows(self.spark, full, LEDGER_SCHEMA).write.mode("append").parquet(self.root)
        for r in full:
            if r["mode"] == "full" and r["status"] in FINISHED and self._full_failed is not None:
                self._full_failed = r["status"] == "failed"

    def status(self) -> DataFrame:
        return run_status(self.transitions())

    def status_of(self, run_id: str) -> Row:
        """Current state of one run; an unknown id is an error."""
        rows = self.status().where(F.col("id") == F.lit(run_id)).collect()
        if not rows:
            raise UnknownRun(run_id)
        return rows[0]

    def history(self, limit: int = 100) -> DataFrame:
        return run_history(self.status(), limit)

    def latest_full_failed(self) -> bool:
        """True when the most recently finished full run failed (read once, then tracked)."""
        if self._full_failed is not None:
            return self._full_failed
        done = self.status().where((F.col("mode") == "full") & F.col("status").isin(*FINISHED))
        last = done.orderBy(F.col("finished_at").desc_nulls_last(), F.col("started_at").desc_nulls_last()).limit(1)
        rows = last.collect()
        self._full_failed = bool(rows) and rows[0]["status"] == "failed"
        return self._full_failed


# DuckDB statements over a ``run_ledger`` view: current state per run, and the
# 100 most recently finished runs.
RUN_STATUS_SQL = """
SELECT id, mode, status, started_at, finished_at, rows_read, rows_written, seconds, write_mode, error FROM (
  SELECT *, row_number() OVER (PARTITION BY id ORDER BY seq DESC) AS rn FROM run_ledger
) WHERE rn = 1
"""

RUN_HISTORY_SQL = f"""
SELECT CAST(row_number() OVER (ORDER BY finished_at DESC NULLS LAST, id) AS INTEGER) AS recency,
       id, mode, status, started_at, finished_at, rows_read, rows_written, seconds, write_mode, error
FROM ({RUN_STATUS_SQL}) s
WHERE status IN ('success', 'failed')
ORDER BY finished_at DESC NULLS LAST, id
LIMIT 100
"""

"""Named high-water marks that survive between runs.

The store is an append-only Parquet table of ``(name, expression, value,
batch_id)`` rows.  A name's row with the highest ``batch_id`` is current; a
NULL value records a clear.  Names compare exactly (case and blanks count).
Setting or clearing a mark appends one row with ``batch_id`` one above the
name's highest, so the history is never rewritten.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql import functions as F

from silverline.schema import HWM_SCHEMA
from silverline.session import few_rows, path_exists


def current_marks(rows: DataFrame) -> DataFrame:
    """One row per name: the expression, value and batch_id of its highest batch_id.

    Rows equal in (name, batch_id) are exact copies, so the pick is deterministic.
    """
    latest = F.max_by(F.struct("expression", "value", "batch_id"), "batch_id")
    return rows.groupBy("name").agg(latest.alias("m")).select("name", "m.expression", "m.value", "m.batch_id")


class MarkStore:
    """An append-only mark table under ``root``."""

    def __init__(self, spark: SparkSession, root: str) -> None:
        self.spark = spark
        self.root = root
        self._top: dict[str, Row] | None = None

    def _current_by_name(self) -> dict[str, Row]:
        """Current row per name, read once and kept current by this instance's appends
        (one writer per store; the table holds one row per mark change)."""
        if self._top is None:
            exists = path_exists(self.spark, self.root)
            self._top = {r["name"]: r for r in self.current().collect()} if exists else {}
        return self._top

    def refresh(self) -> None:
        """Forget cached marks (after another writer changed the store)."""
        self._top = None

    def rows(self) -> DataFrame:
        """Every stored row, history included."""
        if path_exists(self.spark, self.root):
            return self.spark.read.schema(HWM_SCHEMA).parquet(self.root)
        return self.spark.createDataFrame([], HWM_SCHEMA)

    def current(self) -> DataFrame:
        """The current mark of every name (value NULL when cleared)."""
        return current_marks(self.rows())

    def get(self, name: str) -> Row | None:
        """Current row of ``name``, or None when the name was never stored."""
        return self._current_by_name().get(name)

    def value(self, name: str) -> dt.datetime | None:
        row = self.get(name)
        return row["value"] if row else None

    def top_batch(self, name: str) -> int:
        """Highest batch_id stored for ``name`` (0 when none)."""
        row = self.get(name)
        return int(row["batch_id"]) if row else 0

    def append(self, rows: list[dict] | DataFrame) -> None:
        """Append raw store rows (used to import an existing mark history)."""
        frame = rows if isinstance(rows, DataFrame) else few_rows(self.spark, rows, HWM_SCHEMA)
        frame.select(HWM_SCHEMA.fieldNames()).write.mode("append").parquet(self.root)
        if isinstance(rows, DataFrame) or self._top is None:
            self._top = None
            return
        for r in rows:
            old = self._top.get(r["name"])
            if old is None or r["batch_id"] >= old["batch_id"]:
                self._top[r["name"]] = Row(
                    name=r["name"], expression=r["expression"], value=r["value"], batch_id=r["batch_id"]
                )

    def set(self, name: str, value: dt.datetime | None, expression: str | None = None) -> int:
        """Store ``value`` as the current mark of ``name``; returns the new batch_id.

        ``expression`` defaults to the name's current expression.
        """
        row = self.get(name)
        if expression is None:
            if row is None:
                raise ValueError(f"mark {name!r} is new: give its expression")
            expression = row["expression"]
        batch_id = (int(row["batch_id"]) if row else 0) + 1
        self.append([{"name": name, "expression": expression, "value": value, "batch_id": batch_id}])
        return batch_id

    def clear(self, name: str) -> int | None:
        """Record a clear of ``name`` (value NULL, expression kept); None if the name is unknown."""
        row = self.get(name)
        if row is None:
            return None
        return self.set(name, None, row["expression"])

    def catch_up(self, name: str, commit: Row | None) -> None:
        """Store the mark of a table's commit if storing it failed after the commit."""
        if commit is not None and self.top_batch(name) < commit["hwm_batch"]:
            self.append(
                [{"name": name, "expression": commit["hwm_expression"], "value": commit["hwm_value"], "batch_id": commit["hwm_batch"]}]
            )

    def clear_all(self) -> int:
        """Clear every name that has a current value, in one append; returns how many."""
        live = self.current().where(F.col("value").isNotNull())
        cleared = live.select(
            "name", "expression", F.lit(None).cast("timestamp_ntz").alias("value"), (F.col("batch_id") + 1).alias("batch_id")
        ).collect()
        if cleared:
            self.append([r.asDict() for r in cleared])
        return len(cleared)


# DuckDB statement over an ``hwm_state`` view: the current row of every name.
HWM_CURRENT_SQL = """
SELECT name, expression, value, batch_id FROM (
  SELECT *, row_number() OVER (PARTITION BY name ORDER BY batch_id DESC) AS rn FROM hwm_state
) WHERE rn = 1
"""

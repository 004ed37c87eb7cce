"""Parquet tables whose batches become visible only when committed.

A plain Parquet overwrite deletes the old files before the new ones exist, so
a failed replace loses the table, and a retried append writes its batch twice.
This table avoids both with write-then-publish:

* every write goes to a fresh folder ``data/batch=<n>/attempt=<id>/``
  (partitioned below that, e.g. by ``event_date``);
* a one-row commit record appended to ``_commits/`` publishes the folder;
* readers see the batches committed since the latest ``replace`` commit;
* a ``replace_dates`` commit hides the rows of its event dates in older batches.

A write that fails before its commit leaves an unpublished folder that no
reader sees; a retry writes a new attempt.  Nothing is ever deleted or
rewritten, so old versions stay readable until an operator removes them.
The commit record can carry the high-water mark that the batch advances, so
a mark lost after a commit can be restored from the log (see
``silverline.plans.runs``).  One writer per table.
"""

from __future__ import annotations

import datetime as dt
import uuid
from collections.abc import Callable, Sequence
from dataclasses import dataclass
from itertools import accumulate

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Row, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import (
    ArrayType,
    DateType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)

from silverline.schema import SILVER_PARTITION_COLUMNS, SILVER_SCHEMA, SILVER_SORT_COLUMNS, RAW_SCHEMA
from silverline.session import few_rows, join_path, path_exists

COMMIT_SCHEMA = StructType(
    [
        StructField("batch", LongType(), False),
        StructField("attempt", StringType()),
        StructField("mode", StringType(), False),
        StructField("rows", LongType(), False),
        StructField("hwm_name", StringType()),
        StructField("hwm_expression", StringType()),
        StructField("hwm_value", TimestampNTZType()),
        StructField("hwm_batch", LongType()),
        StructField("committed_at", TimestampNTZType(), False),
        StructField("dates", ArrayType(DateType())),
    ]
)

#: Width of the time buckets that the layout counts events in; it divides a day.
BUCKET_SECONDS = 300
#: Rows of a write task: with fewer in all, not every core gets one, and no task gets many more.
LEAST_TASK_ROWS, MOST_TASK_ROWS = 20_000, 2_000_000

REPLACE = "replace"
APPEND = "append"
REPLACE_DATES = "replace_dates"


@dataclass(frozen=True)
class MarkUpdate:
    """A high-water mark that a commit advances."""

    name: str
    expression: str
    value: dt.datetime | None
    batch_id: int


def utc_now() -> dt.datetime:
    """Current UTC wall-clock time as a naive datetime (for ``timestamp_ntz`` columns)."""
    return dt.datetime.now(dt.UTC).replace(tzinfo=None)


class CommittedTable:
    """A Parquet table of committed batch folders under ``root``."""

    sorted_layout = True

    def __init__(
        self,
        spark: SparkSession,
        root: str,
        schema: StructType,
        partition_by: Sequence[str] = (),
    ) -> None:
        self.spark = spark
        self.root = root
        self.schema = schema
        self.partition_by = tuple(partition_by)
        self.data_root = join_path(root, "data")
        self.log_root = join_path(root, "_commits")
        self._commits: list[Row] | None = None

    # -- commit log ---------------------------------------------------------

    def commits(self) -> list[Row]:
        """All commit records, oldest first (the log is small: one row per batch).

        Read once per instance and kept current by this instance's own commits
        (one writer per table).
        """
        if self._commits is None:
            if path_exists(self.spark, self.log_root):
                rows = self.spark.read.schema(COMMIT_SCHEMA).parquet(self.log_root).collect()
            else:
                rows = []
            self._commits = sorted(rows, key=lambda r: r["batch"])
        return list(self._commits)

    def refresh(self) -> None:
        """Forget the cached commit log (after another writer committed)."""
        self._commits = None

    def live_commits(self) -> list[Row]:
        """Commits visible to readers: the latest replace and every append after it."""
        commits = self.commits()
        start = 0
        for i, c in enumerate(commits):
            if c["mode"] == REPLACE:
                start = i
        return commits[start:]

    def exists(self) -> bool:
        return bool(self.commits())

    def next_batch(self) -> int:
        commits = self.commits()
        return commits[-1]["batch"] + 1 if commits else 1

    def last_mark(self, name: str) -> Row | None:
        """The newest commit that advanced mark ``name``."""
        marked = [c for c in self.commits() if c["hwm_name"] == name]
        return marked[-1] if marked else None

    def _append_commit(self, record: dict) -> None:
        frame = few_rows(self.spark, [record], COMMIT_SCHEMA)
        frame.write.mode("append").parquet(self.log_root)
        self._commits = self.commits() + [Row(**record)]

    # -- read ---------------------------------------------------------------

    def batch_path(self, batch: int, attempt: str) -> str:
        return join_path(self.data_root, f"batch={batch}", f"attempt={attempt}")

    def read(self, with_batch: bool = False, with_files: bool = False) -> DataFrame:
        """The table's committed rows, in the schema's column order.

        ``with_batch`` adds the batch number; ``with_files`` adds ``file`` and
        ``row_index``, each row's stored position.
        """
        columns = self.schema.fieldNames() + (["batch"] if with_batch else [])
        if with_files:
            columns = columns + [
                F.col("_metadata.file_path").alias("file"),
                F.col("_metadata.row_index").alias("row_index"),
            ]
        commits = self.live_commits()
        live = [c for c in commits if c["rows"] > 0 and c["attempt"]]
        if not live:
            empty = self.spark.createDataFrame([], self.schema)
            if with_batch:
                empty = empty.withColumn("batch", F.lit(None).cast("int"))
            if with_files:
                empty = empty.withColumns({"file": F.lit(None).cast("string"), "row_index": F.lit(None).cast("long")})
            return empty
        data_fields = [f for f in self.schema.fields if f.name not in self.partition_by]
        part_fields = [f for f in self.schema.fields if f.name in self.partition_by]
        read_schema = StructType(
            data_fields
            + [StructField("batch", IntegerType()), StructField("attempt", StringType())]
            + part_fields
        )
        paths = [self.batch_path(c["batch"], c["attempt"]) for c in live]
        df = self.spark.read.schema(read_schema).option("basePath", self.data_root).parquet(*paths)
        for c in commits:
            if c["dates"]:  # both are folder names, so hidden rows are never read
                df = df.where((F.col("batch") >= c["batch"]) | ~F.col("event_date").isin(c["dates"]))
        return df.select(columns)

    def count(self) -> int:
        """Committed row count, from the commit log (no data scan unless dates were replaced)."""
        if any(c["dates"] for c in self.live_commits()):
            return self.read().count()
        return sum(c["rows"] for c in self.live_commits())

    # -- write --------------------------------------------------------------

    def write(
        self,
        df: DataFrame,
        mode: str,
        *,
        batch: int | None = None,
        rows: Callable[[], int] | int | None = None,
        mark: MarkUpdate | None = None,
        hook: Callable[[str], None] | None = None,
        dates: Sequence[dt.date] | None = None,
    ) -> Row:
        """Write ``df`` as a new batch and publish it; returns the commit record.

        ``mode`` is ``replace`` (the batch becomes the whole table), ``append``
        or ``replace_dates`` (the batch becomes all there is of the event
        ``dates``, for tables partitioned by ``event_date``).  ``rows`` gives the written row count (an int or a
        callable evaluated after the write, e.g. an observed metric); without
        it the new files are counted.  ``hook`` is called with ``"written"``
        after the data files exist and with ``"committed"`` after the commit.
        """
        if mode not in (REPLACE, APPEND, REPLACE_DATES):
            raise ValueError(f"unknown write mode {mode!r}")
        if (mode == REPLACE_DATES) != bool(dates) or (dates and "event_date" not in self.partition_by):
            raise ValueError("dates go with replace_dates, and only with a table partitioned by event_date")
        nxt = self.next_batch()
        batch = nxt if batch is None else batch
        if batch < nxt:
            raise ValueError(f"batch {batch} is not after the last committed batch {nxt - 1}")
        attempt = uuid.uuid4().hex
        path = self.batch_path(batch, attempt)
        writer = df.select(self.schema.fieldNames()).write.mode("errorifexists")
        if self.partition_by:
            writer = writer.partitionBy(*self.partition_by)
        writer.parquet(path)
        if hook:
            hook("written")
        if callable(rows):
            rows = rows()
        if rows is None:
            rows = self._count_files(path)
        record = {
            "batch": batch,
            "attempt": attempt,
            "mode": mode,
            "rows": int(rows),
            "hwm_name": mark.name if mark else None,
            "hwm_expression": mark.expression if mark else None,
            "hwm_value": mark.value if mark else None,
            "hwm_batch": mark.batch_id if mark else None,
            "committed_at": utc_now(),
            "dates": sorted(dates) if dates else None,
        }
        self._append_commit(record)
        if hook:
            hook("committed")
        return Row(**record)

    def ensure(self) -> None:
        """Create the table, empty, if it has never been written; safe to repeat."""
        if not self.commits():
            self.truncate(batch=0)

    def truncate(self, batch: int | None = None) -> None:
        """Publish an empty replace: the table keeps its schema and holds no rows.

        Creating a table this way uses batch 0, so its first write is batch 1.
        """
        record = {
            "batch": self.next_batch() if batch is None else batch,
            "attempt": None,
            "mode": REPLACE,
            "rows": 0,
            "hwm_name": None,
            "hwm_expression": None,
            "hwm_value": None,
            "hwm_batch": None,
            "committed_at": utc_now(),
            "dates": None,
        }
        self._append_commit(record)

    def _count_files(self, path: str) -> int:
        if not path_exists(self.spark, path):
            return 0
        return self.spark.read.schema(self.schema).parquet(path).count()


def silver_table(spark: SparkSession, root: str) -> CommittedTable:
    """The silver table: partitioned by ``event_date``, sorted within each date."""
    return CommittedTable(spark, root, SILVER_SCHEMA, SILVER_PARTITION_COLUMNS)


def raw_table(spark: SparkSession, root: str) -> CommittedTable:
    """The raw events table."""
    return CommittedTable(spark, root, RAW_SCHEMA)


@dataclass(frozen=True)
class TimeRanges:
    """Ranges of event time with about equally many rows, one for each task of a write.

    Taken from a histogram with one row per ``BUCKET_SECONDS`` that hold
    events, some 100,000 a year, so it is small enough for the driver and for a
    broadcast at any number of events.
    """

    rows: int
    last: dt.datetime | None
    table: pa.Table  # bucket and range of it
    ranges: int

    @classmethod
    def of(cls, events: DataFrame, newest: Column | None = None) -> TimeRanges:
        """The ranges of ``events``, and in the same pass their number and the greatest ``newest``."""
        newest = F.col("event_time") if newest is None else newest
        found = events.groupBy(_bucket().alias("bucket")).agg(F.count(F.lit(1)).alias("rows"), F.max(newest).alias("last")).toArrow().sort_by("bucket")
        sizes = found["rows"].to_pylist()
        total = sum(sizes)
        tasks = min(events.sparkSession.sparkContext.defaultParallelism, -(-total // LEAST_TASK_ROWS))
        ranges = max(1, tasks, -(-total // MOST_TASK_ROWS))
        place = [(before + size // 2) * ranges // total for before, size in zip(accumulate(sizes, initial=0), sizes, strict=False)]
        table = pa.table({"bucket": found["bucket"], "range": pa.array(place, pa.int32())})
        return cls(total, max((x for x in found["last"].to_pylist() if x is not None), default=None), table, ranges)


def _bucket() -> Column:
    return F.floor(F.unix_seconds(F.col("event_time").cast("timestamp")) / BUCKET_SECONDS)


def silver_layout(df: DataFrame, ranges: TimeRanges | None = None) -> DataFrame:
    """Partition silver rows so that each date's files are in sorted order.

    Each task gets one range of event time: a busy date is split over many
    tasks, each writing an ordered slice, and the file name order follows the
    ranges.  ``ranges`` come from ``df`` or from events that include all of its
    times; without them they are counted from ``df`` in a pass of its own.
    """
    ranges = TimeRanges.of(df) if ranges is None else ranges
    if ranges.ranges == 1:
        return df.repartitionById(1, F.lit(0))
    place = F.broadcast(df.sparkSession.createDataFrame(ranges.table).toDF("_bucket", "_range"))
    return df.join(place, _bucket() == F.col("_bucket"), "left").repartitionById(ranges.ranges, "_range").drop("_bucket", "_range")


def sorted_within_dates(df: DataFrame) -> DataFrame:
    """Order each task's rows by (event_date, event_time, product_id)."""
    return df.sortWithinPartitions(*SILVER_PARTITION_COLUMNS, *SILVER_SORT_COLUMNS)


def write_sorted_silver(table: CommittedTable, df: DataFrame, mode: str, events: DataFrame | None = None, **kwargs) -> Row:
    """Write silver rows in the sorted, date-partitioned layout.

    ``events``, the raw events that ``df`` was made from, spare a pass over ``df``.
    """
    return table.write(sorted_within_dates(silver_layout(df, TimeRanges.of(df if events is None else events))), mode, **kwargs)


def compact_silver(table: CommittedTable) -> Row | None:
    """Rewrite the live batches of a silver table as one sorted replace batch.

    Readers then list one folder instead of one per incremental batch.  The
    older folders are left in place (nothing is deleted), and the newest mark
    stays findable in the commit log.  Returns the new commit, or None when
    the table holds at most one live batch.
    """
    live = [c for c in table.live_commits() if c["rows"] > 0 and c["attempt"]]
    if len(live) <= 1:
        return None
    return write_sorted_silver(table, table.read(), REPLACE)

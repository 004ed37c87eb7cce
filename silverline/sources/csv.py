"""Event CSV files: scanning, slicing and parsing into typed raw rows.

Files are handled in their line form, ``(file_name, line_no, line)`` with
line 1 the header, so that a file's rows keep their positions however the
files are split across tasks.  ``read_csv_lines`` produces that form from CSV
files on storage; a table of lines can also be used as is.

Headers differ between files (extra, missing or reordered columns), so each
file's header is parsed once and the nine raw fields are picked from every
data line **by header name**: extra columns are ignored and a missing one is
NULL.  A file without an ``event_time`` column cannot load.

Parsing is column expressions only: ``from_csv`` splits a line (double quotes
with ``""`` inside quotes; unquoted text verbatim), and the field functions of
``silverline.functions.csvfields`` turn missing-value tokens into NULL, parse
times and coerce numbers.  A file holding text that is not a number in an id
or price field fails as a whole; ``failed_files`` reports why each file
cannot load.

Scale: the header pass reads only ``line_no = 1`` (a pushed-down filter);
the per-file header table has one row per file and is broadcast after a size
check; the numeric check is one ``groupBy(file_name)`` with partial
aggregation, so a file holding a third of all lines is no hot spot.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from silverline.functions import csvfields
from silverline.schema import CSV_LINES_SCHEMA, RAW_COLUMNS, RAW_SCHEMA
from silverline.session import checkpoint_root, join_path, path_exists, scratch_dir

TEXT_COLUMNS = ("event_type", "category_code", "brand", "user_session")
INTEGER_COLUMNS = ("product_id", "category_id", "user_id")
DOUBLE_COLUMNS = ("price",)
MAX_BROADCAST_FILES = 100_000
MAX_BROADCAST_SPLITS = 1_000_000
MAX_INLINE_FILES = 1_000
MAX_INLINE_RANGES = 100
MAX_LONG = 2**63 - 1

# from_csv options: double-quote quoting with "" as an escaped quote, nothing trimmed.
CSV_OPTIONS = {
    "sep": ",",
    "quote": '"',
    "escape": '"',
    "mode": "PERMISSIVE",
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
}


def read_csv_lines(spark: SparkSession, paths: str | Sequence[str]) -> DataFrame:
    """CSV files as ``(file_name, line_no, line)``, ``line_no`` counted from 1 per file.

    Files are read as text in splits.  Each split's lines are numbered from
    its position: a small aggregate counts the lines of every split, a
    running sum over the splits of a file (one row per split) gives each
    split's first line number, and that is joined back to the lines.  No file
    is ever read by a single task.  The text is first stored with its split and
    place in the session's checkpoint folder.
    """
    paths = [paths] if isinstance(paths, str) else list(paths)
    text = spark.read.text(paths).select(
        F.col("_metadata.file_path").alias("file_path"),
        F.col("_metadata.file_name").alias("file_name"),
        F.col("_metadata.file_block_start").alias("block"),
        F.monotonically_increasing_id().alias("mono"),
        F.col("value").alias("line"),
    )
    # Splits are planned anew for each scan, so counting and numbering both use one stored copy.
    copy = scratch_dir(spark, "csv-lines")
    text.write.parquet(copy)
    text = spark.read.parquet(copy)
    splits = text.groupBy("file_path", "block").agg(F.count(F.lit(1)).alias("n"), F.min("mono").alias("first_mono"))
    by_file = Window.partitionBy("file_path").orderBy("block").rowsBetween(Window.unboundedPreceding, -1)
    starts = splits.select(
        "file_path", "block", "first_mono", F.coalesce(F.sum("n").over(by_file), F.lit(0)).alias("before")
    )
    # One row per split: saved to the shared checkpoint folder (so its size is
    # known and the line pass is not repeated), broadcast when small enough.
    checkpoint_root(spark)
    starts = starts.checkpoint(eager=True)
    if starts.count() <= MAX_BROADCAST_SPLITS:
        starts = F.broadcast(starts)
    numbered = text.join(starts, ["file_path", "block"])
    return numbered.select(
        "file_name",
        (F.col("before") + F.col("mono") - F.col("first_mono") + 1).alias("line_no"),
        "line",
    )


def _csv_schema(width: int) -> str:
    return ", ".join(f"c{i} string" for i in range(width))


def _with_fields(df: DataFrame, width: int) -> DataFrame:
    """Add ``_fields``, the array of a line's fields, parsing each line once.

    The parsed struct is its own column so that reading its fields does not
    repeat the parse (the optimizer keeps a costly expression referenced
    several times in its own projection).
    """
    parsed = df.withColumn("_parsed", F.from_csv(F.col("line"), _csv_schema(width), CSV_OPTIONS))
    return parsed.withColumn("_fields", F.array(*[F.col(f"_parsed.c{i}") for i in range(width)])).drop("_parsed")


class EventCsv:
    """The event CSV files held by a lines table, with each file's header resolved.

    An instance describes the lines as they are when it is made; make a new
    one after files change.
    """

    @classmethod
    def from_files(cls, spark: SparkSession, paths: str | Sequence[str], keep: str | None = None) -> EventCsv:
        """The event CSV files at ``paths`` (files or folders) on storage.

        With ``keep``, the numbered lines are stored in that new folder, and a
        later call with the same folder reads them from there instead of the
        files: a slice then reads only the parts of the folder that hold its
        lines.  Name another folder after files change.
        """
        if keep is None:
            return cls(read_csv_lines(spark, paths))
        if not path_exists(spark, join_path(keep, "_SUCCESS")):
            read_csv_lines(spark, paths).write.parquet(keep)
        return cls(spark.read.schema(CSV_LINES_SCHEMA).parquet(keep))

    def __init__(self, lines: DataFrame, columns: Sequence[str] = RAW_COLUMNS) -> None:
        lines = lines.select(*CSV_LINES_SCHEMA.fieldNames())
        self.lines = lines
        self.columns = tuple(columns)
        header_lines = self.lines.where(F.col("line_no") == 1)
        # Upper bound of the fields per line: commas in a header plus one.
        width = header_lines.agg(F.max(F.size(F.split("line", ",", -1)))).first()[0]
        self.width = max(int(width or 1), 1)
        positions = _with_fields(header_lines, self.width).select(
            "file_name", *[F.array_position(F.col("_fields"), c).cast("int").alias(f"pos_{c}") for c in self.columns]
        )
        n_files = positions.limit(MAX_BROADCAST_FILES + 1).count()
        self.headers = F.broadcast(positions) if n_files <= MAX_BROADCAST_FILES else positions
        self._parsed: DataFrame | None = None
        self._requested: tuple[DataFrame, DataFrame] | None = None

    # -- files ------------------------------------------------------------

    def files(self) -> DataFrame:
        """One row per file with its header: ``file_name`` and ``pos_<column>`` (0 = absent)."""
        return self.headers

    def files_without_event_time(self) -> DataFrame:
        """Files whose header has no ``event_time`` column: they cannot load."""
        return self.headers.where(F.col("pos_event_time") == 0).select("file_name")

    def failed_files(self) -> DataFrame:
        """Every file that cannot load, with the reason: no event_time column, or bad numbers."""
        no_time = self.files_without_event_time().select("file_name", F.lit("no event_time column").alias("reason"))
        return no_time.unionByName(self._bad_files().select("file_name", F.lit("text that is not a number").alias("reason")))

    # -- rows ---------------------------------------------------------------

    def scan(self, lines: DataFrame | None = None) -> DataFrame:
        """``(file_name, line_no, <nine fields as text>)`` per data line of files with ``event_time``.

        An empty field is ''; a column missing from the file is NULL.  Given
        ``lines`` selected by load requests, only those are parsed, and they
        keep their ``request_id``.
        """
        lines = self.lines if lines is None else lines
        keys = [c for c in ("request_id", "file_name", "line_no") if c in lines.columns]
        data = lines.where(F.col("line_no") > 1).join(self.headers, "file_name")
        data = _with_fields(data.where(F.col("pos_event_time") > 0), self.width)
        fields = F.col("_fields")
        picked = [
            F.when(F.col(f"pos_{c}") > 0, F.coalesce(F.try_element_at(fields, F.col(f"pos_{c}")), F.lit(""))).alias(c)
            for c in self.columns
        ]
        return data.select(*keys, *picked)

    def normalized(self, lines: DataFrame | None = None) -> DataFrame:
        """``scan`` with empty fields and missing-value tokens turned into NULL."""
        scanned = self.scan(lines)
        return scanned.select(
            *[c for c in scanned.columns if c not in self.columns], *[csvfields.normalize_missing(F.col(c)).alias(c) for c in self.columns]
        )

    def stored(self, lines: DataFrame) -> DataFrame:
        """Typed rows of ``lines``, and ``bad``: whether a number field holds other text.

        Whether a file or a load request fails is known only after all its
        lines were parsed.  So they are parsed once, stored in the session's
        checkpoint folder, and judged and read from there.
        """
        norm = self.normalized(lines)
        bad = F.lit(False)
        for c in (*INTEGER_COLUMNS, *DOUBLE_COLUMNS):
            bad = bad | csvfields.bad_number(F.col(c), c in INTEGER_COLUMNS)
        typed = self.typed(norm, bad.alias("bad"))
        path = scratch_dir(lines.sparkSession, "csv-rows")
        typed.write.parquet(path)
        return lines.sparkSession.read.schema(typed.schema).parquet(path)

    def parsed(self) -> DataFrame:
        """``stored`` for all lines, once per instance."""
        if self._parsed is None:
            self._parsed = self.stored(self.lines)
        return self._parsed

    def requested(self, requests: DataFrame) -> DataFrame:
        """``stored`` for the lines that any of the load ``requests`` selects, kept for the next call with that frame."""
        if self._requested is None or self._requested[0] is not requests:
            self._requested = requests, self.stored(select_slices(self.lines, requests, "left_semi"))
        return self._requested[1]

    def _bad_files(self) -> DataFrame:
        return self.parsed().where("bad").select("file_name").distinct()

    def event_times(self) -> DataFrame:
        """``(file_name, line_no, event_time)`` parsed to UTC ``timestamp_ntz``; bad text NULL."""
        return self.normalized().select(
            "file_name", "line_no", csvfields.parse_event_time(F.col("event_time")).alias("event_time")
        )

    def numbers(self) -> DataFrame:
        """``(file_name, line_no, product_id, category_id, user_id, price)`` of files without bad numbers."""
        return self.rows().select("file_name", "line_no", *INTEGER_COLUMNS, *DOUBLE_COLUMNS)

    def rows(self) -> DataFrame:
        """Typed raw rows of every data line of the files that load, with ``file_name, line_no``."""
        good, failed = self.parsed().drop("bad"), [r["file_name"] for r in self._bad_files().limit(MAX_INLINE_FILES + 1).collect()]
        if len(failed) > MAX_INLINE_FILES:
            return good.join(self._bad_files(), "file_name", "left_anti")
        return good.where(~F.col("file_name").isin(failed)) if failed else good

    def typed(self, norm: DataFrame, *more: Column) -> DataFrame:
        """Rows of ``normalized`` with the types of the raw table, and the columns ``more``."""
        typed = {
            "event_time": csvfields.parse_event_time(F.col("event_time")),
            **{c: csvfields.integer_part(F.col(c)) for c in INTEGER_COLUMNS},
            **{c: csvfields.to_double(F.col(c)) for c in DOUBLE_COLUMNS},
            **{c: F.col(c) for c in TEXT_COLUMNS},
        }
        return norm.select(
            *[c for c in norm.columns if c not in self.columns],
            *[typed[f.name].cast(f.dataType).alias(f.name) for f in RAW_SCHEMA.fields],
            *more,
        )


def _lines_between(file_name: str, after: int, last: int) -> Column:
    """Whether a line of ``file_name`` comes later than ``after`` and not later than ``last``."""
    line_no = F.col("line_no")
    return (F.col("file_name") == file_name) & (line_no > min(after, MAX_LONG)) & (line_no <= min(last, MAX_LONG))


def select_slices(rows: DataFrame, requests: DataFrame, how: str = "inner") -> DataFrame:
    """Rows (with ``file_name, line_no``) inside the slice of each load request, plus ``request_id``.

    Data row ``i`` is line ``i + 1``; a request selects ``s < i <= s + m`` with
    ``s`` its ``skip_rows`` (0 when negative) and ``m`` its ``max_rows``
    (unbounded when NULL).  Selection is by position only.  The requests (a
    command queue) are broadcast after a size check, so the rows are joined
    on ``file_name`` in place, without a shuffle.  Requests for few files also
    become a filter on file and line number, which reaches the scan and skips
    the row groups of a lines table that no request needs.  A row selected by two
    overlapping requests appears twice.  With ``how="left_semi"`` every row in
    any slice appears once, without ``request_id``.
    """
    reqs = requests.select(
        "request_id",
        F.col("file_name").alias("_req_file"),
        F.greatest(F.col("skip_rows"), F.lit(0)).alias("_s"),
        F.col("max_rows").alias("_m"),
    )
    rows = rows.where(F.col("line_no") > 1)
    end = F.coalesce(F.try_add("_s", "_m"), F.lit(MAX_LONG))
    files = reqs.groupBy("_req_file").agg(F.count("*").alias("n"), F.min("_s").alias("after"), F.max(end).alias("end"))
    ranges = files.limit(MAX_INLINE_RANGES + 1).collect()
    if len(ranges) <= MAX_INLINE_RANGES:
        n = sum(r["n"] for r in ranges)
        rows = rows.where(reduce(or_, [_lines_between(r["_req_file"], r["after"] + 1, r["end"] + 1) for r in ranges], F.lit(False)))
    else:
        n = reqs.limit(MAX_BROADCAST_FILES + 1).count()
    reqs = F.broadcast(reqs) if n <= MAX_BROADCAST_FILES else reqs
    i = F.col("line_no") - 1
    cond = (
        (F.col("file_name") == F.col("_req_file"))
        & (i > F.col("_s"))
        & (F.col("_m").isNull() | (i <= F.col("_s") + F.col("_m")))
    )
    return rows.join(reqs, cond, how).drop("_req_file", "_s", "_m")


def slice_lines(requests: DataFrame, lines: DataFrame) -> DataFrame:
    """``(request_id, file_name, line_no)`` for the data rows each load request selects."""
    return select_slices(lines, requests).select("request_id", "file_name", "line_no")


# DuckDB statement over ``load_requests`` and ``event_csv_lines`` views that
# states which lines each request selects.
CSV_SLICE_SQL = """
SELECT r.request_id, l.file_name, l.line_no
FROM load_requests r JOIN event_csv_lines l ON l.file_name = r.file_name
WHERE l.line_no > 1
  AND l.line_no - 1 > greatest(r.skip_rows, 0)
  AND (r.max_rows IS NULL OR l.line_no - 1 <= greatest(r.skip_rows, 0) + r.max_rows)
"""

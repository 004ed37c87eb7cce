"""The documented end-to-end check: two CSV slices through a full and an incremental run."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import IntegerType, LongType, StructField, StructType

from silverline.operators.cleaning import DEFAULT_CAP
from silverline.plans import loads, runs
from silverline.sources.csv import EventCsv
from silverline.sources.tables import CommittedTable

STEP_SCHEMA = StructType(
    [
        StructField("step", IntegerType()),
        StructField("rows_read", LongType()),
        StructField("rows_written", LongType()),
        StructField("source_rows", LongType()),
        StructField("target_rows", LongType()),
    ]
)


def two_slice_check(
    spark: SparkSession,
    csv: EventCsv,
    raw: CommittedTable,
    warehouse: runs.Warehouse,
    file_name: str,
    cap: int = DEFAULT_CAP,
) -> DataFrame:
    """Reset; load the first half of a file and run full; append the rest and run incremental.

    Returns one row per step with the run's rows read and written and the
    raw and silver counts after it.  Second-slice rows at or before the
    first run's mark are not read, so the counts agree only when nothing is
    filtered, late or tied.
    """
    n = csv.lines.where((F.col("file_name") == F.lit(file_name)) & (F.col("line_no") > 1)).count()
    half = n // 2
    loads.reset_state(raw, warehouse.silver, warehouse.marks)
    out = []
    loads.load_csv_slice(spark, raw, csv, file_name, 0, half, append=False)
    first = runs.run_full_snapshot(spark, raw.read(), warehouse, cap)
    out.append((1, first.rows_read, first.rows_written, raw.count(), warehouse.silver.count()))
    loads.load_csv_slice(spark, raw, csv, file_name, half, None, append=True)
    second = runs.run_incremental(spark, raw.read(), warehouse, cap)
    out.append((2, second.rows_read, second.rows_written, raw.count(), warehouse.silver.count()))
    return spark.createDataFrame(out, STEP_SCHEMA)

"""Fixed schemas of the raw table, the silver table, the mark store and the run ledger.

Every column list and DDL string in the package is derived from these
``StructType`` objects, so the schema is stated once.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import (
    BooleanType,
    DateType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)

# Raw events: nine nullable columns, no key.
RAW_SCHEMA = StructType(
    [
        StructField("event_time", TimestampNTZType()),
        StructField("event_type", StringType()),
        StructField("product_id", LongType()),
        StructField("category_id", LongType()),
        StructField("category_code", StringType()),
        StructField("brand", StringType()),
        StructField("price", DoubleType()),
        StructField("user_id", LongType()),
        StructField("user_session", StringType()),
    ]
)
RAW_COLUMNS = RAW_SCHEMA.fieldNames()

# Silver events: the fourteen columns of the target, in the target's order.
# The target declares every column NOT NULL.
SILVER_SCHEMA = StructType(
    [
        StructField("event_time", TimestampNTZType(), False),
        StructField("event_type", StringType(), False),
        StructField("product_id", LongType(), False),
        StructField("category_id", LongType(), False),
        StructField("category_code", StringType(), False),
        StructField("top_category", StringType(), False),
        StructField("sub_category", StringType(), False),
        StructField("brand", StringType(), False),
        StructField("price", DoubleType(), False),
        StructField("user_id", LongType(), False),
        StructField("user_session", StringType(), False),
        StructField("event_date", DateType(), False),
        StructField("event_hour", IntegerType(), False),
        StructField("day_of_week", IntegerType(), False),
    ]
)
SILVER_COLUMNS = SILVER_SCHEMA.fieldNames()

# The silver table is stored partitioned by date and sorted by (event_time, product_id).
SILVER_PARTITION_COLUMNS = ("event_date",)
SILVER_SORT_COLUMNS = ("event_time", "product_id")

# Stored high-water marks: append-only; the row with the highest batch_id of a name is current.
HWM_SCHEMA = StructType(
    [
        StructField("name", StringType(), False),
        StructField("expression", StringType(), False),
        StructField("value", TimestampNTZType()),
        StructField("batch_id", LongType(), False),
    ]
)

# Run ledger: one row per state transition of an ETL run.
LEDGER_SCHEMA = StructType(
    [
        StructField("id", StringType(), False),
        StructField("seq", IntegerType(), False),
        StructField("mode", StringType(), False),
        StructField("status", StringType(), False),
        StructField("started_at", TimestampNTZType()),
        StructField("finished_at", TimestampNTZType()),
        StructField("rows_read", LongType()),
        StructField("rows_written", LongType()),
        StructField("seconds", DoubleType()),
        StructField("write_mode", StringType()),
        StructField("error", StringType()),
    ]
)
LEDGER_COLUMNS = LEDGER_SCHEMA.fieldNames()

# Raw CSV lines: the text form of event files.
CSV_LINES_SCHEMA = StructType(
    [
        StructField("file_name", StringType(), False),
        StructField("line_no", LongType(), False),
        StructField("line", StringType(), False),
    ]
)

# CSV load commands.
LOAD_REQUEST_SCHEMA = StructType(
    [
        StructField("request_id", LongType(), False),
        StructField("requested_at", TimestampNTZType(), False),
        StructField("file_name", StringType(), False),
        StructField("skip_rows", LongType(), False),
        StructField("max_rows", LongType()),
        StructField("append", BooleanType(), False),
    ]
)


def conform_to(df: DataFrame, schema: StructType) -> DataFrame:
    """Select ``schema``'s columns in order, cast to its types (a no-op when they match)."""
    return df.select([F.col(f.name).cast(f.dataType).alias(f.name) for f in schema.fields])


def as_raw(df: DataFrame) -> DataFrame:
    """Project any frame holding the nine raw columns onto the raw schema."""
    return conform_to(df, RAW_SCHEMA)


def as_silver(df: DataFrame) -> DataFrame:
    """Project a frame holding the silver columns onto the silver order (F4)."""
    return conform_to(df, SILVER_SCHEMA)


def ddl(schema: StructType) -> str:
    """Spark DDL text of a schema, e.g. for ``createTableColumnTypes`` or ``from_csv``."""
    return ", ".join(f"{f.name} {f.dataType.simpleString()}" for f in schema.fields)

"""Physical plan checks: bounds reach the scan, no Python runs per row, no shuffle of events for the bot filter."""

import datetime as dt

from pyspark.sql import functions as F

from silverline import jobs
from silverline.operators import cleaning
from silverline.plans import runs
from silverline.plans.transform import silver_transform


def plan(df):
    spark = df.sparkSession
    spark.conf.set("spark.sql.maxMetadataStringLength", "100000")
    try:
        return df._jdf.queryExecution().executedPlan().toString()
    finally:
        spark.conf.unset("spark.sql.maxMetadataStringLength")


def test_mark_bounds_are_pushed_to_the_scan(spark, data_dir):
    raw = jobs.raw_events(spark, f"{data_dir}/sf0.001")
    lo, hi = dt.datetime(2026, 3, 13, 0, 0, 0, 123456), dt.datetime(2026, 3, 31)
    text = plan(raw.where(runs.mark_bounds(F.col("event_time"), lo, hi)))
    assert "PushedFilters: [IsNotNull(event_time), GreaterThan(event_time,2026-03-13T00:00:00.123456)" in text
    assert "LessThanOrEqual(event_time,2026-03-31T00:00)" in text


def test_no_python_in_plans(spark, data_dir):
    tables = f"{data_dir}/sf0.001"
    frames = [jobs.silver_transform(spark, tables), jobs.conform_silver_types(spark, tables), jobs.csv_parse_rows(spark, tables),
              jobs.csv_scan(spark, tables), jobs.run_history(spark, tables)]
    for df in frames:
        text = plan(df)
        assert "PythonUDF" not in text and "BatchEvalPython" not in text and "ArrowEvalPython" not in text


def test_bot_filter_does_not_shuffle_events(spark, data_dir):
    raw = jobs.raw_events(spark, f"{data_dir}/sf0.01")
    # A cap small enough to flag some sessions, few enough to inline.
    df = cleaning.drop_oversized_sessions(cleaning.basic_clean(raw), 20)
    text = plan(df)
    assert "Exchange" not in text and "Join" not in text
    assert "NOT coalesce(user_session" in text or "NOT (coalesce(user_session" in text or "InSet" in text


def test_semi_join_with_accepted_sessions_does_not_sort_events(spark, data_dir):
    text = plan(jobs.session_semi_join(spark, f"{data_dir}/sf0.001"))
    assert "ShuffledHashJoin" in text and "Sort " not in text


def test_silver_transform_reads_only_needed_columns(spark, data_dir):
    raw = jobs.raw_events(spark, f"{data_dir}/sf0.001")
    text = plan(silver_transform(raw).select("event_date", "product_id"))
    schema = text.split("ReadSchema: ")[1].split(">")[0]
    assert {"event_time", "event_type", "product_id"} <= set(f.split(":")[0] for f in schema[len("struct<"):].split(","))
    for unused in ("category_id", "category_code", "brand", "price", "user_id"):
        assert unused not in schema

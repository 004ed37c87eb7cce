"""Enrichment: category levels, calendar features and the target's default fills."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from silverline.functions import calendar, categories
from silverline.functions.defaults import NUMBER_DEFAULTS, STRING_DEFAULTS, filled


def category_levels(df: DataFrame) -> DataFrame:
    """Add ``top_category`` and ``sub_category`` from ``category_code`` (kept whole)."""
    return df.withColumns(
        {
            "top_category": categories.top_category("category_code"),
            "sub_category": categories.sub_category("category_code"),
        }
    )


def time_features(df: DataFrame) -> DataFrame:
    """Add ``event_date``, ``event_hour`` (0-23) and ``day_of_week`` (1 = Sunday)."""
    ts = F.col("event_time")
    return df.withColumns(
        {
            "event_date": calendar.event_date(ts),
            "event_hour": calendar.event_hour(ts),
            "day_of_week": calendar.day_of_week(ts),
        }
    )


def fill_defaults(df: DataFrame) -> DataFrame:
    """Replace NULL with the target's default in every fillable column present.

    Strings become '', ``category_id`` and ``user_id`` 0, ``price`` 0.0; NaN stays.
    Other columns (``event_time``, ``event_type``, ``product_id``) are untouched.
    """
    defaults = {**STRING_DEFAULTS, **NUMBER_DEFAULTS}
    return df.withColumns({c: filled(c, v) for c, v in defaults.items() if c in df.columns})


# DuckDB statements over a ``raw_events`` view that state what the steps return.
CATEGORY_LEVELS_SQL = """
SELECT *, string_split(category_code, '.')[1] AS top_category,
       string_split(category_code, '.')[2] AS sub_category
FROM raw_events
"""

TIME_FEATURES_SQL = """
SELECT *, CAST(event_time AS DATE) AS event_date,
       CAST(hour(event_time) AS INTEGER) AS event_hour,
       CAST(dayofweek(event_time) + 1 AS INTEGER) AS day_of_week
FROM raw_events
"""

FILL_DEFAULTS_SQL = """
SELECT event_time, event_type, product_id, coalesce(category_id, 0) AS category_id,
       coalesce(category_code, '') AS category_code, coalesce(brand, '') AS brand,
       coalesce(price, 0.0) AS price, coalesce(user_id, 0) AS user_id,
       coalesce(user_session, '') AS user_session
FROM raw_events
"""

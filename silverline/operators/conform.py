"""Conforming silver rows to the target's types, and quarantining those it cannot hold.

The target stores whole-second times and unsigned, non-nullable ids.  A row
with a NULL ``event_time`` or a negative ``product_id``, ``category_id`` or
``user_id`` is rejected with the first failing test as its reason; every other
row is conformed by truncating its time to the second.  The two outputs split
the input without overlap.  A NaN price is a value, not a NULL, and passes.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from silverline.functions.calendar import truncate_to_second
from silverline.schema import SILVER_COLUMNS

REASON = "reason"

# Reject reasons, in the order the tests are applied.
REJECT_REASONS = ("null_event_time", "negative_product_id", "negative_category_id", "negative_user_id")


def _reject_tests() -> list[tuple[str, Column]]:
    tests = [
        F.col("event_time").isNull(),
        F.col("product_id") < 0,
        F.col("category_id") < 0,
        F.col("user_id") < 0,
    ]
    return list(zip(REJECT_REASONS, tests))


def reject_reason() -> Column:
    """The first failing test of a silver row, or NULL when the target can hold it."""
    out = None
    for name, test in _reject_tests():
        out = F.when(test, F.lit(name)) if out is None else out.when(test, F.lit(name))
    return out


def conformed_columns() -> list[Column]:
    """The silver columns with ``event_time`` truncated to the second."""
    return [
        truncate_to_second(F.col(c)).alias(c) if c == "event_time" else F.col(c) for c in SILVER_COLUMNS
    ]


def conform_silver_types(silver: DataFrame) -> DataFrame:
    """Rows the target can hold, with whole-second times."""
    return silver.where(reject_reason().isNull()).select(conformed_columns())


def silver_rejects(silver: DataFrame) -> DataFrame:
    """Rows the target cannot hold, unchanged, with the ``reason`` of the first failing test."""
    return silver.select(*SILVER_COLUMNS, reject_reason().alias(REASON)).where(F.col(REASON).isNotNull())


# DuckDB statements over a ``silver`` view (the silver transform's rows) that
# state what conforming returns.
CONFORM_SILVER_TYPES_SQL = """
SELECT date_trunc('second', event_time) AS event_time, event_type, product_id, category_id,
       category_code, top_category, sub_category, brand, price, user_id, user_session,
       event_date, event_hour, day_of_week
FROM silver
WHERE event_time IS NOT NULL AND product_id >= 0 AND category_id >= 0 AND user_id >= 0
"""

SILVER_REJECTS_SQL = """
SELECT * FROM (
  SELECT *, CASE WHEN event_time IS NULL THEN 'null_event_time'
                 WHEN product_id < 0 THEN 'negative_product_id'
                 WHEN category_id < 0 THEN 'negative_category_id'
                 WHEN user_id < 0 THEN 'negative_user_id' END AS reason
  FROM silver
) WHERE reason IS NOT NULL
"""

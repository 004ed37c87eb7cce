"""Default values of the target's non-nullable columns.

The silver target declares every column NOT NULL, so NULLs in the fillable
columns become these values.  ``coalesce`` is used rather than ``fillna``
because ``fillna`` would also replace NaN prices, which the target can hold.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Target default of each fillable column: empty text, zero ids, zero price.
STRING_DEFAULTS = {
    "category_code": "",
    "top_category": "",
    "sub_category": "",
    "brand": "",
    "user_session": "",
}
NUMBER_DEFAULTS = {
    "category_id": 0,
    "user_id": 0,
    "price": 0.0,
}


def filled(column: str, default) -> Column:
    """``column`` with NULL replaced by ``default``; other values, NaN included, unchanged."""
    return F.coalesce(F.col(column), F.lit(default)).alias(column)

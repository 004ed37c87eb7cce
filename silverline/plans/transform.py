"""The silver transform: raw events in, silver rows out.

Steps, in this order: drop events with no product, keep the allowed event
types (case-insensitive, untrimmed), drop every event of a session with more
than ``cap`` of those events, add category levels and calendar features, fill
the target's defaults, and project the fourteen silver columns.  There is no
deduplication and no price check; rows with a NULL ``event_time`` pass with
NULL calendar features (conforming rejects them later).
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame

from silverline.operators.conform import CONFORM_SILVER_TYPES_SQL, SILVER_REJECTS_SQL
from silverline.operators.cleaning import DEFAULT_CAP, basic_clean, drop_oversized_sessions, session_key
from silverline.operators.enrich import category_levels, fill_defaults, time_features
from silverline.schema import SILVER_COLUMNS


def silver_transform(
    raw: DataFrame,
    cap: int | None = DEFAULT_CAP,
    by: Sequence[str] = (),
    oversized: Sequence[str] | None = None,
    counted: DataFrame | None = None,
) -> DataFrame:
    """Clean and enrich raw events into the fourteen silver columns.

    ``by`` names columns that split the session count (for example a batch
    number when each batch is capped on its own); they are kept after the
    silver columns.  ``cap=None`` skips the session filter, for callers that
    know no session can exceed the cap; ``oversized`` gives the session keys
    to drop when the caller has already counted them; ``counted`` gives the
    same raw events to count sessions in, when ``raw`` itself is observed.
    """
    clean = basic_clean(raw)
    if oversized is not None:
        kept = clean.where(~session_key().isin(list(oversized))) if oversized else clean
    else:
        kept = clean if cap is None else drop_oversized_sessions(clean, cap, by, counted=None if counted is None else basic_clean(counted))
    enriched = fill_defaults(time_features(category_levels(kept)))
    # Input columns beyond the raw ones (labels such as an event id, batch
    # numbers) are carried through after the silver columns.
    extra = [c for c in raw.columns if c not in SILVER_COLUMNS]
    return enriched.select(*SILVER_COLUMNS, *extra)


# DuckDB statement over a ``raw_events`` view that states what the transform returns (cap 5000).
SILVER_TRANSFORM_SQL = """
WITH clean AS (
  SELECT * FROM raw_events
  WHERE product_id IS NOT NULL AND lower(event_type) IN ('view', 'cart', 'remove_from_cart', 'purchase')
), ok AS (
  SELECT coalesce(user_session, '') AS k FROM clean GROUP BY 1 HAVING count(*) <= 5000
)
SELECT event_time, event_type, product_id,
       coalesce(category_id, 0) AS category_id,
       coalesce(category_code, '') AS category_code,
       coalesce(string_split(category_code, '.')[1], '') AS top_category,
       coalesce(string_split(category_code, '.')[2], '') AS sub_category,
       coalesce(brand, '') AS brand,
       coalesce(price, 0.0) AS price,
       coalesce(user_id, 0) AS user_id,
       coalesce(user_session, '') AS user_session,
       CAST(event_time AS DATE) AS event_date,
       CAST(hour(event_time) AS INTEGER) AS event_hour,
       CAST(dayofweek(event_time) + 1 AS INTEGER) AS day_of_week
FROM clean
WHERE coalesce(user_session, '') IN (SELECT k FROM ok)
"""

# The conforming statements composed with the transform, over ``raw_events``.
CONFORM_SILVER_TYPES_OVER_RAW_SQL = f"WITH silver AS ({SILVER_TRANSFORM_SQL}) {CONFORM_SILVER_TYPES_SQL}"
SILVER_REJECTS_OVER_RAW_SQL = f"WITH silver AS ({SILVER_TRANSFORM_SQL}) {SILVER_REJECTS_SQL}"

"""Cleaning: drop invalid events, then drop bot-like sessions.

Order matters: sessions are counted on the rows that survive the validity
tests, and the cap is inclusive (a session of exactly ``cap`` events stays).
All NULL and empty sessions form one session, whoever the user is.

Scale notes.  Counting events per session is a ``groupBy`` with map-side
partial aggregation, so a session holding a third of all rows costs one
partial count per input partition, not one hot task.  Removing oversized
sessions never shuffles the events: the oversized keys number at most
``rows / (cap + 1)``; when at most ``max_inline_keys`` of them exist (checked
with a bounded ``limit``), they become an ``IN`` set evaluated inside the scan
stage.  Beyond that the anti-join is left to adaptive execution, which
broadcasts the key side when its measured size allows and otherwise splits a
skewed session across tasks.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from silverline.session import checkpoint_root

# Event types kept by the validity test, compared lower-cased.
ALLOWED_EVENT_TYPES = ("view", "cart", "remove_from_cart", "purchase")

DEFAULT_CAP = 5000
MAX_INLINE_KEYS = 10_000
MAX_INLINE_BYTES = 8 << 20


def session_key(df: DataFrame | None = None) -> Column:
    """The session grouping key: ``user_session`` with NULL read as ''."""
    session = df["user_session"] if df is not None else F.col("user_session")
    return F.coalesce(session, F.lit(""))


def drop_null_product(df: DataFrame) -> DataFrame:
    """Drop events with no product id (zero and negative ids are kept)."""
    return df.where(F.col("product_id").isNotNull())


def event_type_whitelist(df: DataFrame, allowed: Sequence[str] = ALLOWED_EVENT_TYPES) -> DataFrame:
    """Keep events whose lower-cased type is allowed; the stored value keeps its case.

    Nothing is trimmed, so ``'view '`` is dropped; NULL is dropped.
    """
    return df.where(F.lower(F.col("event_type")).isin(*allowed))


def basic_clean(df: DataFrame, allowed: Sequence[str] = ALLOWED_EVENT_TYPES) -> DataFrame:
    """Events with a product id and an allowed type (both tests in one filter)."""
    return df.where(F.col("product_id").isNotNull() & F.lower(F.col("event_type")).isin(*allowed))


def session_event_counts(clean: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Events per session key (and per ``by`` columns) of already cleaned rows."""
    return clean.groupBy(*by, session_key().alias("session_key")).agg(F.count(F.lit(1)).alias("events"))


def sessions_within_cap(clean: DataFrame, cap: int = DEFAULT_CAP, by: Sequence[str] = ()) -> DataFrame:
    """Session keys with at most ``cap`` events (inclusive)."""
    return session_event_counts(clean, by).where(F.col("events") <= cap)


def oversized_sessions(clean: DataFrame, cap: int = DEFAULT_CAP, by: Sequence[str] = ()) -> DataFrame:
    """Session keys with more than ``cap`` events: the sessions the bot filter removes."""
    return session_event_counts(clean, by).where(F.col("events") > cap)


def _stored(keys: DataFrame) -> DataFrame:
    """Session keys on shared storage: against these, adaptive execution can split the busiest session."""
    checkpoint_root(keys.sparkSession)
    return keys.checkpoint()


def session_semi_join(clean: DataFrame, accepted: DataFrame) -> DataFrame:
    """Cleaned events whose session key is among ``accepted.session_key``.

    A semi-join: it adds no column and never multiplies a row.  Each task holds
    its share of the keys and passes the events by them, so events are never sorted.
    """
    accepted = _stored(accepted).hint("shuffle_hash")
    return clean.join(accepted, session_key(clean) == accepted["session_key"], "left_semi")


def drop_oversized_sessions(
    clean: DataFrame,
    cap: int = DEFAULT_CAP,
    by: Sequence[str] = (),
    max_inline_keys: int = MAX_INLINE_KEYS,
    counted: DataFrame | None = None,
) -> DataFrame:
    """Bot filter: drop every event of a session with more than ``cap`` cleaned events.

    ``by`` names columns that split the count, e.g. a batch number when each
    batch is capped on its own.  Sessions survive whole or not at all.
    Sessions are counted in ``counted``, the same events, if that is given.
    """
    # Fresh names on the key side keep the self-join unambiguous.
    over = oversized_sessions(clean if counted is None else counted, cap, by).select(
        *[F.col(c).alias(f"_over_{c}") for c in by], F.col("session_key").alias("_over_key")
    )
    rows = over.limit(max_inline_keys + 1).collect()
    small = len(rows) <= max_inline_keys and sum(len(r["_over_key"]) for r in rows) <= MAX_INLINE_BYTES
    if small and not rows:
        return clean
    if small and not by:
        return clean.where(~session_key().isin([r["_over_key"] for r in rows]))
    if small:
        over = F.broadcast(clean.sparkSession.createDataFrame(rows, over.schema))
    else:
        over = _stored(over)
    cond = session_key() == F.col("_over_key")
    for c in by:
        cond = cond & (F.col(c) == F.col(f"_over_{c}"))
    return clean.join(over, cond, "left_anti")


def heavy_session_filter(df: DataFrame, cap: int = DEFAULT_CAP) -> DataFrame:
    """Clean raw events, then drop oversized sessions; columns unchanged."""
    return drop_oversized_sessions(basic_clean(df), cap)


# DuckDB statements over a ``raw_events`` view that state what the steps return.
DROP_NULL_PRODUCT_SQL = "SELECT * FROM raw_events WHERE product_id IS NOT NULL"

EVENT_TYPE_WHITELIST_SQL = (
    "SELECT * FROM raw_events WHERE lower(event_type) IN ('view', 'cart', 'remove_from_cart', 'purchase')"
)

BASIC_CLEAN_SQL = (
    "SELECT * FROM raw_events WHERE product_id IS NOT NULL "
    "AND lower(event_type) IN ('view', 'cart', 'remove_from_cart', 'purchase')"
)

SESSION_EVENT_COUNTS_SQL = f"""
SELECT coalesce(user_session, '') AS session_key, count(*) AS events
FROM ({BASIC_CLEAN_SQL}) clean
GROUP BY 1
"""

SESSIONS_WITHIN_CAP_SQL = f"SELECT * FROM ({SESSION_EVENT_COUNTS_SQL}) c WHERE events <= {DEFAULT_CAP}"

OVERSIZED_SESSIONS_SQL = f"SELECT * FROM ({SESSION_EVENT_COUNTS_SQL}) c WHERE events > {DEFAULT_CAP}"

HEAVY_SESSION_FILTER_SQL = f"""
SELECT clean.* FROM ({BASIC_CLEAN_SQL}) clean
WHERE coalesce(user_session, '') IN (SELECT session_key FROM ({SESSIONS_WITHIN_CAP_SQL}) ok)
"""

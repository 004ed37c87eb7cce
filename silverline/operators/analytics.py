"""Reports over the silver table: sessions, abandoned carts, sales and retention.

A session has at most as many rows as the bot filter lets through, so grouping
by session gives tasks of bounded size.  Rows of unknown sessions (``''``) or
users (``0``), which can be a large part of the table, are dropped before the
shuffle wherever a report leaves them out.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def _is(event_type: str) -> Column:
    return F.lower("event_type") == event_type


def _amount() -> Column:
    """The price, NaN counting as 0."""
    return F.nanvl("price", F.lit(0.0))


def session_summary(silver: DataFrame) -> DataFrame:
    """One row per known session: its user, time span, events by type, products, revenue, first and last product."""
    place = F.struct("event_time", "product_id")
    many = lambda event_type: F.count_if(_is(event_type))
    return silver.where("user_session != ''").groupBy("user_session").agg(
        F.max("user_id").alias("user_id"),
        F.min("event_time").alias("first_time"),
        F.max("event_time").alias("last_time"),
        (F.unix_seconds(F.max("event_time").cast("timestamp")) - F.unix_seconds(F.min("event_time").cast("timestamp"))).alias("seconds"),
        F.count("*").alias("events"),
        many("view").alias("views"),
        many("cart").alias("carts"),
        many("remove_from_cart").alias("removals"),
        many("purchase").alias("purchases"),
        F.size(F.collect_set("product_id")).cast("bigint").alias("products"),
        F.sum(F.when(_is("purchase"), _amount()).otherwise(0.0)).alias("revenue"),
        F.min(place)["product_id"].alias("entry_product"),
        F.max(place)["product_id"].alias("exit_product"),
    )


def abandoned_carts(silver: DataFrame) -> DataFrame:
    """Products that known sessions put into the cart and neither removed nor bought then or later.

    Returns the session, product, the session's user, the time of the last cart
    event and the greatest price it had then.
    """
    # A NaN price is taken only if there is no other at that time.
    put = F.max(F.when(_is("cart"), F.struct("event_time", (~F.isnan("price")).alias("known"), "price")))
    taken = F.max(F.when(_is("remove_from_cart") | _is("purchase"), F.col("event_time")))
    each = silver.where("user_session != ''").groupBy("user_session", "product_id").agg(
        F.max("user_id").alias("user"), put.alias("put"), taken.alias("taken")
    )
    user = F.max("user").over(Window.partitionBy("user_session")).alias("user_id")
    return each.select("user_session", "product_id", user, F.col("put.event_time").alias("cart_time"), F.col("put.price").alias("price"), "taken").where(
        "cart_time IS NOT NULL AND (taken IS NULL OR taken < cart_time)"
    ).drop("taken")


def sales_report(silver: DataFrame) -> DataFrame:
    """Purchases, revenue and buyers per date and category, per date, per category and overall.

    NULL in event_date or top_category stands for all of them.  Unknown buyers
    are not counted.
    """
    bought = silver.where(_is("purchase")).groupBy("event_date", "top_category", "user_id").agg(
        F.count("*").alias("purchases"), F.sum(_amount()).alias("revenue")
    )
    return bought.cube("event_date", "top_category").agg(
        F.sum("purchases").alias("purchases"), F.sum("revenue").alias("revenue"), F.count_distinct(F.when(F.col("user_id") != 0, F.col("user_id"))).alias("buyers")
    )


def user_retention(silver: DataFrame) -> DataFrame:
    """Of the known users first seen on a date, how many are active on each later date, and their share."""
    active = silver.where("user_id != 0").select("user_id", "event_date").distinct()
    first = F.min("event_date").over(Window.partitionBy("user_id"))
    counts = active.withColumn("first_date", first).groupBy("first_date", "event_date").agg(F.count("*").alias("users"))
    cohort = F.max(F.when(F.col("event_date") == F.col("first_date"), F.col("users"))).over(Window.partitionBy("first_date"))
    return counts.withColumn("cohort_users", cohort).select(
        "first_date", "event_date", F.date_diff("event_date", "first_date").alias("days"), "users", "cohort_users", (F.col("users") / F.col("cohort_users")).alias("share")
    )


# DuckDB statements over a ``silver`` view that state what the reports return.
SESSION_SUMMARY_SQL = """
SELECT user_session, max(user_id) AS user_id, min(event_time) AS first_time, max(event_time) AS last_time,
       date_diff('second', min(event_time), max(event_time)) AS seconds, count(*) AS events,
       count(*) FILTER (lower(event_type) = 'view') AS views, count(*) FILTER (lower(event_type) = 'cart') AS carts,
       count(*) FILTER (lower(event_type) = 'remove_from_cart') AS removals,
       count(*) FILTER (lower(event_type) = 'purchase') AS purchases, count(DISTINCT product_id) AS products,
       coalesce(sum(CASE WHEN isnan(price) THEN 0 ELSE price END) FILTER (lower(event_type) = 'purchase'), 0) AS revenue,
       first(product_id ORDER BY event_time, product_id) AS entry_product,
       first(product_id ORDER BY event_time DESC, product_id DESC) AS exit_product
FROM silver WHERE user_session <> '' GROUP BY user_session
"""

ABANDONED_CARTS_SQL = """
WITH known AS (SELECT *, lower(event_type) AS kind FROM silver WHERE user_session <> ''),
last_cart AS (SELECT user_session, product_id, max(event_time) AS cart_time FROM known WHERE kind = 'cart' GROUP BY 1, 2)
SELECT c.user_session, c.product_id, (SELECT max(user_id) FROM known u WHERE u.user_session = c.user_session) AS user_id, c.cart_time,
       (SELECT coalesce(max(price) FILTER (NOT isnan(price)), 'NaN'::DOUBLE) FROM known p
        WHERE p.user_session = c.user_session AND p.product_id = c.product_id AND p.kind = 'cart' AND p.event_time = c.cart_time) AS price
FROM last_cart c
WHERE NOT EXISTS (SELECT 1 FROM known t WHERE t.user_session = c.user_session AND t.product_id = c.product_id
                  AND t.kind IN ('remove_from_cart', 'purchase') AND t.event_time >= c.cart_time)
"""

SALES_REPORT_SQL = """
SELECT event_date, top_category, count(*) AS purchases, sum(CASE WHEN isnan(price) THEN 0 ELSE price END) AS revenue,
       count(DISTINCT nullif(user_id, 0)) AS buyers
FROM silver WHERE lower(event_type) = 'purchase'
GROUP BY GROUPING SETS ((event_date, top_category), (event_date), (top_category), ()) HAVING count(*) > 0
"""

USER_RETENTION_SQL = """
WITH active AS (SELECT DISTINCT user_id, event_date FROM silver WHERE user_id <> 0),
first AS (SELECT user_id, min(event_date) AS first_date FROM active GROUP BY 1),
cohort AS (SELECT first_date, count(*) AS cohort_users FROM first GROUP BY 1)
SELECT first_date, event_date, CAST(date_diff('day', first_date, event_date) AS INTEGER) AS days, count(*) AS users,
       any_value(cohort_users) AS cohort_users, count(*) / any_value(cohort_users) AS share
FROM active JOIN first USING (user_id) JOIN cohort USING (first_date) GROUP BY 1, 2
"""

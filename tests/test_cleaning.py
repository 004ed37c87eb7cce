from collections import Counter

from pyspark.sql import Window
from pyspark.sql import functions as F

from silverline.operators import cleaning
from silverline.plans.transform import silver_transform
from tests.helpers import raw_frame, t


def _rows():
    base = {"event_time": t("2026-03-01 10:00:00"), "product_id": 1, "user_id": 1}
    return [
        {**base, "event_type": "view", "user_session": "s1"},
        {**base, "event_type": "PURCHASE", "user_session": "s1"},  # case kept
        {**base, "event_type": "view ", "user_session": "s1"},  # untrimmed: dropped
        {**base, "event_type": None, "user_session": "s1"},
        {**base, "event_type": "error", "user_session": "s1"},
        {**base, "event_type": "cart", "product_id": None, "user_session": "s1"},
        {**base, "event_type": "cart", "product_id": 0, "user_session": "s2"},  # zero kept
        {**base, "event_type": "cart", "product_id": -5, "user_session": "s2"},
        {**base, "event_type": "cart", "product_id": -5, "user_session": "s2"},  # repeat kept
        {**base, "event_type": "view", "user_session": None, "user_id": 7},
        {**base, "event_type": "view", "user_session": "", "user_id": 8},
        {**base, "event_type": "view", "user_session": None, "user_id": 9},
    ]


def test_validity_tests(spark):
    raw = raw_frame(spark, _rows())
    kept = cleaning.basic_clean(raw).collect()
    assert len(kept) == 8
    assert "PURCHASE" in {r.event_type for r in kept}
    assert "view " not in {r.event_type for r in kept}
    both = cleaning.event_type_whitelist(cleaning.drop_null_product(raw)).count()
    assert both == len(kept)


def test_session_counts_and_cap(spark):
    clean = cleaning.basic_clean(raw_frame(spark, _rows()))
    counts = {r.session_key: r.events for r in cleaning.session_event_counts(clean).collect()}
    assert counts == {"s1": 2, "s2": 3, "": 3}
    assert {r.session_key for r in cleaning.sessions_within_cap(clean, 2).collect()} == {"s1"}
    assert {r.session_key for r in cleaning.oversized_sessions(clean, 2).collect()} == {"s2", ""}


def _brute_force(rows, cap):
    allowed = set(cleaning.ALLOWED_EVENT_TYPES)
    clean = [r for r in rows if r.get("product_id") is not None and (r.get("event_type") or "").lower() in allowed
             and r.get("event_type") is not None]
    counts = Counter(r.get("user_session") or "" for r in clean)
    return [r for r in clean if counts[r.get("user_session") or ""] <= cap]


def test_bot_filter_paths_agree_with_brute_force(spark):
    rows = _rows()
    raw = raw_frame(spark, rows)
    for cap in (0, 1, 2, 3, 10):
        want = len(_brute_force(rows, cap))
        clean = cleaning.basic_clean(raw)
        inline = cleaning.drop_oversized_sessions(clean, cap).count()
        joined = cleaning.drop_oversized_sessions(clean, cap, max_inline_keys=0).count()
        semi = cleaning.session_semi_join(clean, cleaning.sessions_within_cap(clean, cap)).count()
        assert inline == joined == semi == want, cap


def test_per_batch_cap(spark):
    base = {"event_time": t("2026-03-01 10:00:00"), "event_type": "view", "product_id": 1, "user_session": "s"}
    df = raw_frame(spark, [base] * 4)
    batches = spark.createDataFrame([(i, 1 if i < 3 else 2) for i in range(4)], "i int, batch int")
    numbered = df.withColumn("i", F.row_number().over(Window.orderBy(F.monotonically_increasing_id())) - 1)
    out = silver_transform(numbered.join(batches, "i").drop("i"), 2, by=["batch"]).collect()
    assert [r.batch for r in out] == [2]


def test_raising_cap_never_removes_rows(spark):
    raw = raw_frame(spark, _rows())
    sizes = [silver_transform(raw, cap).count() for cap in (0, 1, 2, 3, 5000)]
    assert sizes == sorted(sizes)

import math

from silverline.operators import conform, enrich
from silverline.plans.transform import silver_transform
from tests.helpers import raw_frame, t


def test_category_levels(spark):
    codes = [None, "", "lamp", ".lamp", "yard..hose", "toys.", "a.b.c.d", " Ünï.Cöde "]
    raw = raw_frame(spark, [{"category_code": c} for c in codes])
    got = [(r.category_code, r.top_category, r.sub_category) for r in enrich.category_levels(raw).collect()]
    assert got == [
        (None, None, None),
        ("", "", None),
        ("lamp", "lamp", None),
        (".lamp", "", "lamp"),
        ("yard..hose", "yard", ""),
        ("toys.", "toys", ""),
        ("a.b.c.d", "a", "b"),
        (" Ünï.Cöde ", " Ünï", "Cöde "),
    ]


def test_time_features(spark):
    raw = raw_frame(spark, [{"event_time": t("2026-03-01 23:59:59.999999")}, {"event_time": t("2026-03-07 00:00:00")}, {}])
    got = [(str(r.event_date), r.event_hour, r.day_of_week) for r in enrich.time_features(raw).collect()]
    assert got == [("2026-03-01", 23, 1), ("2026-03-07", 0, 7), ("None", None, None)]


def test_fill_defaults_keeps_nan_and_text(spark):
    raw = raw_frame(spark, [{"price": float("nan"), "brand": "NA"}, {}])
    a, b = enrich.fill_defaults(raw).collect()
    assert math.isnan(a.price) and a.brand == "NA" and a.user_session == ""
    assert (b.category_id, b.user_id, b.price, b.brand, b.category_code) == (0, 0, 0.0, "", "")
    assert b.event_time is None and b.product_id is None and b.event_type is None


def test_conform_and_rejects_split_the_input(spark):
    base = {"event_type": "view", "product_id": 1, "user_session": "s"}
    rows = [
        {**base, "event_time": t("2026-03-01 10:00:00.75")},
        {**base, "event_time": None},
        {**base, "event_time": None, "product_id": -1},
        {**base, "event_time": t("2026-03-01 10:00:00"), "product_id": -1, "category_id": -2},
        {**base, "event_time": t("2026-03-01 10:00:00"), "category_id": -2, "user_id": -1},
        {**base, "event_time": t("2026-03-01 10:00:00"), "user_id": -1},
        {**base, "event_time": t("2026-03-01 10:00:00"), "price": float("nan")},
    ]
    silver = silver_transform(raw_frame(spark, rows), 5000)
    ok = conform.conform_silver_types(silver).collect()
    bad = conform.silver_rejects(silver).collect()
    assert len(ok) + len(bad) == len(rows)
    assert [r.reason for r in bad] == [
        "null_event_time", "null_event_time", "negative_product_id", "negative_category_id", "negative_user_id"
    ]
    assert ok[0].event_time == t("2026-03-01 10:00:00")
    assert math.isnan(ok[1].price)
    assert all(v is not None for r in ok for v in r)

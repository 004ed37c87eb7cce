"""Properties of the silver transform over generated raw rows."""

import datetime as dt
from collections import Counter

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from silverline.operators import conform
from silverline.plans.transform import silver_transform
from tests.helpers import raw_frame

EVENT_TYPES = st.sampled_from(["view", "cart", "PURCHASE", "remove_from_cart", "View ", "error", "", None])
SESSIONS = st.sampled_from(["a", "b", "c", "", None])
ROW = st.fixed_dictionaries(
    {
        "event_time": st.one_of(st.none(), st.datetimes(dt.datetime(2026, 3, 1), dt.datetime(2026, 3, 31))),
        "event_type": EVENT_TYPES,
        "product_id": st.one_of(st.none(), st.integers(-3, 3)),
        "category_code": st.one_of(st.none(), st.sampled_from(["", "a", "a.b", ".b", "a..c", "a.b.c"])),
        "price": st.one_of(st.none(), st.floats(allow_nan=True, allow_infinity=False)),
        "user_id": st.one_of(st.none(), st.integers(-1, 3)),
        "user_session": SESSIONS,
    }
)


@settings(max_examples=15, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(rows=st.lists(ROW, max_size=25), cap=st.integers(0, 6))
def test_silver_properties(spark, rows, cap):
    raw = raw_frame(spark, rows)
    out = silver_transform(raw, cap).collect()
    # Sessions survive whole or not at all, and only valid rows survive.
    valid = [r for r in rows if r["product_id"] is not None and r["event_type"] is not None
             and r["event_type"].lower() in ("view", "cart", "remove_from_cart", "purchase")]
    sizes = Counter(r["user_session"] or "" for r in valid)
    kept = Counter(r.user_session for r in out)
    for key, n in sizes.items():
        assert kept.get(key, 0) in (0, n)
        assert (kept.get(key, 0) == n) == (n <= cap)
    # No NULL except the calendar features of NULL times and the time itself.
    for r in out:
        for name, value in r.asDict().items():
            if name not in ("event_time", "event_date", "event_hour", "day_of_week"):
                assert value is not None, name
    # Conforming and rejects split the rows.
    silver = silver_transform(raw, cap)
    assert conform.conform_silver_types(silver).count() + conform.silver_rejects(silver).count() == len(out)


FIELD = st.text(alphabet=st.sampled_from(list('ab ,"\'x.-9NAé')), max_size=8)


@settings(max_examples=10, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(rows=st.lists(st.lists(FIELD, min_size=9, max_size=9), min_size=1, max_size=12), order=st.permutations(range(9)))
def test_csv_scan_round_trip(spark, rows, order):
    """Fields written by Python's csv writer, in any column order, come back exactly by name."""
    import csv as pycsv
    import io

    from silverline.schema import CSV_LINES_SCHEMA, RAW_COLUMNS
    from silverline.sources.csv import EventCsv

    header = [RAW_COLUMNS[i] for i in order]
    lines = []
    for fields in [header] + [[r[i] for i in order] for r in rows]:
        buf = io.StringIO()
        pycsv.writer(buf, lineterminator="").writerow(fields)
        lines.append(buf.getvalue())
    frame = spark.createDataFrame([("f.csv", i + 1, line) for i, line in enumerate(lines)], CSV_LINES_SCHEMA)
    got = {r.line_no: [r[c] for c in RAW_COLUMNS] for r in EventCsv(frame).scan().collect()}
    assert got == {i + 2: list(r) for i, r in enumerate(rows)}

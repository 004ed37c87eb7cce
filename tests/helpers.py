import datetime as dt
import math
from collections import Counter

from silverline.schema import RAW_SCHEMA


def norm(v):
    if isinstance(v, float):
        return "NaN" if math.isnan(v) else round(v, 9)
    return v


def bag(rows):
    return Counter(tuple(norm(x) for x in r) for r in rows)


def t(s):
    return dt.datetime.fromisoformat(s)


def raw_frame(spark, rows):
    """Raw events from dicts; missing columns are NULL."""
    return spark.createDataFrame([tuple(r.get(c) for c in RAW_SCHEMA.fieldNames()) for r in rows], RAW_SCHEMA)

"""Category path levels.

``category_code`` is a dot-separated path such as ``electronics.audio.headphone``.
The first level is the top category and the second the sub category; later
levels are ignored and the code itself is kept whole.  A missing level is NULL
(a NULL code gives two NULLs, a code without a dot has no sub category), while
an empty level is the empty string: ``.lamp`` gives ``''`` and ``lamp``.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def _levels(code: Column) -> Column:
    # At most three pieces: the first two levels and an untouched remainder.
    return F.split(code, r"\.", 3)


def top_category(code: Column | str = "category_code") -> Column:
    """Text before the first '.' (the whole code when it has none)."""
    return F.get(_levels(F.col(code) if isinstance(code, str) else code), 0)


def sub_category(code: Column | str = "category_code") -> Column:
    """Text between the first and second '.'; NULL when the code has no '.'."""
    return F.get(_levels(F.col(code) if isinstance(code, str) else code), 1)

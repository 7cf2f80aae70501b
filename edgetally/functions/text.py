"""Splitting text into tokens with the semantics the jobs promise."""

from __future__ import annotations

import re

from pyspark.sql import Column
from pyspark.sql import functions as F

def _empty() -> Column:
    return F.array().cast("array<string>")


def _c(col: Column | str) -> Column:
    return F.col(col) if isinstance(col, str) else col


def split_all(col: Column | str, sep: str) -> Column:
    """Split on a literal separator keeping every empty field, trailing ones too."""
    return F.split(_c(col), re.escape(sep), -1)


def split_drop_trailing(col: Column | str, sep: str = ",") -> Column:
    """Split on a literal separator, dropping trailing empty tokens only.

    ``a,b,,`` gives ``[a, b]``; ``,a`` gives ``["", a]``; ``,,`` gives ``[]``;
    the empty string gives ``[""]``. Leading and inner empty tokens stay.
    """
    c = _c(col)
    s = re.escape(sep)
    return (F.when(c == "", F.array(F.lit("")))
            .when(c.rlike(f"^(?:{s})+\\z"), _empty())
            .otherwise(F.split(F.regexp_replace(c, f"(?:{s})+\\z", ""), s, -1)))


def split_nonempty(col: Column | str, sep: str = ",") -> Column:
    """Split on a literal separator and drop every empty token."""
    return F.filter(split_all(col, sep), lambda t: t != "")

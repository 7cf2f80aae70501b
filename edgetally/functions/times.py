"""Strict time parsing and UTC time labels."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Exact shape of a log time: yyyy-MM-dd HH:mm:ss with two-digit parts.
LOG_TIME_SHAPE = r"^\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2}$"
LOG_TIME_FORMAT = "yyyy-MM-dd HH:mm:ss"


def _c(col: Column | str) -> Column:
    return F.col(col) if isinstance(col, str) else col


def strict_timestamp(col: Column | str) -> Column:
    """Parse ``yyyy-MM-dd HH:mm:ss`` in the session zone; null unless exact.

    Unpadded parts, ISO ``T``/``Z`` forms, trailing text and impossible dates
    such as 30 February all give null.
    """
    c = _c(col)
    return F.when(c.rlike(LOG_TIME_SHAPE), F.try_to_timestamp(c, F.lit(LOG_TIME_FORMAT)))


def minute_start(ts: Column | str) -> Column:
    """Start of the epoch-aligned 60-second window holding ``ts``."""
    return F.date_trunc("minute", _c(ts))


def minute_label(ts: Column | str) -> Column:
    return F.date_format(_c(ts), "yyyy-MM-dd HH:mm")


def hour_label(ts: Column | str) -> Column:
    return F.date_format(_c(ts), "yyyy-MM-dd HH")


def day_label(ts: Column | str) -> Column:
    return F.date_format(_c(ts), "yyyy-MM-dd")

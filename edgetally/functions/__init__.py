"""Column expressions shared by the jobs; all run inside the JVM."""

from edgetally.functions.numbers import int32_big_endian, int32_to_bytes, parse_int, parse_long, whole_sum
from edgetally.functions.text import split_all, split_drop_trailing, split_nonempty
from edgetally.functions.times import (
    day_label, hour_label, minute_label, minute_start, strict_timestamp,
)

__all__ = [
    "int32_big_endian", "int32_to_bytes", "whole_sum", "parse_int", "parse_long", "split_all", "split_drop_trailing", "split_nonempty",
    "day_label", "hour_label", "minute_label", "minute_start", "strict_timestamp",
]

"""Strict integer parsing from text."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# A base-10 integer with an optional sign, ASCII digits only;
# unlike ``$``, ``\z`` does not match before a final line break.
INTEGER_TEXT = r"^[+-]?[0-9]+\z"


def _parse(col: Column | str, sql_type: str) -> Column:
    text = F.trim(F.col(col) if isinstance(col, str) else col)
    return F.when(text.rlike(INTEGER_TEXT), text.try_cast(sql_type))


def parse_long(col: Column | str) -> Column:
    """Signed 64-bit integer after trimming spaces; null when not exactly that."""
    return _parse(col, "bigint")


def parse_int(col: Column | str) -> Column:
    """Signed 32-bit integer after trimming spaces; null when not exactly that."""
    return _parse(col, "int")


def whole_sum(col: str) -> Column:
    """The sum of a 64-bit column; null if it passes 64 bits or adds up anything null.

    Sums of such sums are right too: what had no value gives none.
    """
    return F.when(F.count(col) == F.count(F.lit(1)), F.try_sum(col))


def int32_to_bytes(col: Column | str) -> Column:
    """A 32-bit integer as four big-endian bytes, in two's complement."""
    c = F.col(col) if isinstance(col, str) else col
    return F.unhex(F.lpad(F.hex(F.pmod(c.cast("bigint"), F.lit(2 ** 32))), 8, "0"))


def int32_big_endian(col: Column | str) -> Column:
    """Four big-endian bytes as a signed 32-bit integer; null for other lengths.

    Wide-column stores often keep integers in this binary form.
    """
    c = F.col(col) if isinstance(col, str) else col
    unsigned = F.conv(F.hex(c), 16, 10).cast("bigint")
    signed = F.when(unsigned >= 2 ** 31, unsigned - 2 ** 32).otherwise(unsigned)
    return F.when(F.length(c) == 4, signed.cast("int"))

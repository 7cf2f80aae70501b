import datetime as dt

from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from edgetally.functions import (
    parse_int, parse_long, split_all, split_drop_trailing, split_nonempty, strict_timestamp,
)


def java_split(s: str, sep: str = ",") -> list[str]:
    """Brute-force model: split on a literal separator, then drop trailing empties;
    the empty string gives one empty token."""
    if s == "":
        return [""]
    parts = s.split(sep)
    while parts and parts[-1] == "":
        parts.pop()
    return parts


def test_split_drop_trailing_cases(spark):
    cases = ["a,b,,", ",a", "a,,b", ",,", "", "a", " a , b ", ",", "a,b"]
    df = spark.createDataFrame([(c,) for c in cases], "s string")
    got = {r["s"]: r["t"] for r in df.select("s", split_drop_trailing("s").alias("t")).collect()}
    assert got == {c: java_split(c) for c in cases}
    assert got["a,b,,"] == ["a", "b"] and got[",a"] == ["", "a"] and got[",,"] == [] and got[""] == [""]


@settings(max_examples=25, deadline=None)
@given(st.lists(st.text(alphabet="ab,é ", max_size=12), min_size=1, max_size=8))
def test_split_drop_trailing_matches_model(spark, lines):
    df = spark.createDataFrame([(s,) for s in lines], "s string")
    rows = df.select("s", split_drop_trailing("s").alias("t")).collect()
    for r in rows:
        assert r["t"] == java_split(r["s"])


def test_split_all_and_nonempty(spark):
    df = spark.createDataFrame([("a\t\tb\t",), (",a,,b,",)], "s string")
    r = df.select(split_all("s", "\t").alias("a"), split_nonempty("s").alias("b")).collect()
    assert r[0]["a"] == ["a", "", "b", ""]
    assert r[1]["b"] == ["a", "b"]


def test_integer_parsing(spark):
    texts = [" 12 ", "+5", "-7", "12.5", "1e3", "x", "", "2147483648", "-2147483648",
             "9223372036854775807", "9223372036854775808", "\t3", "٣"]
    df = spark.createDataFrame([(t,) for t in texts], "s string")
    got = {r["s"]: (r["i"], r["l"]) for r in df.select("s", parse_int("s").alias("i"),
                                                       parse_long("s").alias("l")).collect()}
    assert got[" 12 "] == (12, 12) and got["+5"] == (5, 5) and got["-7"] == (-7, -7)
    assert got["12.5"] == (None, None) and got["1e3"] == (None, None) and got["x"] == (None, None)
    assert got[""] == (None, None) and got["\t3"] == (None, None) and got["٣"] == (None, None)
    assert got["2147483648"] == (None, 2147483648) and got["-2147483648"] == (-2147483648, -2147483648)
    assert got["9223372036854775807"][1] == 9223372036854775807
    assert got["9223372036854775808"] == (None, None)


def test_strict_timestamp(spark):
    texts = ["2026-03-02 10:00:00", "2026-3-2 10:00:00", "2026-02-30 10:00:00",
             "2026-03-02T10:00:00Z", "2026-03-02 10:00:00 ", "", "1970-01-01 00:00:00"]
    df = spark.createDataFrame([(t,) for t in texts], "s string")
    got = {r["s"]: r["t"] for r in df.select("s", strict_timestamp("s").alias("t")).collect()}
    assert got["2026-03-02 10:00:00"] == dt.datetime(2026, 3, 2, 10, 0, 0)
    assert got["1970-01-01 00:00:00"] == dt.datetime(1970, 1, 1)
    for bad in texts[1:6]:
        assert got[bad] is None, bad
    assert df.select(F.count(strict_timestamp("s"))).first()[0] == 2


def test_integers_with_line_breaks_are_rejected(spark):
    from edgetally.functions import parse_int, parse_long
    df = spark.createDataFrame([(x,) for x in ("12\r", "12\n", "12\t", " 12 ")], "x string")
    assert [tuple(r) for r in df.select(parse_int("x"), parse_long("x")).collect()] == [(None, None)] * 3 + [(12, 12)]

"""Tokenizing comma-separated lines and counting tokens."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from edgetally.functions import parse_int, split_drop_trailing, split_nonempty


def flat_tokens(lines: DataFrame, line: str = "line", key: str = "line_id",
                keep: list[str] | None = None) -> DataFrame:
    """One row per token, case and inner empty tokens kept, trailing empty
    tokens dropped: ``key, position, token`` plus ``keep`` columns."""
    return lines.select(key, *(keep or []),
                        F.posexplode(split_drop_trailing(line)).alias("position", "token"))


def normalized_tokens(lines: DataFrame, line: str = "line", key: str = "line_id",
                      keep: list[str] | None = None) -> DataFrame:
    """One row per non-empty token of the lower-cased line."""
    return lines.select(key, *(keep or []),
                        F.posexplode(split_nonempty(F.lower(line))).alias("position", "token"))


def integer_tokens(lines: DataFrame, line: str = "line", key: str = "line_id",
                   keep: list[str] | None = None) -> DataFrame:
    """One row per token that is a 32-bit integer after trimming spaces;
    positions count kept tokens only."""
    ints = F.filter(F.transform(split_nonempty(line), parse_int), lambda v: v.isNotNull())
    return lines.select(key, *(keep or []), F.posexplode(ints).alias("position", "value"))


def token_counts(tokens: DataFrame) -> DataFrame:
    """``token, count``: occurrences per exact token text."""
    return tokens.groupBy("token").agg(F.count(F.lit(1)).alias("count"))


def distinct_tokens(tokens: DataFrame) -> DataFrame:
    return tokens.select("token").distinct()


class SplitTokens:
    """Table function for SQL users: one row per comma-separated token,
    trailing empty tokens dropped, case kept (same rules as ``flat_tokens``).

    Register with ``spark.udtf.register("split_tokens", udtf(SplitTokens,
    returnType="position int, token string"))`` and call
    ``SELECT ... FROM lines, LATERAL split_tokens(line)``. The built-in
    ``flat_tokens`` is faster; this is the extension point for custom rules.
    """

    def eval(self, line: str):
        if line is None:
            return
        parts = line.split(",")
        while parts and parts[-1] == "":
            parts.pop()
        if line == "":
            parts = [""]
        for i, token in enumerate(parts):
            yield i, token

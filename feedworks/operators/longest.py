"""Longest token of a body of text."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from feedworks.functions.text import tokens, utf8_length


def token_candidates(lines: DataFrame, column: str = "line") -> DataFrame:
    """``(length, word)`` for every token, plus one ``(0, '')`` per line so that lines with no
    tokens still yield a row."""
    words = F.concat(tokens(F.col(column)), F.array(F.lit("")))
    return (lines.select(F.explode(words).alias("word"))
            .select(utf8_length(F.col("word")).alias("length"), "word"))


def longest_token(lines: DataFrame, column: str = "line") -> DataFrame:
    """One row ``(length, word)``: the greatest UTF-8 length and, among tokens of that length,
    the smallest in code point order. ``(0, '')`` if no line has a token; no row for no lines.

    Planned as a per-partition top-1 and a merge of one row per partition.
    """
    return (token_candidates(lines, column)
            .orderBy(F.col("length").desc(), F.col("word").asc()).limit(1))

"""Tokens of free text."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Token separators: space, tab, line feed, carriage return and form feed (runs count as one).
SEPARATORS = "[ \t\n\r\f]+"


def tokens(line: Column) -> Column:
    """The non-empty tokens of a line, punctuation and case kept."""
    return F.filter(F.split(line, SEPARATORS), lambda t: t != F.lit(""))


def utf8_length(token: Column) -> Column:
    """Size of the token in UTF-8 bytes ('ééé' is 6)."""
    return F.octet_length(token)

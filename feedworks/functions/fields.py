"""Positional text records: split once, then address fields by index."""

from __future__ import annotations

import re

from pyspark.sql import Column
from pyspark.sql import functions as F


def split_fields(line: Column | str, sep: str = ",", limit: int = -1) -> Column:
    """Split on every ``sep`` with no quoting, keeping inner and trailing empty fields.

    ``limit`` > 0 stops after ``limit - 1`` separators, leaving the rest in the last field.
    """
    col = F.col(line) if isinstance(line, str) else line
    return F.split(col, re.escape(sep), limit)


def field(fields: Column, index: int) -> Column:
    """Field ``index`` (from 0), or null when the record is shorter."""
    return F.get(fields, index)


def starts_with(text: Column, prefix: str) -> Column:
    """Case-sensitive prefix test that is false, never null, for a missing field."""
    return F.coalesce(text.startswith(prefix), F.lit(False))

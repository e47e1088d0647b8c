"""Splitting delimited text lines into fields."""

from pyspark.sql import Column
from pyspark.sql import functions as F


def split_fields(line: Column, sep: str = "\t") -> Column:
    """Split ``line`` on ``sep`` and drop trailing empty fields.

    ``'a\\tb\\t\\t'`` gives ``['a', 'b']``; an empty line gives ``['']``.
    Empty fields in the middle stay, so positions keep their meaning.
    """
    if len(sep) == 1:
        # rtrim looks only at the end of the line, which matters for long lines
        return F.split(F.rtrim(line, F.lit(sep)), _escape(sep))
    pattern = "(" + _escape(sep) + ")+$"
    return F.split(F.regexp_replace(line, pattern, ""), _escape(sep))


def field(fields: Column, index: int) -> Column:
    """Field ``index`` (0-based) of a split line, or NULL when it is missing."""
    return F.get(fields, index)


def _escape(sep: str) -> str:
    return "".join("\\" + ch if ch in r".^$*+?()[]{}|\\" else ch for ch in sep)

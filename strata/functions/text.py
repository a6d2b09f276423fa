"""Text expressions used by the cleaners: space trimming, code decoding, key conforming."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column
from pyspark.sql import functions as F


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def trim_spaces(c) -> Column:
    """Remove leading and trailing U+0020 spaces only; tabs and other whitespace stay."""
    return F.trim(_col(c))


def decode(c, mapping: Mapping[str, str], default: str | None = "n/a", keep_unmatched: bool = False) -> Column:
    """Map codes to labels after trimming spaces and upper-casing.

    ``mapping`` keys are upper-case codes. Unmatched values, NULL included, become ``default``; with
    ``keep_unmatched`` a non-blank unmatched value passes through trimmed, and only blank or NULL get
    ``default``.
    """
    trimmed = trim_spaces(c)
    key = F.upper(trimmed)
    expr = None
    for code, label in mapping.items():
        cond = key == F.lit(code)
        expr = F.when(cond, F.lit(label)) if expr is None else expr.when(cond, F.lit(label))
    if keep_unmatched:
        fallback = F.when(trimmed.isNull() | (trimmed == ""), F.lit(default)).otherwise(trimmed)
    else:
        fallback = F.lit(default)
    return fallback if expr is None else expr.otherwise(fallback)


def strip_prefix(c, prefix: str) -> Column:
    """Drop one leading ``prefix``, matched without regard to case; other values are unchanged."""
    c = _col(c)
    n = len(prefix)
    return F.when(F.upper(F.substring(c, 1, n)) == F.lit(prefix.upper()), substring_from(c, n + 1)).otherwise(c)


def remove_all(c, text: str) -> Column:
    """Remove every occurrence of ``text``."""
    return F.replace(_col(c), F.lit(text), F.lit(""))


def substring_from(c, position: int) -> Column:
    """Characters from 1-based ``position`` to the end."""
    c = _col(c)
    return F.substr(c, F.lit(position))

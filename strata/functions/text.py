"""Text and number formatting expressions."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

MEBIBYTE = 1024 * 1024


def _col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def trim_spaces(c: str | Column) -> Column:
    """Remove space characters (not tabs) at both ends; NULL stays NULL."""
    return F.trim(_col(c))


def mebibytes(c: str | Column, scale: int = 2) -> Column:
    """Bytes as mebibytes, rounded half up to ``scale`` decimals."""
    return F.round(_col(c) / F.lit(MEBIBYTE), scale)

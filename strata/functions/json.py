"""Reading fields out of JSON held in text columns."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def json_field(c: str | Column, field: str) -> Column:
    """Text of a top-level field of a JSON object held as text.

    A string value gives its text without quotes, a number its digits and
    an object or array its compact JSON text. Objects written with single
    quotes (as some older log rows are) are read too. NULL, non-JSON text
    and a missing field give NULL.
    """
    col = F.col(c) if isinstance(c, str) else c
    return F.get_json_object(col, f"$.{field}")

"""Column expressions shared by the jobs; all are built-in Spark functions."""

from strata.functions.dates import parse_instant, parse_ymd
from strata.functions.json import json_field
from strata.functions.names import normalize_name, normalized_names
from strata.functions.text import mebibytes, trim_spaces

__all__ = [
    "json_field",
    "mebibytes",
    "normalize_name",
    "normalized_names",
    "parse_instant",
    "parse_ymd",
    "trim_spaces",
]

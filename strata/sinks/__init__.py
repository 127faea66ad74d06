"""Where jobs write: the lake's catalog tables and the audit tables."""

from strata.sinks.audit import Audit
from strata.sinks.lake import Lake

__all__ = ["Audit", "Lake"]

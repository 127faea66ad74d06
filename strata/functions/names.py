"""Column-name normalization."""

from __future__ import annotations

import re
from collections.abc import Iterable

_NOT_WORD = re.compile(r"[^A-Za-z0-9_]")
_INNER_CAPITAL = re.compile(r"(?<!^)(?=[A-Z])")
# word starts: a capital after a lower-case letter or digit, or a capital
# that begins a capitalized word after a run of capitals (IDNumber)
_WORD_START = re.compile(r"(?<=[a-z0-9])(?=[A-Z])|(?<=[A-Z])(?=[A-Z][a-z])")


def normalize_name(name: str, acronyms: bool = False) -> str:
    """Snake-case a column name.

    Characters other than ASCII letters, digits and '_' become '_'. By
    default an '_' is put before each upper-case letter that is not the
    first character: PolicyID -> policy_i_d, 'Policy Date' -> policy__date.
    With ``acronyms`` runs of capitals stay one word: PolicyID -> policy_id,
    HTTPStatus -> http_status.
    """
    cleaned = _NOT_WORD.sub("_", name)
    split = _WORD_START if acronyms else _INNER_CAPITAL
    return split.sub("_", cleaned).lower()


def normalized_names(names: Iterable[str], acronyms: bool = False) -> list[str]:
    """Normalize every name; raise when two columns would collide."""
    names = list(names)
    out = [normalize_name(n, acronyms) for n in names]
    seen: dict[str, str] = {}
    clashes = []
    for old, new in zip(names, out):
        if new in seen:
            clashes.append(f"{seen[new]!r} and {old!r} -> {new!r}")
        seen.setdefault(new, old)
    if clashes:
        raise ValueError("column names collide after normalization: " + "; ".join(clashes))
    return out

"""Job specs from YAML files.

The files hold the same dicts the jobs take: ``landing_sources``,
``sources``, ``transformations``, ``expectations``, ``consumption``,
``views``. YAML 1.1 reads an unquoted ``on`` key as boolean true; join
specs accept that key as the join condition.
"""

from __future__ import annotations

from collections.abc import Mapping

import yaml

SECTIONS = ("landing_sources", "sources", "transformations", "expectations", "consumption", "views")


def load_config(path: str) -> dict:
    """The YAML document at ``path`` as a dict (empty for an empty file)."""
    with open(path, encoding="utf-8") as fh:
        data = yaml.safe_load(fh)
    if data is None:
        return {}
    if not isinstance(data, Mapping):
        raise ValueError(f"{path} does not hold a mapping of sections")
    return dict(data)


def find_spec(config: Mapping, section: str, name: str) -> dict:
    """The spec called ``name`` in a section; raises when there is none."""
    for spec in config.get(section) or []:
        if spec.get("name") == name:
            return dict(spec)
    raise KeyError(f"no {section} spec named {name!r}")

"""Read settings and till source definitions from TOML files."""

from __future__ import annotations

import os
import tomllib
from datetime import timedelta
from pathlib import Path

from tillcast.jobs.pull import Source
from tillcast.settings import CohortRule, ItemGroups, Schedule, Settings, Shift
from tillcast.sources.database import TillDatabase
from tillcast.sources.exports import TillExport

# Converters for settings whose types have no native TOML representation.
_FIELD_CONVERTERS = {
    "item_groups": lambda groups: ItemGroups(**groups),
    "people_modes": tuple,
    "refreshes": lambda spec: Schedule(
        spec["first"], spec["last"], timedelta(seconds=spec.get("seconds", 60))
    ),
    "lunch": lambda bounds: Shift("lunch", **bounds),
    "dinner": lambda bounds: Shift("dinner", **bounds),
    "cohort_rule": CohortRule,
}


def read_settings(file: str | Path) -> Settings:
    """Read `Settings` from a TOML file keyed by field name. Omitted fields keep their defaults."""
    values = _read(file)
    converted = {
        key: convert(values[key])
        for key, convert in _FIELD_CONVERTERS.items()
        if key in values
    }
    return Settings(**(values | converted))


def read_sources(file: str | Path) -> list[Source]:
    """Read sources from a TOML file in which each table holds the fields of a `TillDatabase` or `TillExport`.

    `$NAME` in an option expands to that environment variable, so passwords can be kept out of the file.
    """
    sources = []
    for name, fields in _read(file).items():
        options = {
            key: os.path.expandvars(str(value))
            for key, value in fields.pop("options", {}).items()
        }
        sources.append(
            TillDatabase(name, options=options, **fields)
            if "url" in fields
            else TillExport(name, **fields)
        )
    return sources


def _read(file: str | Path) -> dict:
    return tomllib.loads(Path(file).read_text(encoding="utf-8"))

"""Reading table lists from configuration files."""

from __future__ import annotations

import json
from typing import Any

from lakeferry.storage.location import Location


def read_table_list(file: Location) -> list[dict[str, Any]]:
    """Read a JSON or YAML table list without validating its entries, so invalid ones can be rejected individually.

    The file contains either a list of entries, or a mapping with that list under ``tables`` and optional ``defaults``.
    """
    text = file.read_text()
    document = json.loads(text) if file.name.endswith(".json") else _parse_yaml(text)
    if isinstance(document, list):
        document = {"tables": document}
    tables = document.get("tables") if isinstance(document, dict) else None
    if not isinstance(tables, list):
        raise ValueError(f"{file.path} holds no list of tables")
    defaults = document.get("defaults") or {}
    return [
        {**defaults, **entry} if isinstance(entry, dict) else {} for entry in tables
    ]


def _parse_yaml(text: str) -> Any:
    try:
        import yaml
    except ImportError as error:
        raise RuntimeError(
            "YAML table lists need PyYAML; JSON lists work without it"
        ) from error
    return yaml.safe_load(text)

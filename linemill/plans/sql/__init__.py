"""DuckDB statements that state what some queries return, used to check them.

Each ``<name>.sql`` file computes the query of the same name over views named after the
tables (``flow_lines``, ``doc_lines``, ...).
"""

from __future__ import annotations

from importlib import resources


def statement(name: str) -> str:
    """Text of ``<name>.sql``."""
    return resources.files(__name__).joinpath(f"{name}.sql").read_text(encoding="utf-8")


def available() -> list[str]:
    """Names of all statements shipped with the library."""
    return sorted(p.name[:-4] for p in resources.files(__name__).iterdir() if p.name.endswith(".sql"))

"""Reference SQL for some jobs, in DuckDB's dialect, over views named like the tables.

Each ``<job>.sql`` file beside the job code states what the job returns in
plain SQL; the test suite runs it with DuckDB and compares the rows.
"""

from __future__ import annotations

from importlib import resources


def reference_sql() -> dict[str, str]:
    """Job name to SQL text for every ``.sql`` file in this package."""
    folder = resources.files("linkflow.plans")
    return {
        entry.name[: -len(".sql")]: entry.read_text(encoding="utf-8")
        for entry in folder.iterdir()
        if entry.name.endswith(".sql")
    }

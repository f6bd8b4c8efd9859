"""DuckDB statements stating what each report returns, kept beside the job code.

Each ``sql/<name>.sql`` file runs over views named after the stored tables and returns
the same columns as the job ``name``.  The test suite runs both and compares them.
"""

from __future__ import annotations

from importlib import resources


def names() -> list[str]:
    folder = resources.files("ledgerlens.plans") / "sql"
    return sorted(p.name[:-4] for p in folder.iterdir() if p.name.endswith(".sql"))


def load(name: str) -> str:
    return (resources.files("ledgerlens.plans") / "sql" / f"{name}.sql").read_text()

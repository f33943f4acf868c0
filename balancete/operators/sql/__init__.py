"""Reference SQL (DuckDB dialect) stating what several queries return.

Each file is named for the query it describes and reads the landed tables as
views of the same names. The test suite runs these statements with DuckDB and
compares their rows with the Spark jobs' results.
"""

from __future__ import annotations

from importlib import resources


def load(name: str) -> str:
    """The reference SQL text for ``name``."""
    return resources.files(__package__).joinpath(f"{name}.sql").read_text(encoding="utf-8")


def names() -> list[str]:
    """Every query that has reference SQL."""
    return sorted(p.name[:-4] for p in resources.files(__package__).iterdir() if p.name.endswith(".sql"))

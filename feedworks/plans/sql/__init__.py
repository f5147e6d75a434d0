"""Expected results as SQL (DuckDB dialect): statements stating what each job returns, over
views named after the input tables. The tests run them in DuckDB and compare with the jobs."""

from __future__ import annotations

from importlib import resources


def statement(name: str) -> str:
    """The SQL text of ``<name>.sql``."""
    return resources.files(__package__).joinpath(f"{name}.sql").read_text(encoding="utf-8")


def names() -> list[str]:
    """Every statement shipped with the package."""
    return sorted(p.name[:-4] for p in resources.files(__package__).iterdir()
                  if p.name.endswith(".sql"))

"""DuckDB versions of the panel queries, used to cross-check the Spark jobs.

Each ``<query>.sql`` file beside this module states what one job returns over
the raw tables registered as views under their own names (``case_rows``,
``suspect_rows``, ``areas``, ``panel_snapshots``). Most of them build on the
shared views in ``panel_views.sql`` (typed rows, latest release per side, the
panel and the suspect trend curves). A file that starts with a comment line
``-- Complete statement`` stands alone.
"""

from __future__ import annotations

from pathlib import Path

_HERE = Path(__file__).parent
_SHARED = "panel_views"


def _read(name: str) -> str:
    return (_HERE / f"{name}.sql").read_text(encoding="utf-8").strip()


def names() -> list[str]:
    """Queries that have a DuckDB version."""
    return sorted(p.stem for p in _HERE.glob("*.sql") if p.stem != _SHARED)


def statement(name: str) -> str:
    """The full DuckDB statement for query ``name``."""
    body = _read(name)
    if body.startswith("-- Complete statement"):
        return body
    shared = "\n".join(
        line for line in _read(_SHARED).splitlines() if not line.startswith("--")
    ).rstrip()
    if body[:4].upper() == "WITH":
        return f"{shared},\n{body[4:].lstrip()}"
    return f"{shared}\n{body}"


def all_sql() -> dict[str, str]:
    return {name: statement(name) for name in names()}

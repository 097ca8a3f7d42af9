"""Reference SQL of catalog questions, for DuckDB over tables registered under their names.

``catalog_rows.sql`` defines the shared steps (bronze markers, standardized names, row and
vendor features at as-of 2026-07-01); each ``<question>.sql`` is the final SELECT that states
the question's result. ``statement(name)`` joins the two into one runnable statement.
"""

from __future__ import annotations

from importlib import resources

_SHARED = "catalog_rows.sql"


def names() -> list[str]:
    """Questions that have reference SQL."""
    files = resources.files(__name__).iterdir()
    return sorted(f.name[:-4] for f in files if f.name.endswith(".sql") and f.name != _SHARED)


def statement(name: str) -> str:
    """The complete reference statement for one question."""
    pkg = resources.files(__name__)
    shared = pkg.joinpath(_SHARED).read_text(encoding="utf-8")
    body = pkg.joinpath(f"{name}.sql").read_text(encoding="utf-8")
    shared_body = "\n".join(line for line in shared.splitlines() if not line.startswith("--"))
    stripped = body.lstrip()
    if stripped[:5].upper() == "WITH ":
        return f"WITH {shared_body},\n{stripped[5:]}"
    return f"WITH {shared_body}\n{body}"

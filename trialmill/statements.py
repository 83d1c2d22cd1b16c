"""DuckDB reference SQL for the named queries, used to cross-check the Spark jobs.

Each package stores its statements in ``sql/<query>.sql``. A file named ``_<name>.sql`` is a shared fragment.
A file includes another with ``{{name}}``, or with ``{{name: argument}}`` to substitute its ``$1`` placeholder.
"""

from __future__ import annotations

import re
from pathlib import Path

_PACKAGE_DIR = Path(__file__).parent
_INNERMOST_INCLUDE = re.compile(r"\{\{(\w+)(?:: ((?:(?!\{\{).)*?))?\}\}")


def load_duckdb_statements(root: Path = _PACKAGE_DIR) -> dict[str, str]:
    """Load the SQL statements under ``root``, keyed by query name, with includes expanded."""
    return {
        path.stem: expand_includes(path.read_text("utf-8"))
        for path in sorted(root.glob("*/sql/[!_]*.sql"))
    }


def expand_includes(statement: str) -> str:
    """Replace each include in ``statement`` with the SQL it references, innermost first."""

    def resolve_include(match: re.Match[str]) -> str:
        (path,) = [
            sql_file
            for name in (match[1], f"_{match[1]}")
            for sql_file in _PACKAGE_DIR.glob(f"*/sql/{name}.sql")
        ]
        lines = [
            line.strip()
            for line in path.read_text("utf-8").splitlines()
            if not line.startswith("--")
        ]
        return f"({' '.join(lines)})".replace("$1", match[2] or "")

    while _INNERMOST_INCLUDE.search(statement):
        statement = _INNERMOST_INCLUDE.sub(resolve_include, statement)
    return statement

"""Brute-force reference implementations of the queries in DuckDB SQL.

`sql/<query>.sql` contains one statement over the export tables and the shared CTEs defined in
`sql/terms.sql`. The statements are not designed to scale; the tests compare the Spark results against them.
"""

from __future__ import annotations

from pathlib import Path

_SQL_FOLDER = Path(__file__).with_name("sql")
_SHARED_CTES_PATH = _SQL_FOLDER / "terms.sql"


def with_shared_ctes(statement: str) -> str:
    """Prepend the shared CTEs to `statement` to produce a runnable query."""
    return f"{_SHARED_CTES_PATH.read_text()}\nSELECT * FROM (\n{statement.strip()}\n)"


def load_statements() -> dict[str, str]:
    """Load the available reference queries as runnable SQL, keyed by query name."""
    return {
        path.stem: with_shared_ctes(path.read_text())
        for path in sorted(_SQL_FOLDER.glob("*.sql"))
        if path != _SHARED_CTES_PATH
    }

"""Reference implementations of the jobs, written in plain DuckDB SQL over the source tables.

The statements live in the `sql` directory next to the job code. They favor clarity over scale,
share no logic with the jobs, and provide the expected results for tests. Within a statement,
`$name` expands to the statement of that name as a subquery.
"""

from __future__ import annotations

import re
from pathlib import Path

_SQL_FILES = {path.stem: path for path in Path(__file__).parent.glob("*/sql/*.sql")}


def has_statement(name: str) -> bool:
    return name in _SQL_FILES


def load_statement(name: str) -> str:
    return expand_sql_references(_SQL_FILES[name].read_text(encoding="utf-8"))


def expand_sql_references(sql: str) -> str:
    return re.sub(r"\$([a-z_]+)", lambda match: f"(\n{load_statement(match[1])})", sql)

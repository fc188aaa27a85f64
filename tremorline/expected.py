"""Reference DuckDB SQL for validating query results on small datasets.

Each statement is stored in a ``.sql`` file next to its query's module. A ``{{name}}`` placeholder
expands to the statement in ``name.sql``, so shared steps such as flattening the feed are defined once.
"""

import re
from pathlib import Path

_SQL_FILES = {path.stem: path for path in Path(__file__).parent.rglob("*.sql")}


def has_expected_sql(name: str) -> bool:
    return name in _SQL_FILES


def load_expected_sql(name: str) -> str:
    """Return the fully expanded SQL for ``name``. It reads views named after the tables in a data directory."""
    return expand_sql(_SQL_FILES[name].read_text(encoding="utf-8"))


def expand_sql(statement: str) -> str:
    return re.sub(
        r"\{\{(\w+)\}\}", lambda match: f"(\n{load_expected_sql(match[1])})", statement
    )

"""Load the reference SQL for a query."""

import inspect
from collections.abc import Callable
from pathlib import Path


def load_reference_sql(query: Callable) -> str | None:
    """Return the DuckDB SQL in `<query name>.sql` next to the query's module, or None if it has no SQL equivalent."""
    sql_path = Path(inspect.getfile(query)).with_name(f"{query.__name__}.sql")
    return sql_path.read_text(encoding="utf-8") if sql_path.exists() else None

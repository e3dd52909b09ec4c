"""Load the DuckDB reference queries used to validate job results."""

from __future__ import annotations

import inspect
import re
from collections.abc import Callable
from pathlib import Path

_SHARED_SQL_DIR = Path(__file__).with_name("shared_sql")


def load_expected_sql(job: Callable) -> str | None:
    """Load `<job>.sql` from the job module's directory, or return None if it has no SQL equivalent.

    The query reads views named after the input tables. Each `${name}` placeholder is replaced
    with the query in `shared_sql/<name>.sql`.
    """
    path = Path(inspect.getfile(job)).with_name(f"{job.__name__}.sql")
    return _read_sql_with_includes(path) if path.exists() else None


def _read_sql_with_includes(path: Path) -> str:
    sql = path.read_text(encoding="utf-8")
    return re.sub(
        r"\$\{(\w+)\}",
        lambda match: _read_sql_with_includes(_SHARED_SQL_DIR / f"{match[1]}.sql"),
        sql,
    )

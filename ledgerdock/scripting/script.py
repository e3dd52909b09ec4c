"""Load scripts of named Spark SQL statements and run them in order."""

from __future__ import annotations

import logging
import re
from collections.abc import Callable, Mapping
from pathlib import Path

from pyspark.sql import DataFrame, SparkSession

from ledgerdock.errors import ScriptError

logger = logging.getLogger(__name__)

_STATEMENT_NAME_PATTERN = re.compile(r"^-- name: *(\w+) *$", re.MULTILINE)


def load_script(path: str | Path) -> dict[str, str]:
    """Parse a SQL file in which each statement follows a header line such as `-- name: revenue`.

    Only comments and blank lines are allowed before the first header.
    """
    preamble, *parts = _STATEMENT_NAME_PATTERN.split(
        Path(path).read_text(encoding="utf-8-sig")
    )
    names, statements = parts[::2], parts[1::2]
    has_unnamed = any(
        line.strip()[:2] not in ("", "--") for line in preamble.splitlines()
    )
    if has_unnamed or not names or len(set(names)) < len(names):
        raise ValueError(
            f"each statement of {path} needs a '-- name:' line with a name of its own"
        )
    return {name: statement.strip() for name, statement in zip(names, statements)}


def run_script(
    spark: SparkSession,
    statements: Mapping[str, str],
    args: Mapping[str, object] | None = None,
    start_at: str | None = None,
    on_done: Callable[[str, DataFrame], None] | None = None,
) -> dict[str, DataFrame]:
    """Run the statements in order and return their results keyed by statement name.

    `args` are bound as values to `:name` parameter markers. Commands run eagerly, but queries are
    lazy: to snapshot a table before a later write, use CREATE TABLE ... AS SELECT or materialize
    the result in the `on_done` callback, which runs after each statement.

    The first failure raises a ScriptError that names the statement. Nothing is rolled back; pass
    that name as `start_at` to resume from the failed statement.
    """
    names = list(statements)
    if start_at is not None and start_at not in names:
        raise ValueError(f"the script has no statement {start_at!r}")
    results: dict[str, DataFrame] = {}
    for name in names[0 if start_at is None else names.index(start_at) :]:
        logger.info("running statement %s", name)
        try:
            result = spark.sql(statements[name], args=dict(args or {}))
            if on_done:
                on_done(name, result)
        except Exception as error:
            raise ScriptError(name, results, error) from error
        results[name] = result
    return results


def get_statement_outcomes(
    statements: Mapping[str, str],
    start_at: str | None = None,
    failed_at: str | None = None,
) -> dict[str, str]:
    """Return each statement's outcome for the run log: skipped, done, failed or not_run."""
    names = list(statements)
    start = 0 if start_at is None else names.index(start_at)
    stop = len(names) if failed_at is None else names.index(failed_at)
    outcomes = ["skipped"] * start + ["done"] * (stop - start) + ["failed"]
    return dict.fromkeys(names, "not_run") | dict(zip(names, outcomes))

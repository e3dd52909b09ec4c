"""Custom exceptions raised by the library."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame


class LedgerdockError(Exception):
    """Base class for all ledgerdock exceptions."""


class ConfigurationError(LedgerdockError):
    """A setting, command-line argument or workflow file is invalid or incomplete."""


class TableExistsError(LedgerdockError):
    """A new table's name or directory is already in use."""


class TableNotFoundError(LedgerdockError):
    """A table does not exist or has no columns yet."""


class SchemaError(LedgerdockError):
    """Column names or types are incompatible with the requested operation."""


class EncodingError(LedgerdockError):
    """A file is not in the expected encoding."""


class QuotingError(LedgerdockError):
    """A CSV record ends inside a quoted field."""


class RejectedRowsError(LedgerdockError):
    """An import was rejected because some values cannot be converted to their column types."""

    def __init__(self, table: str, failures: Mapping[str, int]):
        self.failures = dict(failures)
        details = ", ".join(f"{name}: {count}" for name, count in self.failures.items())
        super().__init__(
            f"nothing was imported into {table}; values that do not fit: {details}"
        )


class ControlTotalError(LedgerdockError):
    """The rows written by an import do not reconcile with the source rows."""


class NotReadyError(LedgerdockError):
    """The tables are missing columns or rows that a script requires."""


class PlannedStop(LedgerdockError):
    """An injected failure that aborts the first run of a restart test."""


class ScriptError(LedgerdockError):
    """A statement failed. `results` holds the results of the preceding statements."""

    def __init__(
        self, statement: str, results: Mapping[str, DataFrame], cause: Exception
    ):
        self.statement = statement
        self.results = dict(results)
        super().__init__(f"statement {statement!r} failed: {cause}")

"""Derive table column names from a source DataFrame."""

from __future__ import annotations

from collections import Counter
from collections.abc import Mapping

from pyspark.sql import DataFrame

from ledgerdock.errors import SchemaError


def derive_columns(df: DataFrame, rename: Mapping[str, str] | None = None) -> DataFrame:
    """Trim the column names and apply `rename`, matching its keys case-insensitively.

    Case, inner spaces, punctuation and non-ASCII letters are preserved. Raises `SchemaError` if
    a resulting name is empty or a case-insensitive duplicate of another.
    """
    replacements = {old.strip(" ").lower(): new for old, new in (rename or {}).items()}
    trimmed = [name.strip(" ") for name in df.columns]
    names = [replacements.get(name.lower(), name) for name in trimmed]
    if "" in names:
        raise SchemaError(f"column {names.index('') + 1} has no name")
    name_counts = Counter(name.lower() for name in names)
    if duplicates := [name for name, count in name_counts.items() if count > 1]:
        raise SchemaError(f"several columns are named {', '.join(duplicates)}")
    return df.toDF(*names)

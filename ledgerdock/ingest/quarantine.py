"""Load valid rows, quarantine invalid ones, and retry quarantined rows with lenient parsing."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql.types import DataType, DateType, FractionalType, StringType

from ledgerdock.errors import ControlTotalError
from ledgerdock.functions.columns import text_columns
from ledgerdock.functions.formats import Formats
from ledgerdock.functions.sql import matches_whole, named_struct, quote, text_array
from ledgerdock.ingest.conform import (
    ALL_COLUMNS_VALID,
    CONVERTED,
    FAILED_COLUMNS,
    check_rows,
)
from ledgerdock.ingest.record_import import append_with_columns
from ledgerdock.session import run_concurrently
from ledgerdock.storage import materialize
from ledgerdock.tables.merge import append_missing
from ledgerdock.tables.table import Table, add_missing_columns, load_rows


@dataclass(frozen=True)
class LenientParseOptions:
    """Input formats accepted for non-string columns in addition to the `Formats()` defaults.

    With `trim`, surrounding spaces are stripped first. Values in `null_texts` become null, dates
    may match any of `date_patterns`, and numbers may use a decimal comma followed by up to
    `comma_decimals` digits.
    """

    trim: bool = False
    null_texts: Sequence[str] = ()
    date_patterns: Sequence[str] = ()
    comma_decimals: int = 0

    def rewrite(self, text_expr: str, target_type: DataType) -> str:
        """Build SQL that normalizes lenient formats to the strict one, keeping other values."""
        if isinstance(target_type, StringType):
            return text_expr
        text_expr = f"trim({text_expr})" if self.trim else text_expr
        candidates = [text_expr]
        if isinstance(target_type, DateType):
            candidates += [
                Formats(date_pattern=p).iso_date(text_expr) for p in self.date_patterns
            ]
        if isinstance(target_type, FractionalType) and self.comma_decimals:
            has_comma = matches_whole(
                text_expr, f"-?[0-9]+,[0-9]{{1,{self.comma_decimals}}}"
            )
            candidates.append(f"if({has_comma}, replace({text_expr}, ',', '.'), NULL)")
        is_null_marker = f"array_contains({text_array(self.null_texts)}, {text_expr})"
        return (
            f"if({is_null_marker}, NULL, coalesce({', '.join(reversed(candidates))}))"
        )


@dataclass(frozen=True)
class QuarantineImport:
    """A typed target table and a quarantine table for raw rows that fail validation.

    `key` is a column in both tables that uniquely identifies each source row.
    """

    table: Table
    quarantine: Table
    key: str

    def load(self, source: DataFrame) -> None:
        """Append valid rows to the table and quarantine the rest, by the `conform_rows` rules."""
        valid_df, invalid_df = _split_valid_invalid(
            check_rows(source, self.table.schema)
        )
        run_concurrently(
            self.table.spark,
            lambda: load_rows(self.table, valid_df),
            lambda: append_with_columns(self.quarantine, invalid_df),
        )

    def retry(self, parse_options: LenientParseOptions, **extra_columns: Column) -> int:
        """Move quarantined rows that now pass validation to the table and return their count.

        Moved rows get `extra_columns`. The rest keep their raw values and list the columns that
        still fail. Rows are inserted by key before they are removed from quarantine, so an
        interrupted retry is safe to rerun.
        """
        raw_df = self.quarantine.read().drop(FAILED_COLUMNS)
        types = {field.name.lower(): field.dataType for field in self.table.schema}
        column_exprs = {name: quote(name) for name in raw_df.columns} | {
            name: parse_options.rewrite(
                quote(name), types.get(name.lower(), StringType())
            )
            for name in text_columns(raw_df)
        }
        rewritten_df = raw_df.selectExpr(
            "*", f"{named_struct(column_exprs)} AS _rewritten"
        )
        checked_df = check_rows(rewritten_df, self.table.schema, within="_rewritten")
        valid_df, invalid_df = _split_valid_invalid(checked_df.drop("_rewritten"))
        valid_df = valid_df.withColumns(extra_columns)
        add_missing_columns(self.table, valid_df.schema)
        if recovered_count := valid_df.count():
            append_missing(self.table, valid_df, [self.key])
        load_rows(self.quarantine, invalid_df, "overwrite")
        return recovered_count

    def require_control_total(self, source: DataFrame) -> None:
        """Raise `ControlTotalError` unless loaded plus quarantined rows equal the source count."""
        dfs = source, self.table.read(), self.quarantine.read()
        counts = run_concurrently(self.table.spark, *(df.count for df in dfs))
        if counts[0] != counts[1] + counts[2]:
            raise ControlTotalError(
                "{} rows came, {} loaded, {} in quarantine".format(*counts)
            )


def _split_valid_invalid(checked_df: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Split `check_rows` output into converted valid rows and raw invalid rows in one pass."""
    raw_struct = f"struct(* EXCEPT ({CONVERTED}))"
    split_df = checked_df.selectExpr(
        f"if({ALL_COLUMNS_VALID}, {CONVERTED}, NULL) AS good",
        f"if({ALL_COLUMNS_VALID}, NULL, {raw_struct}) AS bad",
    )
    split_df = materialize(split_df, "checked_rows")
    return tuple(
        split_df.where(f"{c} IS NOT NULL").select(f"{c}.*") for c in split_df.columns
    )

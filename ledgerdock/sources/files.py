"""Read source files from storage and export CSV files that round-trip."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from ledgerdock.functions.csv_text import (
    SINGLE_BYTE_ENCODINGS,
    encode_single_bytes,
    decode_single_bytes,
    is_ascii,
)
from ledgerdock.functions.sql import quote
from ledgerdock.sources.verification import validate_csv_files

# Strict RFC 4180. By default Spark escapes with backslashes, pads short records with nulls and
# applies the first file's header to all files. It checks field counts only if it parses all fields.
_DEFAULT_CSV_READ_OPTIONS = {
    "header": True,
    "encoding": "UTF-8",
    "escape": '"',
    # Defaults to NUL, which causes NUL characters to be dropped from quoted fields.
    "chartoescapequoteescaping": '"',
    "mode": "FAILFAST",
    "enforceschema": False,
    "columnpruning": False,
}

# By default Spark trims whitespace from values on write.
_DEFAULT_CSV_WRITE_OPTIONS = {
    "header": True,
    "escape": '"',
    "emptyvalue": "",
    "ignoreleadingwhitespace": False,
    "ignoretrailingwhitespace": False,
    "linesep": "\n",
    "maxrecordsperfile": 1_000_000,
}


def read_source(
    spark: SparkSession, path: str, format: str = "csv", verify: bool = True, **options
) -> DataFrame:
    """Read a file or directory in any format Spark supports, passing `options` to the reader.

    CSV columns are read as strings and named from the header; empty fields are null. The read
    fails on a wrong field count or on headers that differ between files. Pass `multiLine=True` if
    quoted fields contain line breaks; such files are not splittable, so prefer many smaller ones.

    Spark silently corrupts bytes in another encoding and splits multiline records into separate
    rows, so the files are first checked by `validate_csv_files` unless `verify` is False.
    """
    if format.lower() != "csv":
        return spark.read.format(format).options(**options).load(str(path))
    options = _DEFAULT_CSV_READ_OPTIONS | _lower_keys(options)
    if verify:
        validate_csv_files(spark, path, **options)
    encoding = options["encoding"].lower()
    if encoding not in SINGLE_BYTE_ENCODINGS:
        return spark.read.options(**options).csv(str(path))
    latin1_df = spark.read.options(**options | {"encoding": "ISO-8859-1"}).csv(
        str(path)
    )
    return latin1_df.selectExpr(
        [_decode_column_sql(name, encoding) for name in latin1_df.columns]
    )


def write_csv(
    df: DataFrame, path: str, substitute: str | None = None, **options
) -> None:
    """Write `df` to a new directory of CSV files, each with a header and at most a million rows.

    Values are written in full, in the formats that `Formats()` parses. Nulls and empty strings both
    become empty fields. To read the output back, pass `multiLine=True` and a `lineSep` of LF.

    Files are UTF-8 unless `encoding` is given. With windows-1251, an unmappable character fails
    the export unless a `substitute` is provided.
    """
    options = _DEFAULT_CSV_WRITE_OPTIONS | _lower_keys(options)
    column_exprs = {name: f"string({quote(name)})" for name in df.columns}
    if (encoding := options.get("encoding", "").lower()) in SINGLE_BYTE_ENCODINGS:
        options["encoding"] = "ISO-8859-1"
        column_exprs = {
            name.encode(encoding).decode("latin-1"): encode_single_bytes(
                expr, encoding, substitute
            )
            for name, expr in column_exprs.items()
        }
    df.selectExpr(*column_exprs.values()).toDF(*column_exprs).write.options(
        **options
    ).csv(str(path))


def _lower_keys(options: dict) -> dict:
    return {key.lower(): value for key, value in options.items()}


def _decode_column_sql(name: str, encoding: str) -> str:
    raw = quote(name)
    decoded = decode_single_bytes(f"encode({raw}, 'ISO-8859-1')", encoding)
    validated = f"coalesce({decoded}, raise_error('a value is not valid {encoding}'))"
    decoded_name = name.encode("latin-1").decode(encoding)
    return f"if({raw} IS NULL OR {is_ascii(raw)}, {raw}, {validated}) AS {quote(decoded_name)}"

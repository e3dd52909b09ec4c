"""Byte-level checks for files that a CSV reader would silently misread."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerdock.errors import EncodingError, QuotingError
from ledgerdock.functions.columns import with_column_evaluated_once
from ledgerdock.functions.csv_text import (
    SINGLE_BYTE_ENCODINGS,
    ends_inside_quotes,
    is_decodable,
)
from ledgerdock.functions.sql import literal, text_array
from ledgerdock.sources.landing import read_lines, with_quote_states

# Reader options that control file selection.
_FILE_OPTIONS = (
    "pathglobfilter",
    "recursivefilelookup",
    "modifiedbefore",
    "modifiedafter",
)


def validate_csv_files(spark: SparkSession, path: str, **options) -> None:
    """Raise an error naming the file if a CSV reader with these options would misread one.

    A single scan checks that all bytes are valid in the encoding and that quotes are closed at the
    end of each line, or of each file with `multiLine`. UTF-16 and UTF-32 are not checked.
    """
    options = {key.lower(): value for key, value in options.items()}
    encoding = options.get("encoding", "UTF-8")
    if encoding.lower().startswith(("utf-16", "utf-32")):
        return
    quote = options.get("quote", '"') or "\0"
    dialect = (
        options.get("sep", options.get("delimiter", ",")),
        quote,
        options.get("escape", quote),
    )
    is_multi_line = str(options.get("multiline")).lower() == "true"
    read_options = {
        key: options[key] for key in (*_FILE_OPTIONS, "linesep") if key in options
    }
    lines = read_lines(spark, path, **read_options)
    if comment := options.get("comment"):
        lines = lines.where(~F.col("line").startswith(comment))

    is_valid = is_decodable("binary(line)", encoding.lower())
    quote_count = f"octet_length(line) - octet_length(replace(line, {literal(quote)}))"
    has_open_quote = f"bool_or({ends_inside_quotes('line', *dialect)})"
    flagged_files = lines.groupBy("file_id").agg(
        F.expr("true" if "8859" in encoding else f"bool_and({is_valid})").alias(
            "is_valid"
        ),
        F.expr(
            f"sum({quote_count}) % 2 = 1" if is_multi_line else has_open_quote
        ).alias("is_open"),
    )
    flagged_files = flagged_files.where("is_open OR NOT is_valid")
    if not (flagged_file := flagged_files.orderBy("is_valid", "file_id").first()):
        return
    if not flagged_file.is_valid:
        raise EncodingError(
            f"{flagged_file.file_id} is not valid {encoding}; pass its true encoding"
        )
    if not is_multi_line:
        raise QuotingError(
            f"a line of {flagged_file.file_id} ends inside quotes; pass multiLine=True"
        )
    # A harmless literal quote within a field also makes the count odd, so check the final state.
    quote_states = with_quote_states(
        lines.join(flagged_files, "file_id", "left_semi"), *dialect
    ).rows()
    final_states = quote_states.groupBy("file_id").agg(
        F.max_by("ends_inside", "place").alias("is_open")
    )
    if flagged_file := final_states.where("is_open").first():
        raise QuotingError(f"{flagged_file.file_id} is cut off inside quotes")


def require_utf8(spark: SparkSession, path: str) -> None:
    """Raise an error unless the text files at `path`, CSV or otherwise, are valid UTF-8."""
    validate_csv_files(spark, path, quote="")


def detect_encodings(files: DataFrame) -> DataFrame:
    """Detect each file's encoding from its `content` bytes and check its declared `encoding`.

    Adds these columns:

    - detected: the first of ASCII, UTF-8 and windows-1251 in which all bytes are valid, or unknown.
    - bad_lines, first_bad_line: the count of invalid UTF-8 lines and the line number of the first.
    - default_safe: whether an import with the default encoding reads the file correctly.
    - label_safe: whether an import with the declared encoding reads the file correctly.
    """
    latin1_text = "decode(content, 'ISO-8859-1')"
    when_clauses = " ".join(
        f"WHEN {is_decodable('content', name)} THEN '{name}'"
        for name in ("UTF-8", *SINGLE_BYTE_ENCODINGS)
    )
    is_ascii = f"octet_length({latin1_text}) = octet_length(content)"
    detected_encoding = (
        f"CASE WHEN {is_ascii} THEN 'ASCII' {when_clauses} ELSE 'unknown' END"
    )
    is_default_safe = "detected IN ('ASCII', 'UTF-8')"
    is_utf8 = is_decodable("encode(line, 'ISO-8859-1')", "UTF-8")
    bad_line_flags = f"if({is_default_safe}, array(), transform(split({latin1_text}, '\\n'), line -> NOT {is_utf8}))"
    declared_encoding = f"if(array_contains({text_array(SINGLE_BYTE_ENCODINGS)}, encoding), encoding, 'UTF-8')"
    detected_df = with_column_evaluated_once(
        with_column_evaluated_once(files, "detected", detected_encoding),
        "are_bad",
        bad_line_flags,
    )
    return detected_df.selectExpr(
        "* EXCEPT (are_bad)",
        "bigint(size(array_remove(are_bad, false))) AS bad_lines",
        "nullif(array_position(are_bad, true), 0) AS first_bad_line",
        f"{is_default_safe} AS default_safe",
        f"detected IN ('ASCII', {declared_encoding}) AS label_safe",
    )

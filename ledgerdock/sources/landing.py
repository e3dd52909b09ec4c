"""Land CSV files of any size as raw records, ready to be parsed as a file series."""

from __future__ import annotations

from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerdock.functions.csv_text import decode_part, ends_inside_quotes
from ledgerdock.functions.sql import literal
from ledgerdock.operators.ordered import OrderedGroups
from ledgerdock.storage import materialize


class LandedFiles(NamedTuple):
    """The two inputs to `SplitFiles.of`. Each file_id is the file's path."""

    files: DataFrame
    records: DataFrame


def land_csv_files(
    spark: SparkSession, path: str, encoding: str = "UTF-8", separator: str = ","
) -> LandedFiles:
    """Split all files under `path` into raw records, materialized in the shared directory.

    Large files are read in parallel, even if quoted fields contain line breaks. A file's first
    record is its header, and record_id numbers the rest from 1; empty lines between records are
    skipped. An undecodable record has a null raw_text, which imports treat as malformed.
    """
    lines = read_lines(spark, path, recursiveFileLookup=True, lineSep="\n")
    is_blank = F.expr("line IN ('', '\\r') AND NOT starts_inside")
    numbered_lines = with_quote_states(lines, separator).where(~is_blank)
    numbered_lines = numbered_lines.with_running_sums(
        record_id=F.expr("bigint(NOT starts_inside)")
    )
    lines = materialize(numbered_lines.rows(), "lines")

    record_keys = ["file_id", "received_at", "record_id"]
    is_single_line = F.expr("NOT starts_inside AND NOT ends_inside")
    sorted_lines = F.sort_array(F.collect_list(F.struct("place", "line"))).line
    multiline_df = (
        lines.where(~is_single_line)
        .groupBy(record_keys)
        .agg(F.array_join(sorted_lines, "\n").alias("line"))
    )
    content = "substr(binary(line), 1, octet_length(line) - int(endswith(line, '\\r')))"
    all_records = (
        lines.where(is_single_line).select(multiline_df.columns).union(multiline_df)
    )
    all_records = all_records.selectExpr(
        *record_keys, f"{decode_part(content, literal(encoding))} AS raw_text"
    )
    files = all_records.where("record_id = 1").selectExpr(
        "file_id",
        "received_at",
        "regexp_replace(file_id, '/[^/]*$', '') AS folder",
        "raw_text AS header_line",
    )
    records = all_records.where("record_id > 1").withColumn(
        "record_id", F.col("record_id") - 1
    )
    return LandedFiles(materialize(files, "files"), records.drop("received_at"))


def read_lines(spark: SparkSession, path: str, **options) -> DataFrame:
    """Read undecoded lines as file_id, received_at, line and place (the sort key within a file)."""
    return spark.read.load(str(path), format="text", **options).selectExpr(
        "_metadata.file_path AS file_id",
        "_metadata.file_modification_time AS received_at",
        "value AS line",
        "struct(_metadata.file_block_start, monotonically_increasing_id() AS row) AS place",
    )


def with_quote_states(
    lines: DataFrame, separator: str = ",", quote: str = '"', escape: str = '"'
) -> OrderedGroups:
    """Add the quoted-field flags starts_inside and ends_inside to the output of `read_lines`.

    Each line is evaluated for both start states, outside and inside quotes, which shows whether it
    preserves, toggles or resets the state. The current state then follows from the last reset and
    the toggles since, so running sums can compute it without scanning the file sequentially.
    """
    opens_quote, stays_quoted = (
        F.expr(ends_inside_quotes(line_expr, separator, quote, escape))
        for line_expr in ("line", f"({literal(quote)} || line)")
    )
    lines = lines.withColumns(
        {"opens": opens_quote, "stays": ~F.col("line").contains(quote) | stays_quoted}
    )
    # For a line that resets the state, the equivalent state before the file's first toggle.
    initial_state = F.expr("if(opens = stays, int(opens) + flips, NULL)")
    starts_inside = F.expr(
        "(zeroifnull(initial) + flips - int(opens AND NOT stays)) % 2 = 1"
    )
    return (
        OrderedGroups.of(lines, ["file_id"], ["place"])
        .with_running_sums(flips=F.expr("int(opens AND NOT stays)"))
        .with_preceding("initial", initial_state)
        .with_column("starts_inside", starts_inside)
        .with_column("ends_inside", F.expr("if(starts_inside, stays, opens)"))
    )

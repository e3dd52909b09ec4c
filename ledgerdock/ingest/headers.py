"""Inspect and compare file headers before reading any records."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerdock.errors import SchemaError
from ledgerdock.functions.csv_text import normalize_header_name
from ledgerdock.operators.skew import join_lookup
from ledgerdock.sources.series import CsvLayout, FileSeries, SplitFiles


def header_columns(series: FileSeries) -> DataFrame:
    """Return one row per header field: file_id, position, source_name, column_name, collides.

    `column_name` is trimmed and renamed but keeps its case. `collides` is true if another field
    in the file has the same name, ignoring case.
    """
    headers = series.files.selectExpr(
        "file_id",
        "header",
        f"transform(header, name -> {normalize_header_name('name', series.layout.rename)}) AS cleaned",
        "transform(cleaned, name -> lower(name)) AS folded",
    )
    return headers.selectExpr(
        "*", "posexplode(header) AS (index, source_name)"
    ).selectExpr(
        "file_id",
        "index + 1 AS position",
        "source_name",
        "cleaned[index] AS column_name",
        "size(array_remove(folded, folded[index])) < size(folded) - 1 AS collides",
    )


def first_file_by_column(headers: DataFrame) -> dict[str, object]:
    """Map each column in valid `FileSeries.headers` to its first file_id, in first-seen order."""
    first_seen = (
        headers.where("fault IS NULL")
        .selectExpr("arrival", "file_id", "posexplode(names) AS (index, name)")
        .groupBy("name")
        .agg(F.expr("min(struct(arrival, file_id, index)) AS first"))
        .collect()
    )
    return {
        name: first.file_id
        for name, first in sorted(first_seen, key=lambda row: row.first)
    }


def compare_folder_headers(
    files: DataFrame, layout: CsvLayout | None = None
) -> DataFrame:
    """Compare each header with that of the first file received in its folder.

    `files` has file_id, folder, header_line and received_at. For each file, the result reports
    whether column names and order match, which columns are missing or extra, and whether the
    whole folder can be read as one source. Quoting, padding and case are ignored.
    """
    headers = (layout or CsvLayout()).with_names(files)
    baselines = headers.groupBy("folder").agg(
        F.min_by("names", F.struct("received_at", "file_id")).alias("baseline"),
        (F.min("names") == F.max("names")).alias("folder_readable"),
    )
    return join_lookup(headers, baselines, ["folder"]).selectExpr(
        "file_id",
        "folder",
        "names = baseline AS same_header",
        "array_join(sort_array(array_except(baseline, names)), ',') AS missing_columns",
        "array_join(sort_array(array_except(names, baseline)), ',') AS extra_columns",
        "folder_readable",
    )


def read_folder(
    files: DataFrame, records: DataFrame, folder: str, layout: CsvLayout | None = None
) -> DataFrame:
    """Read a folder's records into a single DataFrame of STRING columns.

    Raises immediately unless all files in the folder share one valid header. A record with the
    wrong field count fails later, when the DataFrame is evaluated.
    """
    files = files.where(F.col("folder") == folder)
    if (
        mismatch := compare_folder_headers(files, layout)
        .where("NOT same_header")
        .first()
    ):
        raise SchemaError(
            f"the header of file {mismatch.file_id} differs from the first in {folder}: "
            f"missing [{mismatch.missing_columns}], extra [{mismatch.extra_columns}]"
        )
    folder_records = join_lookup(
        records, files.select("file_id"), ["file_id"], "left_semi"
    )
    series = SplitFiles.of(files, folder_records, layout)
    columns = list(first_file_by_column(series.headers()))
    if not columns:
        raise SchemaError(f"{folder} has no file with a usable header")
    return series.read(columns, strict=True).select("fields.*")

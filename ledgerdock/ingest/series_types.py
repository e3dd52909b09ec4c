"""Infer the type of each new column in a file series from the first accepted file containing it.

A file is accepted if it conforms to the types inferred from earlier accepted files. This is
sequential by definition, but few files depend on each other. Each iteration therefore assumes that
the first file containing each column is accepted, then confirms all candidates that conform to the
types they depend on. Another iteration is needed only when a file introduces one column and fails
validation on another. Records are summarized only once.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DataType, StructField, StructType

from ledgerdock.functions.formats import Formats
from ledgerdock.functions.sql import text_array
from ledgerdock.ingest.inference import (
    all_values_parse_as,
    narrowest_type,
    summarize_values,
)
from ledgerdock.ingest.record_import import LOADED, check_series
from ledgerdock.sources.series import FileSeries
from ledgerdock.storage import materialize


def types_by_first_file(
    series: FileSeries, declared_schema: StructType, formats: Formats | None = None
) -> dict[object, list[StructField]]:
    """Map each accepted file that introduces columns to its new fields, in arrival order."""
    summaries_df = materialize(
        _summarize_files(series, declared_schema, formats), "summaries"
    )
    resolved_types: dict[str, str] = {}
    fields_by_file: dict[tuple, list[StructField]] = {}
    while True:
        candidates = sorted(
            _find_files_introducing_columns(summaries_df, resolved_types).collect()
        )
        for file, columns in candidates:
            if all(
                c.decider == file or (c.decider in fields_by_file and c.fits)
                for c in columns
            ):
                new_types = {c.name: c.type for c in columns if c.decider == file}
                fields_by_file[file] = [
                    StructField(n, DataType.fromDDL(new_types[n])) for n in new_types
                ]
                resolved_types |= new_types
        if all(file in fields_by_file for file, _ in candidates):
            return {
                file.file_id: fields_by_file[file] for file in sorted(fields_by_file)
            }


def _summarize_files(
    series: FileSeries, declared_schema: StructType, formats: Formats | None
) -> DataFrame:
    """Return file (arrival, file_id) and new-column summaries for each file eligible to load."""
    records_df = check_series(series, declared_schema, formats).records
    # Columns are identified by position here. An invalid record yields one row with a null position.
    texts_expr = f"if(outcome = '{LOADED}', texts, NULL)"
    values_df = records_df.selectExpr(
        "file_id", f"posexplode_outer({texts_expr}) AS (column_name, value)"
    )
    summaries_df = summarize_values(values_df, ["file_id"], formats)
    summary = F.struct(*summaries_df.columns[1:])
    files_df = summaries_df.groupBy("file_id").agg(
        F.sort_array(F.collect_list(summary)).alias("summaries"),
        F.bool_or(F.isnull("column_name")).alias("has_bad_record"),
    )
    declared_names = text_array(name.lower() for name in declared_schema.fieldNames())
    columns_expr = "transform(names, (name, place) -> struct(name, get(summaries, place) AS summary))"
    return (
        series.headers()
        .join(files_df, "file_id", "left")
        .where("fault IS NULL AND has_bad_record IS NOT TRUE")
        .selectExpr(
            "struct(arrival, file_id) AS file",
            f"filter({columns_expr}, column -> NOT array_contains({declared_names}, column.name)) AS columns",
        )
    )


def _find_files_introducing_columns(
    summaries_df: DataFrame, types: Mapping[str, str]
) -> DataFrame:
    """Among files that conform to `types`, find the first to contain each unresolved column.

    Returns one row of (file, columns) per file. For each unresolved column, `columns` holds the
    first file containing it (decider), the type inferred from that file (type), and whether this
    row's file conforms to that type (fits).
    """
    type_expr = (
        f"map_from_arrays({text_array(types)}, {text_array(types.values())})[name]"
    )
    columns_df = summaries_df.selectExpr(
        "file", "posexplode(columns) AS (place, column)"
    ).selectExpr("file", "place", "column.name", "column.summary.*")
    invalid_df = (
        columns_df.where(f"NOT {all_values_parse_as(type_expr)}")
        .select("file")
        .distinct()
    )
    unresolved_df = columns_df.where(f"{type_expr} IS NULL").join(
        invalid_df, "file", "left_anti"
    )
    first = F.min(F.expr(f"struct(file AS decider, {narrowest_type()} AS type)")).alias(
        "first"
    )
    # Small enough to broadcast: one row per table column.
    first_files_df = unresolved_df.groupBy("name").agg(first).select("name", "first.*")
    column = F.expr(
        f"struct(place, name, decider, type, {all_values_parse_as('type')} AS fits)"
    )
    return (
        unresolved_df.join(F.broadcast(first_files_df), "name")
        .groupBy("file")
        .agg(F.sort_array(F.collect_list(column)).alias("columns"))
        .where("array_contains(columns.decider, file)")
    )

"""Tests for series of CSV files with differing headers. The corrupt files are synthetic."""

from __future__ import annotations

import csv
import io
from datetime import datetime

import pytest
from hypothesis import given

from ledgerdock import load_rows
from ledgerdock.errors import SchemaError
from ledgerdock.ingest.headers import read_folder
from ledgerdock.sources.datasets import CSV_FILES, CSV_RECORDS
from tests.support import as_multiset, create_df


def make_csv_exports(spark, *files: list[str]):
    """Build the file and record DataFrames from files given as lists of lines, in arrival order."""
    file_rows = [
        (file_id, "in", "", lines[0], datetime(2000, 1, 1 + file_id))
        for file_id, lines in enumerate(files)
    ]
    records = [
        (file_id, line) for file_id, lines in enumerate(files) for line in lines[1:]
    ]
    record_rows = [(record_id, *record) for record_id, record in enumerate(records)]
    return create_df(spark, CSV_FILES.schema, file_rows), create_df(
        spark, CSV_RECORDS.schema, record_rows
    )


def test_read_folder_requires_matching_headers(spark):
    matching_exports = make_csv_exports(spark, ["a,b", "1,2"], ['" A ",B', "3,4"])
    assert as_multiset(read_folder(*matching_exports, "in")) == as_multiset(
        [("1", "2"), ("3", "4")]
    )
    with pytest.raises(SchemaError, match=r"missing \[b\], extra \[c\]"):
        read_folder(*make_csv_exports(spark, ["a,b"], ["a,c"]), "in")

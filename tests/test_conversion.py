"""Tests for strict string parsing and type inference."""

from __future__ import annotations

from datetime import date, datetime
from decimal import Decimal

import pytest
from pyspark.sql.types import DataType

from ledgerdock import Formats, conform_rows, infer_types
from ledgerdock.functions.convert import parse_text
from ledgerdock.functions.sql import literal
from ledgerdock.ingest.inference import (
    all_values_parse_as,
    infer_types_by,
    summarize_values,
)
from tests.awkward_data import EDGE_CASE_AMOUNTS, EDGE_CASE_DATES, EDGE_CASE_IDS, TEXTS
from tests.support import as_multiset, create_df

LOCAL_FORMATS = Formats(",", " ", "dd.MM.yyyy", "dd.MM.yyyy HH:mm:ss")

# Each case is (data type, formats, valid strings mapped to parsed values, invalid strings).
CONVERSIONS = [
    (
        "bigint",
        Formats(),
        {"007": 7, "-0": 0, "-9223372036854775808": -(2**63)},
        ["9223372036854775808", "+5", " 5", "5\n", "5.0", "1e3", "٣", "-"],
    ),
    ("smallint", Formats(), {"32767": 32767}, ["32768"]),
    (
        "decimal(18,2)",
        Formats(),
        {
            "1.500": Decimal("1.5"),
            "-9999999999999999.99": Decimal("-9999999999999999.99"),
        },
        ["1.505", "10000000000000000", ".5", "5.", "NaN", "1,5"],
    ),
    ("decimal(5,0)", Formats(), {"12.00": Decimal(12)}, ["12.5", "12."]),
    (
        "decimal(18,2)",
        LOCAL_FORMATS,
        {"7 040,5": Decimal("7040.5"), "7040,500": Decimal("7040.5")},
        ["7.5", "70 40", "7040 000", "7\xa0040", "7  040"],
    ),
    ("decimal(18,2)", Formats(",", "."), {"1.000,5": Decimal("1000.5")}, ["1.5"]),
    ("double", Formats(), {"0.5": 0.5}, ["NaN", "0.5d"]),
    ("boolean", Formats(), {"TRUE": True, "false": False}, ["yes", "1", "t", "true "]),
    (
        "date",
        Formats(),
        {"2000-02-29": date(2000, 2, 29)},
        ["1900-02-29", "2000-2-9", "2000", "0000-01-01", "2000-01-01 00:00:00"],
    ),
    (
        "date",
        LOCAL_FORMATS,
        {"01.02.2000": date(2000, 2, 1)},
        ["30.02.2000", "1.2.2000", "01x02x2000"],
    ),
    (
        "timestamp_ntz",
        LOCAL_FORMATS,
        {"01.02.2000 03:04:05.25": datetime(2000, 2, 1, 3, 4, 5, 250_000)},
        ["01.02.2000", "01.02.2000 24:00:00", "01.02.2000 03:04:05.1234567"],
    ),
]

INFERRED_TYPES = [
    (["true", "FALSE", None], "BOOLEAN"),
    (["true", "1"], "STRING"),
    (["0", "-0", "9223372036854775807", "-9223372036854775808", ""], "BIGINT"),
    (["999999999999999999"], "BIGINT"),
    (["9223372036854775808"], "DECIMAL(38,0)"),
    (["10000000000000000000"], "DECIMAL(38,0)"),
    (["1", "12.50"], "DECIMAL(18,2)"),
    (["1234567890123456", "0.55"], "DECIMAL(18,2)"),
    (["12345678901234567", "0.55"], "DECIMAL(38,2)"),
    (["1" * 37, "0.55"], "STRING"),
    (["1", "00123"], "STRING"),
    (["2000-02-29"], "DATE"),
    (["2000-02-29", "2000-02-30"], "STRING"),
    (["2000-02-29 23:59:59", "2000-02-29 00:00:00.000001"], "TIMESTAMP_NTZ"),
    (["2000-02-29", "2000-02-29 00:00:00"], "STRING"),
    ([None, ""], "STRING"),
]


@pytest.mark.parametrize(
    ("data_type", "formats", "readable", "unreadable"), CONVERSIONS
)
def test_converts_only_strictly_valid_values(
    spark, data_type, formats, readable, unreadable
):
    source_df = create_df(
        spark, "value string", zip([*readable, *unreadable, "", None])
    )
    valid_df, rejected_df = conform_rows(source_df, f"value {data_type}", formats)
    assert as_multiset(valid_df) == as_multiset(zip([*readable.values(), None, None]))
    assert as_multiset(rejected_df) == as_multiset(
        (text, ["value"]) for text in unreadable
    )


def test_rejected_rows_keep_all_raw_values(spark):
    rows = [("1.00", "x", "1"), ("n/a", "y", "T-2")]
    source_df = create_df(spark, "Amount string, extra string, id string", rows)
    valid_df, rejected_df = conform_rows(
        source_df, "id bigint, amount decimal(18,2), currency string"
    )
    assert as_multiset(valid_df) == as_multiset([(1, Decimal(1), None)])
    assert as_multiset(rejected_df) == as_multiset(
        [("n/a", "y", "T-2", ["id", "amount"])]
    )


@pytest.mark.parametrize("partitions", [1, 7])
def test_infers_first_type_compatible_with_all_values(spark, partitions):
    rows = [
        (case_id, value)
        for case_id, (values, _) in enumerate(INFERRED_TYPES)
        for value in values
    ]
    source_df = create_df(spark, "case_id int, text string", rows).repartition(
        partitions
    )
    inferred = (
        infer_types_by(source_df, ["text"], ["case_id"]).orderBy("case_id").collect()
    )
    assert [row.inferred_type for row in inferred] == [
        type_name for _, type_name in INFERRED_TYPES
    ]


def test_inference_preserves_non_string_types(spark):
    source_df = create_df(spark, "`a.b` string, n int, value string", [("1", 1, "x")])
    assert (
        infer_types(source_df).simpleString() == "struct<a.b:bigint,n:int,value:string>"
    )


def test_value_summary_agrees_with_parser(spark):
    texts = sorted(
        {*EDGE_CASE_IDS, *EDGE_CASE_DATES, *EDGE_CASE_AMOUNTS, "TRUE"} - {""}
    )
    values_df = create_df(spark, "column_name string, value string", zip(texts, texts))
    type_names = [
        "boolean",
        "bigint",
        "decimal(18,2)",
        "decimal(38,0)",
        "date",
        "timestamp_ntz",
    ]
    mismatch_conditions = [
        f"{all_values_parse_as(literal(type_name.upper()))} != "
        f"({parse_text('column_name', DataType.fromDDL(type_name), Formats())} IS NOT NULL)"
        for type_name in type_names
    ]
    assert (
        summarize_values(values_df, [])
        .where(" OR ".join(mismatch_conditions))
        .collect()
        == []
    )


@pytest.mark.parametrize(
    "options",
    [
        {"grouping_mark": "."},
        {"date_pattern": "dd.MM.yy"},
        {"timestamp_pattern": "yyyy-MM-dd"},
    ],
)
def test_rejects_ambiguous_formats(options):
    with pytest.raises(ValueError):
        Formats(**options)


def test_sql_literals_preserve_special_characters(spark):
    texts = [*filter(None, TEXTS), "it's", "\\%_", "${spark.app.name}", "\\u0041"]
    assert list(spark.range(1).selectExpr(*map(literal, texts)).first()) == texts

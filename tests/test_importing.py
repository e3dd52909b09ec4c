"""Tests for reading files and importing them in one step. All names in the data are fictional."""

from __future__ import annotations

import csv
from datetime import date
from decimal import Decimal
from itertools import product

import pytest
from hypothesis import example, given, settings
from hypothesis import strategies as st

from ledgerdock import (
    Database,
    Formats,
    check_ready,
    derive_columns,
    import_table,
    load_rows,
    read_source,
    require_utf8,
    write_csv,
)
from ledgerdock.errors import (
    EncodingError,
    QuotingError,
    RejectedRowsError,
    SchemaError,
)
from ledgerdock.ingest.quarantine import LenientParseOptions, QuarantineImport
from ledgerdock.ingest.table_import import import_new_rows
from ledgerdock.plans.deliveries import report_on_local_files
from ledgerdock.storage import materialize
from tests.awkward_data import TEXTS
from tests.support import as_multiset, create_df, work_of

CUSTOMERS_CSV = (
    'customer_id, имя ,segment\n10,"Иванова, А.",RETAIL\n11,"ООО ""Ромашка""",\n'
)


@pytest.fixture
def csv_file(tmp_path):
    def write(text: str, name: str = "data.csv", encoding: str = "utf-8") -> str:
        (tmp_path / name).write_bytes(text.encode(encoding))
        return str(tmp_path / name)

    return write


def get_column_types(table) -> list[str]:
    return [field.dataType.simpleString() for field in table.schema]


@pytest.mark.parametrize("multi_line", [False, True])
@pytest.mark.parametrize(
    ("codec", "encoding", "line_end"),
    [
        ("utf-8", "UTF-8", "\n"),
        ("utf-8-sig", "UTF-8", "\n"),
        ("utf-8", "UTF-8", "\r\n"),
        ("windows-1251", "windows-1251", "\r\n"),
    ],
)
def test_reads_same_rows_across_encodings_and_line_endings(
    spark, csv_file, codec, encoding, line_end, multi_line
):
    path = csv_file(CUSTOMERS_CSV.replace("\n", line_end), encoding=codec)
    source_df = read_source(spark, path, encoding=encoding, multiLine=multi_line)
    renamed_df = derive_columns(source_df, {"ИМЯ": "customer_name"})
    assert renamed_df.columns == ["customer_id", "customer_name", "segment"]
    assert as_multiset(renamed_df) == as_multiset(
        [("10", "Иванова, А.", "RETAIL"), ("11", 'ООО "Ромашка"', None)]
    )


def test_read_fails_on_undecodable_byte(spark, csv_file):
    path = csv_file("name\n\x98\n", encoding="latin-1")
    with pytest.raises(Exception, match="not valid windows-1251"):
        read_source(spark, path, encoding="windows-1251").collect()


def test_require_utf8_detects_wrong_encoding(spark, csv_file, tmp_path):
    require_utf8(spark, csv_file(CUSTOMERS_CSV + "12,\N{REPLACEMENT CHARACTER},\n"))
    csv_file(CUSTOMERS_CSV, "mislabelled.csv", "windows-1251")
    with pytest.raises(EncodingError, match="mislabelled.csv"):
        require_utf8(spark, tmp_path)


def test_rejects_wrong_encoding_before_modifying_table(database, csv_file):
    table = database.create_table("t")
    with pytest.raises(EncodingError, match="data.csv is not valid UTF-8"):
        import_table(table, csv_file("id,name\n1,Иван\n", encoding="windows-1251"))
    assert not table.has_columns


def test_quoted_newline_requires_multiline_option(database, csv_file):
    table = database.create_table("t")
    path = csv_file('id,note\n1,"call back\nMonday, 9am"\n')
    with pytest.raises(QuotingError, match="multiLine"):
        import_table(table, path)
    assert not table.has_columns
    assert import_table(table, path, multiLine=True).collect() == [
        (1, "call back\nMonday, 9am")
    ]


@pytest.mark.parametrize("multi_line", [False, True])
def test_rejects_truncated_file_but_accepts_quote_in_unquoted_field(
    database, csv_file, multi_line
):
    table = database.create_table("t")
    with pytest.raises(QuotingError, match="cut.csv"):
        import_table(
            table,
            csv_file('id;note\n1;"a\nb', "cut.csv"),
            sep=";",
            multiLine=multi_line,
        )
    assert not table.has_columns
    imported_df = import_table(
        table, csv_file('id;note\n1;5" disk\n'), sep=";", multiLine=multi_line
    )
    assert imported_df.collect() == [(1, '5" disk')]


@pytest.mark.parametrize("columns", [[], ["id"], ["id", "a"]])
def test_validates_field_count_regardless_of_selected_columns(spark, csv_file, columns):
    source_df = read_source(spark, csv_file("id,a,b\n1,2,3,4\n"))
    with pytest.raises(Exception, match="FAILED_READ_FILE"):
        source_df.select(columns).collect()


def test_does_not_substitute_variables_in_column_names(database, csv_file):
    table = database.create_table("t")
    import_table(table, csv_file("fee ${usd},${env:HOME}\n1.5,a\n"))
    import_table(table, csv_file("FEE ${usd},'`${x}\n2,b\n", "second.csv"))
    assert table.schema.fieldNames() == ["fee ${usd}", "${env:HOME}", "'`${x}"]
    assert as_multiset(table.read()) == as_multiset(
        [(Decimal("1.5"), "a", None), (2, None, "b")]
    )


def test_single_byte_export_requires_substitute_for_unencodable_characters(
    spark, tmp_path
):
    df = create_df(spark, "`имя` string", [("Ёж № 1 🧾é",)]).coalesce(1)
    with pytest.raises(Exception, match="not windows-1251"):
        write_csv(df, tmp_path / "strict", encoding="windows-1251")
    write_csv(df, tmp_path / "lossy", substitute="?", encoding="windows-1251")
    (file,) = (tmp_path / "lossy").glob("*.csv")
    assert file.read_text("windows-1251") == "имя\nЁж № 1 ??\n"


@pytest.mark.parametrize("substitute", ["?", "Ж", "$"])
def test_export_and_read_follow_code_page_mapping(spark, tmp_path, substitute):
    texts = [
        f"a{chr(code_point)}" for code_point in (*range(32, 0x2200), 0xFFFD, 0x1F9FE)
    ]
    df = create_df(spark, "note string", zip(texts)).coalesce(1)
    write_csv(df, tmp_path / "all", substitute=substitute, encoding="windows-1251")
    encodable_chars = bytes(range(256)).decode("windows-1251", errors="ignore")
    expected = [
        text if text[1] in encodable_chars else f"a{substitute}" for text in texts
    ]
    (file,) = (tmp_path / "all").glob("*.csv")
    with file.open(encoding="windows-1251") as lines:
        assert as_multiset(csv.reader(lines)) == as_multiset(zip(["note", *expected]))
    assert as_multiset(
        read_source(spark, file, encoding="windows-1251")
    ) == as_multiset(zip(expected))


def test_single_byte_encoding_cpu_time_is_comparable_to_utf8(spark, tmp_path):
    df = spark.range(0, 30_000, numPartitions=1).selectExpr(
        "repeat(md5(string(id)), 8) AS note"
    )

    def measure_round_trip_cpu(encoding: str) -> float:
        with work_of(spark) as metrics:
            write_csv(df, tmp_path / encoding, substitute="?", encoding=encoding)
            source_df = read_source(spark, tmp_path / encoding, encoding=encoding)
            assert source_df.selectExpr("sum(length(note))").first()[0] == 30_000 * 256
        return metrics.cpu_seconds

    assert 3 * measure_round_trip_cpu("UTF-8") > measure_round_trip_cpu("windows-1251")


def test_builds_report_from_localized_files_end_to_end(database, csv_file):
    sales_csv = "клиент;дата;сумма;приоритет;примечание\n"
    sales_csv += '7;31.01.2020;-7 040,50;1-А;"a;\nб"\n8;;1,25;;\n'
    paths = [
        csv_file(sales_csv, "sales.csv", "windows-1251"),
        csv_file("клиент;сегмент\n7;РОЗНИЦА\n", "customers.csv", "windows-1251"),
    ]
    assert as_multiset(report_on_local_files(database, *paths)) == as_multiset(
        [
            ("РОЗНИЦА", "1-А", 2020, 1, 1, -7040.5, 4),
            (None, None, None, 1, 1, 1.25, None),
        ]
    )


def test_interrupted_quarantine_retry_does_not_duplicate_rows(spark, database):
    table = database.create_table(
        "t", "row_id bigint, amount decimal(18,2), note string"
    )
    importer = QuarantineImport(table, database.create_table("q"), "row_id")
    staged_rows = [
        (1, "1.5", " a "),
        (2, " 2,5 ", " n/a"),
        (3, "n/a", "n/a"),
        (4, "1,500", None),
    ]
    importer.load(
        create_df(spark, "row_id bigint, amount string, note string", staged_rows)
    )
    quarantined_df = materialize(importer.quarantine.read(), "test")
    parse_options = LenientParseOptions(trim=True, null_texts=["n/a"], comma_decimals=2)
    assert importer.retry(parse_options) == 2
    load_rows(importer.quarantine, quarantined_df, "overwrite")
    assert [importer.retry(parse_options) for _ in range(2)] == [2, 0]
    assert as_multiset(table.read()) == as_multiset(
        [(1, 1.5, " a "), (2, 2.5, " n/a"), (3, None, "n/a")]
    )
    assert importer.quarantine.read().collect() == [(4, "1,500", None, ["amount"])]


def test_infers_and_converts_types_with_locale_formats(database, csv_file):
    path = csv_file(
        "transaction_id;customer_id;transaction_date;amount;receipt;note\n"
        "1;10;31.01.2020;1 234,50;00123;\n"
        "2;10;31.01.2020;-34,5;00124;\n"
        "3;99;29.02.2020;0,10;00125;\n"
        "4;;01.03.2020;;00126;\n"
    )
    table = database.create_table("transaction")
    rows = import_table(
        table, path, formats=Formats(",", " ", "dd.MM.yyyy"), sep=";"
    ).collect()
    assert get_column_types(table) == [
        "bigint",
        "bigint",
        "date",
        "decimal(18,2)",
        "string",
        "string",
    ]
    assert sum(row.amount or 0 for row in rows) == Decimal("1200.10")
    assert (3, 99, date(2020, 2, 29), Decimal("0.10"), "00125", None) in rows


def test_declared_types_take_precedence_and_columns_match_by_name(database, csv_file):
    table = database.create_table("t", "code string, amount decimal(20,4)")
    import_table(table, csv_file("amount,code\n1.5,7\n"))
    import_table(table, csv_file("online,CODE\nTRUE,8\n", "second.csv"))
    assert get_column_types(table) == ["string", "decimal(20,4)", "boolean"]
    assert as_multiset(table.read()) == as_multiset(
        [("7", Decimal("1.5"), None), ("8", None, True)]
    )


def test_append_duplicates_rows_and_overwrite_is_idempotent(database, csv_file):
    table = database.create_table("t")
    path = csv_file(CUSTOMERS_CSV)
    modes = ["append", "append", "overwrite", "overwrite"]
    assert [import_table(table, path, mode=mode).count() for mode in modes] == [
        2,
        4,
        2,
        2,
    ]


def test_invalid_values_leave_table_unchanged(database, csv_file):
    table = database.create_table("t", "id bigint, day date, amount decimal(18,2)")
    original_rows = import_table(table, csv_file("id\n0\n", "first.csv")).collect()
    path = csv_file(
        "id,day,amount,extra\n1,2020-01-31,10.00,\n2,2020-02-30,10.00,\n"
        "3,2020-03-01,n/a,\n4,2020-03-02,10.005,\n5,,,\n"
    )
    with pytest.raises(RejectedRowsError) as exc_info:
        import_table(table, path, mode="overwrite")
    assert exc_info.value.failures == {"day": 1, "amount": 2}
    assert table.read().collect() == original_rows


@pytest.mark.parametrize(
    "declared", [None, "a string", "a bigint", "a string, b string"]
)
@pytest.mark.parametrize("record", ["1", "1,2,3"])
def test_wrong_field_count_leaves_table_unchanged(database, csv_file, declared, record):
    table = database.create_table("t", declared)
    original_schema = table.schema
    with pytest.raises(Exception, match="FAILED_READ_FILE"):
        import_table(table, csv_file(f"a,b\n1,2\n{record}\n"))
    assert table.schema == original_schema
    assert declared is None or table.read().isEmpty()


def test_folder_read_fails_on_mismatched_headers(spark, csv_file, tmp_path):
    csv_file("a,b\n1,2\n", "one.csv")
    csv_file("b,a\n1,2\n", "two.csv")
    with pytest.raises(Exception, match="header does not conform"):
        read_source(spark, tmp_path).collect()


@pytest.mark.parametrize("header", ["id,ID ", "имя,customer_name", "id, "])
def test_rejects_duplicate_or_blank_column_names(database, csv_file, header):
    table = database.create_table("t")
    with pytest.raises(SchemaError):
        import_table(
            table, csv_file(f"{header}\n1,2\n"), rename={"имя": "customer_name"}
        )
    assert not table.has_columns


@pytest.mark.parametrize("header", ["id,id", "id,"])
def test_rejects_headers_that_spark_would_auto_rename(database, csv_file, header):
    table = database.create_table("t")
    with pytest.raises(Exception, match="header does not conform"):
        import_table(table, csv_file(f"{header}\n1,2\n"))
    assert not table.has_columns


def test_header_only_file_creates_empty_table_with_string_columns(
    spark, database, csv_file
):
    table = database.create_table("t")
    import_table(table, csv_file("id,amount\n"))
    assert get_column_types(table) == ["string", "string"]
    assert check_ready(spark, {table.name: ["id"]}).first().status == "empty"


def test_narrowing_cast_must_be_lossless(spark, database, tmp_path):
    table = database.create_table("t", "amount decimal(18,2)")
    for name, amount in [("fits", "1.2500"), ("too_fine", "1.2501")]:
        source_df = create_df(spark, "amount decimal(20,4)", [(Decimal(amount),)])
        source_df.write.parquet(f"{tmp_path}/{name}")
    import_table(table, tmp_path / "fits", format="parquet")
    with pytest.raises(RejectedRowsError):
        import_table(table, tmp_path / "too_fine", format="parquet")
    assert as_multiset(table.read()) == as_multiset([(Decimal("1.25"),)])


@pytest.mark.parametrize("format", ["parquet", "orc", "json"])
def test_preserves_nested_values_from_typed_formats(spark, database, tmp_path, format):
    rows = [({"city": "Тверь"}, ["", None]), (None, None)]
    source_df = create_df(
        spark, "address struct<city: string>, phones array<string>", rows
    )
    source_df.write.save(f"{tmp_path}/source", format)
    assert as_multiset(
        import_table(database.create_table("t"), tmp_path / "source", format)
    ) == as_multiset(source_df)


def test_rejects_string_input_for_nested_column(database, csv_file):
    with pytest.raises(SchemaError, match="ARRAY"):
        import_table(
            database.create_table("t", "phones array<string>"), csv_file("phones\n1\n")
        )


@settings(max_examples=4, deadline=None, database=None, derandomize=True)
@given(
    notes=st.lists(st.text(',"\\\n\r\t #;aя🧾', min_size=1), min_size=40, max_size=60)
)
@example(notes=[text for text in TEXTS if text])
@example(notes=["".join(chars) for chars in product('",\\\n\r \0', repeat=3)])
def test_csv_round_trip_preserves_rows(spark, notes):
    database = Database.scratch(spark, "test")
    rows = [(note, index, note) for index, note in enumerate(notes)] + [
        (None, None, None)
    ]
    write_csv(
        create_df(spark, "first string, id bigint, last string", rows),
        f"{database.path}/csv",
    )
    table = database.create_table("t")
    imported_df = import_table(
        table, f"{database.path}/csv", multiLine=True, lineSep="\n"
    )
    assert as_multiset(imported_df) == as_multiset(rows)


def test_importing_overlapping_batch_is_idempotent(spark, database):
    table = database.store(
        "t", create_df(spark, "id bigint, row_id bigint", [(1, None), (1, None)])
    )
    quarantine_table = database.create_table("set_aside")
    staged_rows = [("001", 1), ("2", 3), ("02", 2), ("x", 4), (None, 5)]
    for _ in range(2):
        source_df = create_df(spark, "id string, row_id bigint", staged_rows)
        stored_df = import_new_rows(
            table, source_df, "id", ["row_id"], quarantine_table
        )
        assert as_multiset(stored_df) == as_multiset([(1, None), (1, None), (2, 2)])
        reasons_df = quarantine_table.read().select("id", "_reason")
        assert as_multiset(reasons_df) == as_multiset(
            [("x", "rejected"), (None, "no_key")]
        )

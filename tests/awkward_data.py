"""Small edge-case input tables, skewed so that a third of the rows share one hot key.

All names, emails, phone numbers and corrupted files are synthetic test data.
"""

from __future__ import annotations

import csv
import io
from datetime import date, datetime, timedelta
from decimal import Decimal
from pathlib import Path
from random import Random

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from ledgerdock.sources import datasets
from ledgerdock.sources.datasets import Dataset

HOT_CUSTOMER_ID = 1
HOT_TRANSACTION_ID = 77
LARGEST_AMOUNT = Decimal("9999999999999999.99")

TEXTS = [
    None,
    "",
    " ",
    " padded ",
    "NULL",
    "\\N",
    "NaN",
    "a,b",
    "a;b",
    'say "hi"',
    '"',
    '""',
    '","',
    "back\\slash\\",
    '\\"',
    "two\nlines",
    "cr\r\nlf",
    "lone\rcr",
    "\nleading",
    "trailing\n",
    "\ttab",
    "#hash",
    "Иванова, А.",
    "🧾",
    "￮",
    "é",
    "é",
    "x" * 20_000,
]
SEGMENTS = [None, "", "RETAIL", "RETAIL", "RETAIL", "retail", "RETAIL ", "РОЗНИЦА"]
STATUSES = [None, "", "F", "F", "F", "O", "P", "f", "F ", "X", "null"]
PRIORITIES = [
    None,
    "",
    "-",
    "1-URGENT",
    " 2 - High ",
    "05-LOW",
    "4-NOT-SPECIFIED",
    "LOW",
    "7",
    "?-",
    "1-СРОЧНО",
    "1234567890-LONG",
    "٣-ARABIC",
    "3\n-BREAK",
    "\t3-TAB",
    "-5-X",
]
EDGE_CASE_IDS = [
    "",
    "007",
    "-0",
    "-5",
    "+5",
    " 5",
    "5 ",
    "5\n",
    "5.0",
    "1e3",
    "T-7",
    "٣",
    "-",
    "9223372036854775807",
    "9223372036854775808",
    "-9223372036854775808",
    "-9223372036854775809",
    "0" * 30 + "12",
]
EDGE_CASE_DATES = [
    "",
    "2000-02-29",
    "1900-02-29",
    "1999-04-31",
    "1998-3-7",
    "1999",
    "0000-00-00",
    "0000-01-01",
    "0001-01-01",
    "1582-10-10",
    "9999-12-31",
    "2000-01-01 00:00:00",
    "2000-01-01\n",
    "31.01.2000",
]
EDGE_CASE_AMOUNTS = [
    "",
    "0",
    "-0.00",
    "1.500",
    "1.505",
    "0.001",
    ".5",
    "5.",
    "1e3",
    "NaN",
    "1,5",
    "1 000",
    " 1",
    "007.10",
    "9999999999999999.99",
    "9999999999999999.999",
    "10000000000000000",
    "-10000000000000000.005",
    "1." + "0" * 50,
    "0" * 50 + "1",
    "9" * 50,
]
HEADERS = [
    "transaction_id,customer_id,transaction_date,amount,status",
    '" Transaction_ID ","CUSTOMER_ID",transaction_date , amount,status',
    "status,amount,transaction_date,customer_id,transaction_id",
    "transaction_id,customer_id,transaction_date,amount,status,priority,receipt,note",
    'amount,customer_id,КАНАЛ,"a,b",a.b,`c`,file_id,outcome,value',
    "transaction_id,amount,AMOUNT ,only_in_a_bad_header",
    "transaction_id,,customer_id,amount",
    "amount",
    "",
    "transaction_id,amount,fee ${usd},${env:HOME},_file_id,_record_id, file ",
]
UPLOAD_HEADERS = [
    ["customer_id", "customer_name", "nation_id", "balance", "segment"],
    ["Segment", " ИМЯ ", "Customer_ID "],
    ["customer_id", "segment", "Город, район", "upload_id", "two\nlines"],
    ["customer_id", "имя", "customer_name"],
    ["customer_id", "город", "ГОРОД"],
    ["customer_id", "", "segment"],
    ["customer_id"],
    ["customer_id", "segment", "fee ${usd}", "${env:HOME}", "_file_id", "_record_id"],
]
DECLARED_AND_ACTUAL_ENCODINGS = [
    (None, "utf-8"),
    ("UTF-8", "utf-8-sig"),
    ("windows-1251", "windows-1251"),
]

Tables = dict[Dataset, list[tuple]]


def write_tables(data_dir: Path, tables: Tables) -> str:
    """Write each table as three Parquet files under `data_dir`. Requires an active Spark session."""
    for dataset, rows in tables.items():
        schema = to_arrow_schema(StructType.fromDDL(dataset.schema))
        records = [dict(zip(schema.names, row)) for row in rows]
        Path(dataset.path(data_dir)).mkdir()
        for part in range(3):
            table = pa.Table.from_pylist(records[part::3], schema)
            pq.write_table(table, f"{dataset.path(data_dir)}/part-{part}.parquet")
    return str(data_dir)


def generate_edge_case_tables(seed: int = 1) -> Tables:
    """Generate rows for all input tables."""
    rng = Random(seed)
    ledger = _generate_ledger(rng)
    files, records = _generate_csv_exports(rng)
    return {
        datasets.LEDGER: ledger,
        datasets.CUSTOMERS: [
            _generate_customer(rng, customer_id) for customer_id in range(-2, 150)
        ],
        datasets.NATIONS: [(n, f"nation {n}", f"region {n % 2}") for n in range(8)],
        datasets.CSV_FILES: files,
        datasets.CSV_RECORDS: records,
        datasets.CUSTOMER_UPLOADS: _generate_uploads(rng),
        datasets.BRANCH_RECORDS: [
            _generate_branch_record(rng, record_id) for record_id in range(400)
        ],
        datasets.STAGING: [
            _generate_staged_row(rng, row_id, ledger) for row_id in range(700)
        ],
        datasets.CORRECTIONS: _generate_corrections(rng, ledger),
        datasets.CUSTOMER_UPDATES: _generate_customer_updates(rng, ledger),
    }


def _random_customer_id(rng: Random) -> int | None:
    return rng.choice(
        [HOT_CUSTOMER_ID] * 4 + [None, 2, 3] + rng.choices(range(-2, 160), k=4)
    )


def _random_amount(rng: Random) -> Decimal | None:
    typical_amounts = [Decimal(rng.randrange(-5_000, 90_000)) / 100 for _ in range(12)]
    return rng.choice(
        [
            *typical_amounts,
            None,
            Decimal(0),
            Decimal(100),
            Decimal(100),
            Decimal(250_000),
        ]
    )


def _random_date(rng: Random) -> date:
    boundary_dates = [
        date(1998, 12, 31),
        date(1999, 1, 1),
        date(2000, 1, 1),
        date(2000, 12, 31),
    ]
    # DST starts at midnight on this date in the time zone used by some tests.
    boundary_dates.append(date(2000, 10, 8))
    random_date = date(1997, 6, 1) + timedelta(days=rng.randrange(1525))
    return rng.choice(boundary_dates) if rng.random() < 0.3 else random_date


def _generate_ledger(rng: Random) -> list[tuple]:
    rows = []
    for i in range(900):
        transaction_date = _random_date(rng)
        delay = timedelta(
            days=rng.choice([0, 0, 0, 0, 1, 1, -2, 45]),
            minutes=30 * rng.randrange(-3, 6),
            microseconds=rng.choice([0, 0, 0, 1, 500_000]),
        )
        row = (
            rng.choice([HOT_TRANSACTION_ID, i * 9_973 - 50_000, rng.randrange(300)]),
            _random_customer_id(rng),
            transaction_date if rng.random() < 0.95 else None,
            _random_amount(rng),
            rng.choice(STATUSES),
            rng.choice(PRIORITIES),
            rng.choice([None, "", "000123", "987654"]),
            rng.choice(TEXTS),
            datetime.combine(transaction_date, datetime.min.time()) + delay,
        )
        rows += [row] * rng.choice([1, 1, 1, 1, 2, 3])
    entered_at = datetime(1999, 5, 5)
    for transaction_id, customer_id, amount in [
        (2**63 - 1, 200, LARGEST_AMOUNT),
        (-(2**63), 200, -LARGEST_AMOUNT),
        (5, 201, None),
        *[(6, 149, LARGEST_AMOUNT)] * 12,
    ]:
        rows.append(
            (
                transaction_id,
                customer_id,
                entered_at.date(),
                amount,
                *[None] * 4,
                entered_at,
            )
        )
    rows.append((7, 202, date(1996, 2, 29), *[None] * 5, datetime(2001, 1, 1)))
    rng.shuffle(rows)
    return rows


def _generate_customer(rng: Random, customer_id: int) -> tuple:
    email = rng.choice(
        [None, "", " ", f"own{customer_id}@mail.example", "555", " Ёж@Mail.Example "]
    )
    phones = rng.choice(
        [None, [], [None], ["-", "٣"], ["+000 (555)"], ["000555", "555"]]
    )
    parent_id = rng.choice(
        [None, 999, HOT_CUSTOMER_ID, HOT_CUSTOMER_ID, rng.randrange(150)]
    )
    if 100 <= customer_id < 140:
        # Build a deep ownership hierarchy, and a chain of shared phones independent of id order.
        parent_id, email = customer_id + 1, None
        phones = [f"8{customer_id * 17 % 40}", f"8{customer_id * 17 % 40 + 1}"]
    roots_and_cycles = {
        HOT_CUSTOMER_ID: None,
        140: None,
        141: 141,
        142: 143,
        143: 144,
        144: 142,
    }
    parent_id = roots_and_cycles.get(customer_id, parent_id)
    return (
        customer_id,
        rng.choice(TEXTS),
        rng.choice([None, 0, 1, 2, 3, 99]),
        rng.choice(
            [None, Decimal("-0.01"), Decimal(0), Decimal("4999.99"), Decimal(5000)]
        ),
        rng.choice(SEGMENTS),
        parent_id,
        email,
        phones,
        rng.choice(
            [None, {"city": None, "postcode": None}, {"city": "", "postcode": "007"}]
        ),
    )


def _generate_corrections(rng: Random, ledger: list[tuple]) -> list[tuple]:
    rows = []
    for change_id in rng.sample(range(1000), 300):
        entry = rng.choice(ledger)
        delay = timedelta(hours=rng.choice([0, 5, 168]))
        delay += timedelta(microseconds=rng.choice([0, 0, 1, -1]))
        row = (
            change_id,
            entry[0] if rng.random() < 0.9 else 10**12 + change_id // 9,
            _random_customer_id(rng),
            rng.choice([None, _random_date(rng)]),
            _random_amount(rng),
            rng.choice(STATUSES),
            rng.choice(PRIORITIES),
            rng.random() < 0.3,
            entry[-1] + delay,
        )
        rows += [row] * rng.choice([1, 1, 2])
    return rows


def _generate_customer_updates(rng: Random, ledger: list[tuple]) -> list[tuple]:
    rows = []
    for update_id in rng.sample(range(1000), 400):
        row = (
            update_id,
            _random_customer_id(rng) or HOT_CUSTOMER_ID,
            rng.choice([None, "", "NULL"]),
            rng.choice([None, 1, 1, 1]),
            rng.choice([None, Decimal(0)]),
            rng.choice(SEGMENTS),
            rng.choice(ledger)[-1],
        )
        rows += [row] * rng.choice([1, 1, 2])
    return rows


def _random_field_text(rng: Random, column_name: str, edge_case_rate: float) -> str:
    """Generate a raw field. Typed columns get an edge case with probability `edge_case_rate`."""
    column_name = column_name.strip().lower()
    if column_name in ("transaction_id", "customer_id", "nation_id"):
        typical_value = str(rng.choice([HOT_CUSTOMER_ID, rng.randrange(40)]))
        edge_cases = EDGE_CASE_IDS
    elif column_name == "transaction_date":
        typical_value = _random_date(rng).isoformat()
        edge_cases = EDGE_CASE_DATES
    elif column_name in ("amount", "balance"):
        typical_value = str(_random_amount(rng) or "")
        edge_cases = EDGE_CASE_AMOUNTS
    else:
        return rng.choice(SEGMENTS if column_name == "segment" else TEXTS) or ""
    return rng.choice(edge_cases) if rng.random() < edge_case_rate else typical_value


def _generate_csv_record(
    rng: Random, fields: list[str], edge_case_rate: float, delimiter: str = ","
) -> str:
    if rng.random() < edge_case_rate / 3:
        fields = rng.choice([fields[:-1] or ["", ""], [*fields, ""]])
    buffer = io.StringIO()
    quoting = rng.choice([csv.QUOTE_MINIMAL, csv.QUOTE_ALL])
    csv.writer(buffer, delimiter=delimiter, quoting=quoting).writerow(fields)
    return buffer.getvalue().removesuffix("\r\n")


def _generate_csv_exports(rng: Random) -> tuple[list[tuple], list[tuple]]:
    files, records = [], [(999, "1,2,2000-01-01,3,F")]
    for file_id, header in enumerate(HEADERS * 3):
        received_at = datetime(2001, 1, rng.randrange(1, 5))
        folder = (
            "uniform"
            if file_id < 2
            else rng.choice(["mixed", "Mixed", f"own{file_id}"])
        )
        files.append((file_id, folder, f"{file_id}.csv", header, received_at))
        column_names = next(csv.reader([header])) or [""]
        edge_case_rate = 0.3 if file_id == 3 else rng.choice([0, 0, 0.1])
        for _ in range(300 if file_id == 3 else rng.choice([0, 8, 8, 20])):
            fields = [
                _random_field_text(rng, name, edge_case_rate) for name in column_names
            ]
            records.append((file_id, _generate_csv_record(rng, fields, edge_case_rate)))
    records += [(3, ""), (3, "-- page 2 --"), (3, HEADERS[3]), (7, ""), *records[5:9]]
    # File 51 is a reordered duplicate of file 50; file 52 differs only in record frequencies.
    for file_id, amounts in [(50, "122"), (51, "212"), (52, "112")]:
        files.append(
            (file_id, "resent", f"{file_id}.csv", "amount", datetime(2001, 2, 1))
        )
        records += [(file_id, amount) for amount in amounts]
    return files, [(record_id, *record) for record_id, record in enumerate(records)]


def _generate_uploads(rng: Random) -> list[tuple]:
    uploads = [
        (None, b""),
        ("UTF-8", b"\xef\xbb\xbf"),
        (None, b"\r\n\n"),
        ("UTF-8", b"customer_id,segment\n1,\xff"),
        ("windows-1251", b"customer_id,segment\n1,\x98"),
        ("Windows-1251", "customer_id,имя\n1,Ёж".encode("windows-1251")),
        (
            "windows-1251",
            b"customer_id,segment\n2," + bytes(set(range(128, 256)) - {0x98}),
        ),
        ("UTF-8", "customer_id,segment\n3,�\n4,﻿inner".encode()),
    ]
    for column_names in UPLOAD_HEADERS * 8:
        edge_case_rate = rng.choice([0, 0, 0.1])
        lines = [""] * rng.choice([0, 0, 2]) + [
            _generate_csv_record(rng, column_names, 0)
        ]
        for _ in range(rng.choice([0, 3, 9])):
            fields = [
                _random_field_text(rng, name, edge_case_rate) for name in column_names
            ]
            lines += [_generate_csv_record(rng, fields, edge_case_rate)] + [
                ""
            ] * rng.choice([0, 0, 1])
        text = rng.choice(["\n", "\r\n"]).join(lines)
        declared_encoding, actual_encoding = rng.choice(DECLARED_AND_ACTUAL_ENCODINGS)
        uploads.append(
            (declared_encoding, text.encode(actual_encoding, errors="replace"))
        )
    return [
        (upload_id, f"{upload_id}.csv", *upload)
        for upload_id, upload in enumerate(uploads)
    ]


def _generate_branch_record(rng: Random, record_id: int) -> tuple:
    amounts = [
        "7 040,5",
        "7040,500",
        "-1 234 567",
        "0,5",
        "007",
        "0 123",
        "1 23",
        "1234 567",
        "1  000",
        "1\xa0000",
        "1.5",
        "1,505",
        ",5",
        "5,",
        "1 000,000 0",
        "9 999 999 999 999 999,99",
        "TRUE",
        "9 223 372 036 854 775 808",
        "2000-01-01 00:00:00",
    ]
    dates = [
        "29.02.2000",
        "29.02.1900",
        "1.2.2000",
        "01.01.0000",
        "2000-01-01",
        "01/01/2000",
        "",
    ]
    fields = [
        _random_field_text(rng, name, 0.05)
        for name in ("transaction_id", "customer_id")
    ]
    fields += [rng.choice(dates + dates[:1] * 9), amounts[record_id % len(amounts)]]
    fields += ["00123", rng.choice(TEXTS) or ""]
    branch = f"small {record_id}" if record_id < 40 else "large"
    return record_id, branch, _generate_csv_record(rng, fields, 0.2, ";")


def _generate_staged_row(rng: Random, row_id: int, ledger: list[tuple]) -> tuple:
    # In batches of one or two rows, individual values determine the inferred types.
    batch_id = rng.randrange(-3, 25) if row_id < 50 else 30 + row_id % 2
    column_names = ("transaction_id", "customer_id", "transaction_date", "amount")
    fields = [
        _random_field_text(rng, name, 0.6 if row_id < 50 else 0.15)
        for name in column_names
    ]
    if row_id >= 50 and rng.random() < 0.4:
        fields = [value and str(value) or None for value in rng.choice(ledger)[:4]]
    elif row_id >= 50 and rng.random() < 0.4:
        fields[0] = str(rng.choice([10**9, 10**9 + row_id]))
    times = [
        "23:59:59",
        "24:00:00",
        "00:00:60",
        "01:02:03.123456",
        "01:02:03.1234567",
        "01:02:03.",
    ]
    return (
        row_id,
        batch_id,
        *fields,
        rng.choice(STATUSES),
        rng.choice(PRIORITIES),
        rng.choice([None, "", "000123", "0", "0.50"]),
        rng.choice(TEXTS),
        rng.choice([None, "true", "FALSE", "True", "Y", "1", "true\n"]),
        rng.choice([None, "2000-10-08", *[f"2000-10-08 {time}" for time in times]]),
        rng.choice(
            [None, "7" * 18 + ".5", "7" * 22, "7" * 38, "7" * 39, "0." + "1" * 18]
        ),
    )

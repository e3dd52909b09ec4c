"""Tests for secret scanning. All credentials in this module are fake."""

from __future__ import annotations

import hashlib
import re
from random import Random

import pytest

from ledgerdock.llm.secrets import (
    common_words,
    find_candidates,
    fit_secret_filter,
    scan_secrets,
)
from tests.llm.support import documents, make_edge_case_documents
from tests.support import as_multiset, create_df

SOURCE_SCHEMA = "doc_id bigint, text string, source string"
WORDS = [
    "account",
    "billing",
    "client",
    "handler",
    "manager",
    "request",
    "session",
    "store",
]


def generate_labeled_rows(rng: Random, num_rows: int) -> list[tuple]:
    """Generate SOURCE_SCHEMA rows with one candidate each. Odd-numbered rows contain secrets."""
    rows = []
    for doc_id in range(num_rows):
        random_hex = rng.randbytes(rng.randrange(10, 20)).hex()
        random_letters = "".join(
            rng.choices("bcdfghjklmnpqrstvwxz", k=rng.randrange(20, 28))
        )
        false_positives = [
            (f"fixed in commit {random_hex} today", "app.py"),
            (f'token = "{random_hex}"', "tests/app.py"),
            (
                f"password={''.join(rng.sample(WORDS, 4))[: len(random_letters)]}",
                "app.py",
            ),
        ]
        secrets = [
            (f'token = "{random_hex}"', "app.py"),
            (f"password={random_letters}", "app.py"),
        ]
        rows.append((doc_id, *rng.choice(secrets if doc_id % 2 else false_positives)))
    return rows


@pytest.fixture(scope="module")
def model(spark):
    candidates = find_candidates(
        create_df(spark, SOURCE_SCHEMA, generate_labeled_rows(Random(0), 600))
    )
    return fit_secret_filter(
        candidates.selectExpr("*", "doc_id % 2 = 1 AS is_secret"), WORDS
    )


def test_candidates_include_offsets_and_context(spark):
    private_key = (
        "-----BEGIN RSA PRIVATE KEY-----\nbWFkZSB1cA==\n-----END RSA PRIVATE KEY-----"
    )
    values = [
        "p@ss&word1",
        "hunter22",
        "A_VERY_LONG_SECRET_NAME",
        "abc123def==",
        private_key,
    ]
    text = "😀 pwd: '{}' at db://me:{}@host and {}={}\n{} end".format(*values)
    candidates = find_candidates(
        create_df(spark, SOURCE_SCHEMA, [(1, text, None)])
    ).collect()
    assert (
        [row.value for row in candidates]
        == [text[row.start : row.stop] for row in candidates]
        == values
    )
    assert (
        candidates[3].before.endswith("SECRET_NAME=") and candidates[4].after == " end"
    )


def test_removes_false_positives_from_held_out_findings(spark, model, capsys):
    findings = scan_secrets(
        create_df(spark, SOURCE_SCHEMA, generate_labeled_rows(Random(1), 400)), model
    )
    assert len({row.doc_id for row in findings.collect()} ^ set(range(1, 400, 2))) <= 4
    findings.explain()
    assert not re.search("Python|Arrow|Pandas|Exchange", capsys.readouterr().out)


def test_reports_every_secret_in_long_text_with_value_redacted(spark, model):
    secret = "9f8e7d6c5b4a39281706f5e4d3c2"
    text = f'and so on token = "{secret}"\n' * 3_000
    findings = scan_secrets(
        create_df(spark, SOURCE_SCHEMA, [(None, text, None)] * 2), model
    ).collect()
    starts = [match.start() for match in re.finditer(secret, text)]
    assert as_multiset(row[1:2] for row in findings) == as_multiset(zip(starts * 2))
    assert {row[3:5] for row in findings} == {
        ("9f8", hashlib.sha256(secret.encode()).hexdigest())
    }


def test_common_words_uses_document_frequency(spark):
    texts = ["Red red red green", "green blue", "BLUE green x2 ab", None]
    assert common_words(documents(spark, texts), 2) == ["green", "blue"]


def test_handles_edge_case_rows_with_untrained_filter(spark):
    docs = make_edge_case_documents(spark, "source", "score", "matches")
    unlabeled_df = find_candidates(docs).selectExpr("*", "boolean(NULL) AS is_secret")
    findings = scan_secrets(docs, fit_secret_filter(unlabeled_df, []))
    assert findings.drop("fingerprint").collect() == [(2**63 - 1, 0, 20_000, "yyy", 1)]


def test_handles_empty_input(spark, model):
    assert scan_secrets(create_df(spark, SOURCE_SCHEMA, []), model).collect() == []

"""Helpers for building small test corpora. All words, passages and credentials are synthetic."""

from __future__ import annotations

import re
from collections.abc import Callable, Iterable, Sequence
from itertools import combinations
from random import Random

from pyspark.sql import DataFrame, SparkSession

from tests.support import create_df

DOCUMENT_SCHEMA = "doc_id bigint, text string"

# Names that the operators use for intermediate columns.
INTERNAL_COLUMN_NAMES = (
    "id",
    "key",
    "fact",
    "row",
    "node",
    "copies",
    "lot",
    "value",
    "path",
    "a.b",
)


def generate_text(rng: Random, num_words: int, vocab_size: int = 5_000) -> str:
    """Generate random words using only letters, so that none is mistaken for a data value."""
    word_ids = " ".join(str(rng.randrange(vocab_size)) for _ in range(num_words))
    return word_ids.translate(str.maketrans("0123456789", "aeiotnsrld"))


def replace_random_words(rng: Random, text: str, num_edits: int) -> str:
    """Return `text` with `num_edits` randomly chosen words replaced by new ones."""
    words = text.split(" ")
    for index in rng.sample(range(len(words)), num_edits):
        words[index] = "x" + generate_text(rng, 1, 10**9)
    return " ".join(words)


def split_words(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0d]+", text or "")


def ascii_lower(text: str | None) -> str:
    return (text or "").encode().lower().decode()


def documents(spark: SparkSession, texts: Iterable[str | None]) -> DataFrame:
    """Create a document DataFrame with sequential ids from 0 and at most three partitions."""
    return create_df(spark, DOCUMENT_SCHEMA, enumerate(texts)).coalesce(3)


def make_edge_case_rows() -> list[tuple]:
    """Return rows covering nulls, blank and very long texts, duplicates and conflicting ids."""
    rng = Random(0)
    duplicate_row = (5, generate_text(rng, 80))
    return [
        (1, None),
        (2, ""),
        (3, " \t\r\n\f\v"),
        (4, "\n".join(generate_text(rng, 40) for _ in range(4_000))),
        duplicate_row,
        duplicate_row,
        (6, generate_text(rng, 70)),
        (6, generate_text(rng, 70)),
        (None, generate_text(rng, 70)),
        (None, None),
        (-(2**63), "Ünï\0cödé 😀 東京 ΟΔΟΣ"),
        (2**63 - 1, "y" * 20_000),
    ]


def make_edge_case_documents(spark: SparkSession, *extra_columns: str) -> DataFrame:
    """Return `make_edge_case_rows` with extra columns set to "own", to test name collisions."""
    column_names = [*INTERNAL_COLUMN_NAMES, *extra_columns]
    schema = ", ".join(
        [DOCUMENT_SCHEMA, *(f"`{name}` string" for name in column_names)]
    )
    return create_df(
        spark,
        schema,
        [(*row, *["own"] * len(column_names)) for row in make_edge_case_rows()],
    ).coalesce(3)


def preserves_extra_columns(rows: Sequence) -> bool:
    return all(row[name] == "own" for row in rows for name in INTERNAL_COLUMN_NAMES)


def brute_force_components(
    num_nodes: int, has_edge: Callable[[int, int], bool]
) -> list[int]:
    """Label connected components by checking every pair of nodes."""
    labels = list(range(num_nodes))
    for src, dst in combinations(range(num_nodes), 2):
        if labels[src] != labels[dst] and has_edge(src, dst):
            min_label, max_label = sorted((labels[src], labels[dst]))
            labels = [min_label if label == max_label else label for label in labels]
    return labels

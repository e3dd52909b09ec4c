"""Tests for removing boilerplate lines that match recurring templates."""

from __future__ import annotations

import re
from collections import Counter
from random import Random

from ledgerdock.llm.jobs import DOCUMENTS
from ledgerdock.llm.line_templates import (
    TemplateTreeConfig,
    drop_template_lines,
    find_recurring_templates,
)
from tests.llm.support import (
    documents,
    replace_random_words,
    preserves_extra_columns,
    make_edge_case_documents,
    make_edge_case_rows,
    generate_text,
)
from tests.support import as_multiset, get_sample_data_dir


def test_templates_replace_variable_tokens_with_wildcards(large):
    rng = Random(5)
    bodies = [
        f"In the {generate_text(rng, 6)}\n\n {generate_text(rng, 30)}\r\n{n} {n}"
        for n in range(12)
    ]
    texts = [
        f"Posted by {generate_text(rng, 1)} on 2020-01-{n + 10} in {['news', 'sport', 'art'][n % 3]} "
        f"section\n{body}\n\tAll  rights reserved. \nwww.example.org/start"
        for n, body in enumerate(bodies)
    ]
    rare_texts = ["Only four documents have this."] * 4 + [
        "\n".join(["Said over and over."] * 9)
    ]
    docs = documents(large, texts + rare_texts)
    assert as_multiset(find_recurring_templates(docs)) == as_multiset(
        [
            ("Posted by <*> on <*> in <*> section", 12),
            ("All rights reserved.", 12),
            ("www.example.org/start", 12),
        ]
    )
    rows = sorted(drop_template_lines(docs).collect())
    assert [row.text for row in rows] == bodies + rare_texts
    assert [row[2:] for row in rows] == [(7, 3)] * 12 + [(1, 0)] * 4 + [(9, 0)]


def test_spare_copies_preserves_body_of_duplicate_documents(spark):
    rng, footer = Random(6), "\nThanks for reading."
    original = "\n".join(generate_text(rng, 30) for _ in range(4))
    bodies = [replace_random_words(rng, original, n % 2) for n in range(12)]
    bodies += [generate_text(rng, 30) for _ in range(5)]
    docs = documents(spark, [body + footer for body in bodies])
    cleaned_df = drop_template_lines(
        docs, TemplateTreeConfig(spare_copies=True), counts=False
    )
    assert sorted(cleaned_df.collect()) == list(enumerate(bodies))


def test_drops_all_frequent_sample_lines_without_python_udfs(spark, capsys):
    docs = DOCUMENTS.read(spark, get_sample_data_dir("sf0.01"))
    doc_frequencies = Counter(
        line for row in docs.collect() for line in set(row.text.split("\n"))
    )
    cleaned_df = drop_template_lines(docs)
    remaining_lines = {
        line for row in cleaned_df.collect() for line in row.text.split("\n")
    }
    frequent_lines = {
        line for line, count in doc_frequencies.items() if count >= 5 and line.strip()
    }
    unique_lines = {line for line, count in doc_frequencies.items() if count == 1}
    assert frequent_lines and not frequent_lines & remaining_lines
    assert len(unique_lines - remaining_lines) < 0.01 * len(unique_lines)
    cleaned_df.explain()
    assert not re.search("Python|Arrow|Pandas", capsys.readouterr().out)


def test_handles_edge_case_rows(spark):
    rows = drop_template_lines(
        make_edge_case_documents(spark, "n_lines"), TemplateTreeConfig(min_documents=2)
    )
    rows = rows.collect()
    expected = [
        (n, text, 0 if text is None else text.count("\n") + 1, 0)
        for n, text in make_edge_case_rows()
    ]
    assert as_multiset(
        (*row[:2], row.n_lines, row.n_dropped) for row in rows
    ) == as_multiset(expected)
    assert preserves_extra_columns(rows)


def test_handles_empty_input(spark):
    assert drop_template_lines(documents(spark, [])).collect() == []

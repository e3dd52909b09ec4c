"""Boilerplate line removal, including lines that vary by a date, name or number.

Lines are parsed like log messages, using a fixed-depth parse tree (He et al., "Drain", 2017). The
tree is expressed as grouping keys, so the result does not depend on line order:

1. Tokens that look like values (numbers, dates, addresses, paths) are masked with wildcards.
2. The token count and the leading tokens assign each line to a leaf.
3. Within a leaf, a few tokens per line that are much rarer at their position than the line's other
   tokens are treated as variable fields and also masked. The result is the line's template.
4. Lines whose template occurs in enough documents are dropped.

Implemented entirely with the DataFrame API.
"""

from __future__ import annotations

import operator
from collections.abc import Iterable
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ledgerdock.llm.rows import (
    shuffle_hash_join,
    evaluate_once,
    update_documents,
    row_key,
    store,
)
from ledgerdock.operators.skew import join_lookup

WILDCARD = "<*>"

# A variable token contains a digit, an at sign, a slash or a backslash.
_VARIABLE_CHARS = r"0123456789@/\\"
_VARIABLE_TOKEN_PATTERN = rf"(?<![^ ])[^ {_VARIABLE_CHARS}]*+[{_VARIABLE_CHARS}][^ ]*"
_WHITESPACE_CHARS = " \t\r\f\v"


@dataclass(frozen=True)
class TemplateTreeConfig:
    """Parse tree settings and thresholds for classifying a template as boilerplate.

    The first `depth` tokens determine a line's leaf. In addition to masked values, a template may
    have up to `max_fields` variable fields, and at most one per `tokens_per_field` tokens. It is
    boilerplate if it occurs in at least `min_documents` documents.

    Duplicating a document makes all its lines recur. With `spare_copies`, a document that consists
    mostly of recurring lines does not count towards `min_documents`. Duplicates then lose only true
    boilerplate, and a later near-duplicate removal step can keep one of them.
    """

    depth: int = 2
    max_fields: int = 3
    tokens_per_field: int = 4
    min_documents: int = 5
    spare_copies: bool = False

    def leaf(self, line: Column, num_tokens: Column) -> Column:
        """Return a masked line's leaf key: a hash of its token count and leading tokens."""
        return F.xxhash64(num_tokens, F.substring_index(line, " ", self.depth))

    def fields(self, num_tokens: Column) -> Column:
        """Return the maximum number of variable fields for a line with `num_tokens` tokens."""
        limit = F.least(F.floor(num_tokens / self.tokens_per_field), num_tokens - 1)
        return F.least(limit, F.lit(self.max_fields)).cast("int")

    def branches(self, line: Column) -> Column:
        """Return the line's blocking keys (branches): each segment hashed with the leaf key.

        There is one more segment than allowed variable fields, so at least one segment has no field
        and recurs whenever the template does. Lines with no recurring branch, which includes nearly
        all prose, can skip tokenization and per-token counting.
        """

        def hash_segments(num_tokens: Column) -> Column:
            num_segments = self.fields(num_tokens) + 1
            tail_length = F.greatest(num_tokens - self.depth, F.lit(0))

            def hash_segment(index: Column) -> Column:
                start, stop = (
                    (tail_length * (n / num_segments)).cast("int")
                    for n in (index, index + 1)
                )
                segment = _outer_tokens(
                    _outer_tokens(line, self.depth + stop), start - stop
                )
                return F.xxhash64(self.leaf(line, num_tokens), index, segment)

            return F.transform(F.sequence(F.lit(0), num_segments - 1), hash_segment)

        num_spaces = F.octet_length(line) - F.octet_length(F.replace(line, F.lit(" ")))
        return evaluate_once(num_spaces + 1, hash_segments)

    def generalise(self, token_supports: Column) -> Column:
        """Build a line's template from its tokens and their support counts within the leaf."""

        def build_template(baseline_support: Column) -> Column:
            def mask_if_variable(entry: Column) -> Column:
                is_rare = entry.support < F.least(
                    baseline_support, F.lit(self.min_documents)
                )
                is_field = is_rare | (2 * entry.support <= baseline_support)
                return F.when(is_field, WILDCARD).otherwise(entry.token)

            return F.array_join(F.transform(token_supports, mask_if_variable), " ")

        return evaluate_once(
            F.sort_array(token_supports.support)[self.fields(F.size(token_supports))],
            build_template,
        )


def drop_template_lines(
    docs: DataFrame,
    config: TemplateTreeConfig = TemplateTreeConfig(),
    id_col: str = "doc_id",
    text_col: str = "text",
    counts: bool = True,
) -> DataFrame:
    """Remove lines that match a recurring template. If `counts` is set, add n_lines and n_dropped.

    Text is split on line feeds. Blank lines and all other retained lines are unchanged. If every
    line is dropped, the text becomes empty. A null text stays null and has no lines. A line
    repeated within a document counts once, as do duplicate rows with the same id. Texts are never
    truncated, empty input returns no rows, and the counts overwrite columns with the same names.
    """
    boilerplate, _ = _find_boilerplate(docs, config, id_col, text_col)
    positions_by_doc = boilerplate.groupBy("key").agg(
        F.flatten(F.collect_list("places")).alias("fact")
    )
    text = F.col(text_col)

    def clean_document(drop_positions: Column) -> Column:
        def join_remaining_lines(lines: Column) -> Column:
            keep_positions = F.array_except(
                F.sequence(F.lit(0), F.size(lines) - 1), drop_positions
            )
            return F.array_join(
                F.transform(keep_positions, lambda pos: lines[pos]), "\n"
            )

        lines = F.split(text, "\n")
        cleaned = F.when(drop_positions.isNull(), text).otherwise(
            evaluate_once(lines, join_remaining_lines)
        )
        arrays = {"n_lines": lines, "n_dropped": drop_positions} if counts else {}
        count_cols = [
            F.zeroifnull(F.array_size(v)).cast("bigint").alias(k)
            for k, v in arrays.items()
        ]
        return F.struct(cleaned.alias(text_col), *count_cols)

    return update_documents(
        docs, row_key(id_col, text_col), positions_by_doc, clean_document
    )


def find_recurring_templates(
    docs: DataFrame,
    config: TemplateTreeConfig = TemplateTreeConfig(),
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """Return template and n_documents, for reviewing what `drop_template_lines` would remove."""
    boilerplate, templates = _find_boilerplate(docs, config, id_col, text_col)
    doc_counts = boilerplate.groupBy("template_id").agg(
        F.count_distinct("key").alias("n_documents")
    )
    distinct_templates = templates.select("template_id", "template").distinct()
    return distinct_templates.join(doc_counts, "template_id").select(
        "template", "n_documents"
    )


def _find_boilerplate(
    docs: DataFrame, config: TemplateTreeConfig, id_col: str, text_col: str
) -> tuple[DataFrame, DataFrame]:
    """Return the lines to drop (key, places, template_id) and each candidate line's template."""
    texts = docs.select(
        row_key(id_col, text_col).alias("key"), F.col(text_col).alias("text")
    )
    candidates = _find_candidate_lines(texts, config)
    templates = _extract_templates(candidates, config)
    lines = join_lookup(
        candidates.drop("masked"), templates.drop("template"), ["wording"]
    )
    lines = _filter_recurring_lines(lines, lines, config)
    if config.spare_copies:
        lines = store(lines, "recurring_lines")
        with_coverage = lines.withColumn(
            "total", F.sum("share").over(Window.partitionBy("key"))
        )
        lines = _filter_recurring_lines(
            lines, with_coverage.where("total <= 0.5"), config
        )
    return lines, templates


def _find_candidate_lines(texts: DataFrame, config: TemplateTreeConfig) -> DataFrame:
    """Return the masked lines that have a recurring branch, deduplicated within each document.

    The output columns are key, masked, wording, places and share.
    """
    lines = texts.select(
        "key", F.posexplode(F.split("text", "\n")).alias("place", "line")
    )
    lines = lines.where(F.btrim("line", F.lit(_WHITESPACE_CHARS)) != "")
    branches = F.explode(evaluate_once(_mask_variables(F.col("line")), config.branches))
    branches = store(lines.select("key", "place", branches.alias("branch")), "branches")
    recurring = (
        branches.groupBy("branch").count().where(F.col("count") >= config.min_documents)
    )
    recurring = store(recurring.select("branch"), "recurring_branches")
    positions = join_lookup(branches, recurring, ["branch"], "left_semi")
    positions = positions.groupBy("key").agg(F.collect_set("place").alias("places"))

    def select_lines(lines: Column) -> Column:
        return F.transform(
            "places", lambda n: F.struct(n.alias("place"), lines[n].alias("line"))
        )

    candidates = (
        shuffle_hash_join(texts, positions)
        .withColumn("size", F.octet_length("text"))
        .select(
            "key", "size", F.inline(evaluate_once(F.split("text", "\n"), select_lines))
        )
        .groupBy("key", _mask_variables(F.col("line")).alias("masked"))
        .agg(
            F.collect_set("place").alias("places"),
            F.max(F.octet_length("line") / F.col("size")).alias("share"),
        )
        .withColumns(
            {"wording": _digest("masked"), "share": F.col("share") * F.size("places")}
        )
    )
    return store(candidates, "suspect_lines")


def _extract_templates(candidates: DataFrame, config: TemplateTreeConfig) -> DataFrame:
    """Return wording, template and template_id for each distinct candidate line."""
    distinct_lines = candidates.groupBy("wording", "masked").agg(
        F.count("*").alias("documents")
    )
    tokens = (
        store(distinct_lines, "wordings")
        .withColumn("tokens", F.split("masked", " "))
        .withColumn("leaf", config.leaf(F.col("masked"), F.size("tokens")))
        .select(
            "wording",
            "documents",
            "leaf",
            F.posexplode("tokens").alias("position", "token"),
        )
        .withColumn("slot", F.xxhash64("leaf", "position", "token"))
    )
    support_counts = tokens.groupBy("slot").agg(F.sum("documents").alias("support"))
    token_supports = F.sort_array(
        F.collect_list(F.struct("position", "token", "support"))
    )
    templates = (
        join_lookup(tokens, store(support_counts, "token_supports"), ["slot"])
        .groupBy("wording")
        .agg(token_supports.alias("counted"))
        .select("wording", config.generalise(F.col("counted")).alias("template"))
    )
    return store(templates.withColumn("template_id", _digest("template")), "templates")


def _filter_recurring_lines(
    lines: DataFrame, reference_lines: DataFrame, config: TemplateTreeConfig
) -> DataFrame:
    """Keep lines whose template has a document frequency of at least `config.min_documents`.

    Frequencies are computed from `reference_lines`.
    """
    doc_counts = reference_lines.groupBy("template_id").agg(
        F.count_distinct("key").alias("documents")
    )
    recurring = doc_counts.where(F.col("documents") >= config.min_documents).select(
        "template_id"
    )
    return join_lookup(
        lines, store(recurring, "recurring_templates"), ["template_id"], "left_semi"
    )


def _mask_variables(line: Column) -> Column:
    """Normalize whitespace and mask variable tokens, skipping masking if all are variable."""

    def contains_any(text: Column, substrings: Iterable[str]) -> Column:
        return reduce(operator.or_, map(text.contains, substrings))

    def mask_values(unmasked: Column) -> Column:
        def revert_if_fully_masked(masked: Column) -> Column:
            return F.when(masked.rlike(r"[^ <*>]"), masked).otherwise(unmasked)

        masked = evaluate_once(
            F.regexp_replace(unmasked, _VARIABLE_TOKEN_PATTERN, WILDCARD),
            revert_if_fully_masked,
        )
        return F.when(unmasked.rlike(f"[{_VARIABLE_CHARS}]"), masked).otherwise(
            unmasked
        )

    # Few lines need either regex replacement, and checking first is much cheaper than running them.
    has_irregular_spacing = contains_any(line, ["  ", *_WHITESPACE_CHARS.strip(" ")])
    normalized = F.when(
        has_irregular_spacing, F.regexp_replace(line, r"\s+", " ")
    ).otherwise(line)
    return evaluate_once(F.btrim(normalized), mask_values)


def _outer_tokens(line: Column, count: Column) -> Column:
    """Return the first `count` tokens of a masked line, or the last `-count` if it is negative."""
    return F.call_function("substring_index", line, F.lit(" "), count)


def _digest(column: str) -> Column:
    return F.unhex(F.md5(column))

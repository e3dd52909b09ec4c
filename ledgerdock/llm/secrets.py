"""Secret detection in text, with a random forest to filter out false positives.

Regexes extract candidate secrets: long tokens, assigned values and private-key blocks. Most are
long words, checksums or placeholders. A random forest, trained on reviewed findings, classifies
each candidate by its length, character transitions, dictionary coverage, document path and
surrounding words.

The trees are compiled to CASE expressions, so a scan is plain DataFrame code with no shuffle.
"""

from __future__ import annotations

import operator
import re
from collections.abc import Iterable, Iterator, Sequence
from dataclasses import dataclass
from functools import reduce
from itertools import groupby

from pyspark.ml.classification import RandomForestClassifier
from pyspark.ml.feature import VectorAssembler
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerdock.llm.rows import evaluate_once, sample_rows, store

# Candidates are private keys, values following a colon or equals sign, and long tokens.
_ASSIGNMENT = r"[:=][ \t]{0,3}"
_CANDIDATE = "|".join(
    [
        r"-----BEGIN [A-Z ]{0,20}PRIVATE KEY-----[\w+/=\s]++-----END [A-Z ]{0,20}PRIVATE KEY-----",
        _ASSIGNMENT + r"""["'][^\s"':]{6,}+(?=["'])""",
        _ASSIGNMENT + r"""(?!//)[^\s"'`,;:=&@<>()]{6,}+={0,2}""",
        r"(?<![\w+/-])[\w+/-]{16,}+(?:\.[\w-]{16,}+){0,2}(?:={1,2}(?![^\s,;)]))?",
    ]
)

# Keywords that indicate a credential, a harmless identifier or a placeholder.
_CREDENTIAL_WORDS = (
    r"pass(?:word|wd|phrase)?|pwd|secret|token|key|credentials?|bearer|auth\w*"
)
_HARMLESS_WORDS = (
    r"commit|revision|sha\d*|md5|checksum|digest|hash|etag|uuid|id|version|order"
)
_PLACEHOLDER_WORDS = (
    r"example|sample|dummy|placeholder|changeme|your[_-]|xxxx|\*\*\*\*|\$\{"
)

# Published prefixes of access keys and tokens.
_ISSUER_PREFIXES = (
    r"AKIA|ASIA|AIza|gh[pousr]_|glpat-|xox[abprs]-|[sr]k_live_|eyJ|-----BEGIN"
)

# Path patterns where credentials are usually fake, and where they are usually real.
_EXAMPLE_PATHS = r"test|example|sample|fixture|mock|docs?/|readme|\.lock$"
_SETTINGS_PATHS = r"\.env|conf|setting|secret|credential|deploy|\.pem$|\.ya?ml$"

_CONTEXT_CHARS = 48

# Candidate delimiter. Any occurrence in the input text is treated as a space.
_MARKER = "\x00"


@dataclass(frozen=True)
class SecretFilter:
    """A trained random forest, stored as one SQL expression per tree, and its dictionary."""

    trees: tuple[str, ...]
    dictionary: tuple[str, ...]

    def score(self, findings: DataFrame) -> DataFrame:
        """Add a score column: the fraction of trees that classify the finding as a secret.

        `findings` must have value, before, after and path columns; nulls are treated as empty
        strings. The score is 1 if the model has no trees.
        """
        votes = [F.expr(tree) for tree in self.trees] or [F.lit(1)]
        # The generator stops Spark from inlining the feature expressions into every tree node.
        features = F.inline(F.array(F.struct(*_build_feature_columns(self.dictionary))))
        featurized = findings.select(F.struct("*").alias("finding"), features)
        input_cols = [
            F.col("finding")[name].alias(name)
            for name in findings.drop("score").columns
        ]
        return featurized.select(
            *input_cols, (reduce(operator.add, votes) / len(votes)).alias("score")
        )


def find_candidates(
    docs: DataFrame,
    id_col: str = "doc_id",
    text_col: str = "text",
    path_col: str = "source",
) -> DataFrame:
    """Return one row per candidate: document id, start, stop, value, before, after and path.

    start and stop are zero-based character offsets. Null and empty texts have no candidates.
    Duplicate rows each produce their own candidates.
    """
    # Delimit the candidates in one regex pass. After splitting, they are at the odd indices.
    sanitized = F.replace(F.col(text_col), F.lit(_MARKER), F.lit(" "))
    segments = F.split(
        F.regexp_replace(sanitized, _CANDIDATE, f"{_MARKER}$0{_MARKER}"), _MARKER
    )

    def build_candidate(segments: Column, stops: Column, i: Column) -> Column:
        prefix = F.regexp_extract(segments[i], f"^(?:{_ASSIGNMENT}[\"']?)?", 0)
        before = F.concat_ws("", F.get(segments, i - 2), segments[i - 1], prefix)
        return F.struct(
            (stops[i - 1] + F.length(prefix)).alias("start"),
            stops[i].alias("stop"),
            F.substr(segments[i], F.length(prefix) + 1).alias("value"),
            F.right(before, F.lit(_CONTEXT_CHARS)).alias("before"),
            F.left(segments[i + 1], F.lit(_CONTEXT_CHARS)).alias("after"),
        )

    def extract_candidates(segments: Column) -> Column:
        odd_indices = F.filter(
            F.sequence(F.lit(0), F.size(segments) - 1), lambda i: i % 2 == 1
        )
        stops = _prefix_sums(
            F.transform(segments, lambda segment: F.length(segment)), F.size(segments)
        )
        return evaluate_once(
            stops,
            lambda ends: F.transform(
                odd_indices, lambda i: build_candidate(segments, ends, i)
            ),
        )

    return docs.where(F.isnotnull(text_col)).select(
        id_col,
        F.inline(evaluate_once(segments, extract_candidates)),
        F.col(path_col).alias("path"),
    )


def common_words(
    docs: DataFrame, size: int = 3000, text_col: str = "text"
) -> list[str]:
    """Return the top `size` words of 3 to 12 ASCII letters by document frequency."""
    words = F.regexp_extract_all(
        F.lower(text_col), F.lit(r"(?<!\w)[a-z]{3,12}+(?!\w)"), 0
    )
    counts = (
        docs.select(F.explode(F.array_distinct(words)).alias("word"))
        .groupBy("word")
        .count()
    )
    return [row.word for row in counts.orderBy(F.desc("count"), "word").take(size)]


def fit_secret_filter(
    findings: DataFrame,
    dictionary: Iterable[str],
    trees: int = 25,
    depth: int = 8,
    max_findings: int = 50_000,
) -> SecretFilter:
    """Train a random forest on `find_candidates` rows labelled with a boolean is_secret column.

    Training uses at most `max_findings` distinct findings, sampled by hash. Unlabelled findings
    are ignored. If none are labelled, the returned filter accepts every candidate.
    """
    dictionary = tuple(sorted({word.lower() for word in dictionary if word}))
    columns = ["value", "before", "after", "path", "is_secret"]
    labelled = findings.select(columns).where("is_secret IS NOT NULL").distinct()
    sample = sample_rows(store(labelled, "findings"), max_findings, *columns)
    label = F.col("is_secret").cast("double").alias("label")
    sample = store(
        sample.select(*_build_feature_columns(dictionary), label), "examples"
    )
    if sample.isEmpty():
        return SecretFilter((), dictionary)
    feature_names = sample.columns[:-1]
    vectors = VectorAssembler(inputCols=feature_names, outputCol="features").transform(
        sample
    )
    forest = RandomForestClassifier(numTrees=trees, maxDepth=depth, seed=0).fit(vectors)
    tree_dumps = (iter(tree.toDebugString.splitlines()[1:]) for tree in forest.trees)
    return SecretFilter(
        tuple(_tree_to_sql(lines, feature_names) for lines in tree_dumps), dictionary
    )


def scan_secrets(
    docs: DataFrame,
    model: SecretFilter,
    min_score: float = 0.5,
    id_col: str = "doc_id",
    text_col: str = "text",
    path_col: str = "source",
) -> DataFrame:
    """Return one row per secret: document id, start, stop, preview, fingerprint and score.

    The secret itself is omitted so the report can be shared: preview is its first three
    characters, and fingerprint is its SHA-256, which is the same for every occurrence. Null and
    empty texts produce no rows, duplicate rows produce duplicate findings, and a null path is
    treated as empty. Texts are never truncated, other columns are ignored, and empty input
    returns no rows.
    """
    scored = model.score(find_candidates(docs, id_col, text_col, path_col))
    return scored.where(F.col("score") >= min_score).select(
        id_col,
        "start",
        "stop",
        F.left("value", F.lit(3)).alias("preview"),
        F.sha2("value", 256).alias("fingerprint"),
        "score",
    )


def _build_feature_columns(dictionary: Sequence[str]) -> list[Column]:
    value, before, after, path = (
        F.coalesce(name, F.lit("")) for name in ("value", "before", "after", "path")
    )
    length = F.greatest(F.length(value), F.lit(1))

    def match_rate(pattern: str) -> Column:
        return F.regexp_count(value, F.lit(pattern)) / length

    def is_preceded_by(keywords: str) -> Column:
        return before.rlike(rf"(?i)(?:{keywords})(?: is)?\W{{0,5}}\z")

    non_dictionary_chars = F.regexp_replace(
        F.lower(value), _build_trie_regex(dictionary), ""
    )
    features = {
        "length": length,
        "digit_transitions": match_rate(r"[A-Za-z](?=[0-9])|[0-9](?=[A-Za-z])"),
        "case_transitions": match_rate(r"[a-z](?=[A-Z])|[A-Z](?=[a-z])"),
        "symbol_transitions": match_rate(
            r"[\pL0-9](?=[^\pL0-9])|[^\pL0-9](?=[\pL0-9])"
        ),
        "repeats": match_rate(r"(.)(?=\1)"),
        "digits": match_rate("[0-9]"),
        "capitals": match_rate("[A-Z]"),
        "dictionary_coverage": 1 - F.length(non_dictionary_chars) / length,
        "has_issuer_prefix": value.rlike(f"^(?:{_ISSUER_PREFIXES})"),
        "in_example_path": path.rlike(f"(?i){_EXAMPLE_PATHS}"),
        "in_settings_path": path.rlike(f"(?i){_SETTINGS_PATHS}"),
        "is_assigned": before.rlike(rf"""{_ASSIGNMENT}["']?\z"""),
        "after_credential_word": is_preceded_by(_CREDENTIAL_WORDS),
        "after_harmless_word": is_preceded_by(rf"(?<![a-z])(?:{_HARMLESS_WORDS})"),
        "is_placeholder": value.rlike(f"(?i){_PLACEHOLDER_WORDS}"),
        "before_placeholder_word": after.rlike(
            rf"(?i)^\W*(?:\w+ ){{0,2}}(?:{_PLACEHOLDER_WORDS})"
        ),
    }
    return [feature.cast("double").alias(name) for name, feature in features.items()]


def _build_trie_regex(words: Sequence[str]) -> str:
    """Build a longest-match regex from sorted `words`, structured as a trie so it fails fast."""
    branches = [
        re.escape(first_char) + _build_trie_regex([word[1:] for word in group])
        for first_char, group in groupby(
            filter(None, words), key=operator.itemgetter(0)
        )
    ]
    return f"(?:{'|'.join(branches)}){'?' if '' in words else ''}" if branches else ""


def _tree_to_sql(lines: Iterator[str], feature_names: Sequence[str]) -> str:
    """Convert the If, Else and Predict lines of a tree's `toDebugString` to a CASE expression."""
    line = next(lines)
    if not (split := re.search(r"If \(feature (\d+) <= (\S+)\)", line)):
        return str(round(float(line.split()[-1])))
    left = _tree_to_sql(lines, feature_names)
    next(lines)
    right = _tree_to_sql(lines, feature_names)
    return f"CASE WHEN {feature_names[int(split[1])]} <= {split[2]}D THEN {left} ELSE {right} END"


def _prefix_sums(values: Column, size: Column) -> Column:
    """Compute an array's prefix sums by stride doubling; appending would take quadratic time."""

    def add_shifted(totals: Column, step: Column) -> Column:
        stride = F.pow(2, step).cast("int")
        return F.transform(
            totals, lambda x, i: x + F.coalesce(F.get(totals, i - stride), F.lit(0))
        )

    return F.aggregate(F.sequence(F.lit(0), F.floor(F.log2(size))), values, add_shifted)

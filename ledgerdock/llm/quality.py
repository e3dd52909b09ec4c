"""A weakly supervised quality classifier that needs no quality labels.

Overlapping labelling functions vote on every document. A label model estimates their accuracies
from their agreement across the whole corpus. Its posterior labels train a linear classifier on
hashed features, which also scores documents where the labelling functions abstain or disagree.

There are two flaw categories, each with its own labelling functions and classifier: junk
(non-prose text) and abuse.
"""

from __future__ import annotations

from collections.abc import Iterable, Mapping, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerdock.llm.batches import (
    list_lengths,
    make_list_array,
    run_starts,
    broadcast_with_code,
    make_struct_array,
    text_udf,
)
from ledgerdock.llm.rows import (
    deterministic_random,
    sample_rows,
    store,
    with_struct_fields,
)
from ledgerdock.llm.weak_labels import (
    ABSTAIN,
    BAD,
    GOOD,
    LabelModel,
    SparseRows,
    fit_logistic,
    sigmoid,
)
from ledgerdock.llm.words import ALPHANUMERIC, SequenceHashes, Words, byte_class, mix64

# Common English insults.
INSULTS = (
    "asshole bastard bitch clown cretin disgusting dumbass idiot idiots imbecile jerk loser losers "
    "moron morons pathetic scum scumbag stupid trash worthless"
).split()

_FEATURE_BITS = 18

# Each signal is encoded as binary features, one for each of these thresholds that it meets.
_SIGNAL_BIN_EDGES = np.array(
    [0, 0.004, 0.008, 0.016, 0.03, 0.06, 0.12, 0.25, 0.4, 0.6, 0.8, 0.95]
)

_LOWER_CASE = byte_class(rb"[a-z]")
_UPPER_CASE = byte_class(rb"[A-Z]")
_SYMBOLS = byte_class(rb"[!#$%&*+<=>@\\^_`{|}~]")


@dataclass(frozen=True)
class LabellingFunction:
    """Votes BAD if a signal is at least `bad_from` and GOOD if it is below `good_below`.

    It abstains in between, and on documents with fewer than `min_words` words.
    """

    flaw: str
    signal: str
    bad_from: float
    good_below: float
    min_words: int = 1

    def vote(
        self, signals: Mapping[str, np.ndarray], word_counts: np.ndarray
    ) -> np.ndarray:
        value = signals[self.signal]
        conditions = [
            word_counts < self.min_words,
            value >= self.bad_from,
            value < self.good_below,
        ]
        return np.select(conditions, [ABSTAIN, BAD, GOOD], ABSTAIN)


LABELLING_FUNCTIONS = (
    LabellingFunction("junk", "with_symbols", 0.35, 0.1),
    LabellingFunction("junk", "without_letters", 0.4, 0.1, min_words=4),
    LabellingFunction("junk", "in_capitals", 0.6, 0.2, min_words=4),
    LabellingFunction("junk", "stutters", 0.4, 0.1, min_words=8),
    LabellingFunction("junk", "repeated_phrases", 0.6, 0.3, min_words=16),
    LabellingFunction("junk", "not_function_words", 0.95, 0.85, min_words=60),
    LabellingFunction("junk", "not_prose", 0.4, 0.2, min_words=4),
    LabellingFunction("abuse", "insults", 0.008, 0.003),
    LabellingFunction("abuse", "further_insults", 0.005, 0.002),
    LabellingFunction("abuse", "further_kinds_of_insults", 0.002, 0.0002),
)


class TextSignals:
    """Quality signals and features for a batch of texts. Signals are normalized by word count."""

    def __init__(self, texts: pa.Array, insults: np.ndarray):
        self.words = words = Words(texts)
        self.hashes = hashes = words.hashes()
        self.owners = np.repeat(np.arange(len(texts)), words.counts)

        def contains_any(char_class: bytes) -> np.ndarray:
            return np.logical_or.reduceat(words.flags(char_class), words.starts)

        has_alnum = contains_any(ALPHANUMERIC)
        has_symbol = contains_any(_SYMBOLS)
        is_all_caps = contains_any(_UPPER_CASE) & ~contains_any(_LOWER_CASE)
        repeats_previous = np.ones(len(hashes), bool)
        repeats_previous[run_starts(hashes, self.owners)] = False
        flags = {
            "with_symbols": has_symbol,
            "without_letters": ~has_alnum,
            "in_capitals": is_all_caps,
            "stutters": repeats_previous,
            "not_function_words": ~has_alnum | (self._lengths() > 4),
            "not_prose": has_symbol | ~has_alnum | is_all_caps | repeats_previous,
        }
        totals = {name: self._count(self.owners[flag]) for name, flag in flags.items()}
        totals |= {"repeated_phrases": self._repeated_phrases()} | self._insults(
            texts, insults
        )
        self.signals = {
            name: total / np.maximum(words.counts, 1) for name, total in totals.items()
        }

    def votes(self, labelling_fns: Sequence[LabellingFunction]) -> pa.ListArray:
        votes = np.array(
            [lf.vote(self.signals, self.words.counts) for lf in labelling_fns], np.int8
        )
        num_texts = len(self.words.counts)
        return make_list_array(
            np.repeat(np.arange(num_texts), len(labelling_fns)),
            num_texts,
            votes.T.ravel(),
        )

    def features(self) -> SparseRows:
        """Return sparse rows of hashed words (square root of term frequency) and signal bins."""
        shift = 64 - _FEATURE_BITS
        meets_threshold = (
            np.array(list(self.signals.values())).T[:, :, None] >= _SIGNAL_BIN_EDGES
        )
        doc_indices, signal_indices, bin_indices = np.nonzero(meets_threshold)
        bin_hashes = mix64(
            (1 + signal_indices * len(_SIGNAL_BIN_EDGES) + bin_indices).view(np.uint64)
        )
        # The lowest bit distinguishes signal features (1) from word features (0).
        entries = np.sort(
            np.r_[
                self.owners << _FEATURE_BITS
                | (self.hashes >> shift).view(np.int64) & ~1,
                doc_indices << _FEATURE_BITS | (bin_hashes >> shift).view(np.int64) | 1,
            ]
        )
        starts = run_starts(entries)
        rows = entries[starts] >> _FEATURE_BITS
        columns = entries[starts] & (2**_FEATURE_BITS - 1)
        term_freqs = (
            np.diff(starts, append=len(entries))
            / np.maximum(self.words.counts, 1)[rows]
        )
        return SparseRows(
            len(meets_threshold),
            rows,
            columns,
            np.where(columns & 1, 1, np.sqrt(term_freqs)),
        )

    def _lengths(self) -> np.ndarray:
        """Return each word's length in characters: its bytes minus UTF-8 continuation bytes."""
        continuation_offsets = np.flatnonzero(
            np.frombuffer(self.words.data, np.int8) < -64
        )
        word_indices = (
            np.searchsorted(self.words.starts, continuation_offsets, "right") - 1
        )
        return (
            self.words.ends
            - self.words.starts
            - np.bincount(word_indices, None, len(self.hashes))
        )

    def _repeated_phrases(self) -> np.ndarray:
        doc_indices, starts, _ = self.words.windows(3)
        trigram_hashes = SequenceHashes(self.hashes).sliding(3)[starts]
        return self._count(doc_indices) - self._count_distinct(
            doc_indices, trigram_hashes
        )

    def _insults(self, texts: pa.Array, insults: np.ndarray) -> dict[str, np.ndarray]:
        words = Words(texts, ALPHANUMERIC)
        hashes = words.hashes(lower=True)
        prefilter = np.zeros(2**16, bool)
        prefilter[insults.astype(np.uint16)] = True
        matches = np.flatnonzero(prefilter[hashes.astype(np.uint16)])
        matches = matches[np.isin(hashes[matches], insults)]
        doc_indices = words.owners(matches)
        counts = self._count(doc_indices)
        distinct_counts = self._count_distinct(doc_indices, hashes[matches])
        return {
            "insults": counts,
            "further_insults": np.maximum(counts - 1, 0),
            "further_kinds_of_insults": np.maximum(distinct_counts - 1, 0),
        }

    def _count(self, doc_indices: np.ndarray) -> np.ndarray:
        return np.diff(np.searchsorted(doc_indices, np.arange(len(self.words.first))))

    def _count_distinct(
        self, doc_indices: np.ndarray, hashes: np.ndarray
    ) -> np.ndarray:
        entries = np.sort(doc_indices << 40 | (hashes >> 24).view(np.int64))
        return self._count(entries[run_starts(entries)] >> 40)


@dataclass(frozen=True)
class QualityModel:
    """The fitted label model and classifier weights for each flaw category."""

    label_models: Mapping[str, LabelModel]
    weights: Mapping[str, np.ndarray]
    insults: np.ndarray

    def judge(self, texts: pa.Array, max_score: float) -> pa.StructArray:
        """Score a batch of texts and return the fields that `score_quality` adds."""
        signals = TextSignals(texts, self.insults)
        features = signals.features()
        scores = {
            f"{k}_score": sigmoid(features.times(v)) for k, v in self.weights.items()
        }
        accepted = (signals.words.counts > 0) & (
            np.max(list(scores.values()), axis=0) <= max_score
        )
        return make_struct_array(**scores, accepted=accepted)


def fit_quality_model(
    docs: DataFrame,
    insults: Iterable[str] = INSULTS,
    labelling_fns: Sequence[LabellingFunction] = LABELLING_FUNCTIONS,
    sample_bytes: int = 16 * 2**20,
    text_col: str = "text",
) -> QualityModel:
    """Fit the label models on all documents, then train the classifiers on their posteriors.

    The label models need only the document count per vote pattern collected to the driver. The
    classifiers train on a deduplicated, hash-based sample of about `sample_bytes` of text.
    """
    insult_hashes = Words(pa.array(list(insults), pa.string()), ALPHANUMERIC).hashes(
        lower=True
    )
    texts = docs.select(F.col(text_col).alias("text")).where("text IS NOT NULL")
    vote_udf = text_udf(
        lambda batch: TextSignals(batch, insult_hashes).votes(labelling_fns),
        "array<tinyint>",
    )
    patterns = (
        texts.select(
            vote_udf("text").alias("votes"), F.octet_length("text").alias("size")
        )
        .groupBy("votes")
        .agg(F.count("*").alias("documents"), F.sum("size").alias("size"))
        .collect()
    )
    patterns = sorted(patterns)
    votes = np.array([row.votes for row in patterns]).reshape(-1, len(labelling_fns))
    counts = np.array([row.documents for row in patterns])
    total_bytes = sum(row.size for row in patterns)
    sample = texts.where(
        deterministic_random("text") * total_bytes < sample_bytes
    ).distinct()
    features, sample_votes = _build_training_data(sample, insult_hashes, labelling_fns)

    label_models, weights = {}, {}
    for flaw in dict.fromkeys(lf.flaw for lf in labelling_fns):
        flaw_mask = [lf.flaw == flaw for lf in labelling_fns]
        label_models[flaw] = LabelModel.fit(votes[:, flaw_mask], counts)
        targets = label_models[flaw].posterior(sample_votes[:, flaw_mask])
        weights[flaw] = fit_logistic(features, targets, 2**_FEATURE_BITS)
    return QualityModel(label_models, weights, insult_hashes)


def score_quality(
    docs: DataFrame, model: QualityModel, max_score: float = 0.5, text_col: str = "text"
) -> DataFrame:
    """Add a probability column per flaw (`junk_score`, `abuse_score`) and an `accepted` flag.

    A document is accepted unless a score exceeds `max_score`. Null texts and texts without words
    are never accepted. Identical texts get identical results, and texts are never truncated.
    Empty input returns no rows, and existing columns with the same names are overwritten.
    """
    return with_struct_fields(docs, _make_scoring_udf(docs, model, max_score)(text_col))


def drop_low_quality(
    docs: DataFrame, model: QualityModel, max_score: float = 0.5, text_col: str = "text"
) -> DataFrame:
    """Return the documents that `score_quality` accepts, without adding any columns."""
    return docs.where(_make_scoring_udf(docs, model, max_score)(text_col).accepted)


def learn_insults_from_labels(
    docs: DataFrame,
    labels: DataFrame,
    max_labels: int = 30_000,
    min_documents: int = 5,
    min_precision: float = 0.9,
    id_col: str = "doc_id",
    text_col: str = "text",
) -> list[str]:
    """Return words that predict abusive documents, to extend an insult list to other languages.

    `labels` has an id column and `toxic` (0 or 1). Up to `max_labels` labels are sampled by hash,
    and at most that many words are returned. A word must appear in at least `min_documents`
    abusive documents, and at least `min_precision` of the labelled documents containing it must
    be abusive.
    """
    sampled_labels = labels.select(F.col(id_col).alias("id"), "toxic").dropna()
    sampled_labels = store(
        sample_rows(sampled_labels, max_labels, "id", "toxic"), "labels"
    )
    words = F.split(F.lower("text"), r"[\x00-\x2f\x3a-\x60\x7b-\x7f]+")
    word_stats = (
        docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))
        .join(F.broadcast(sampled_labels), "id")
        .select("toxic", F.explode(F.array_distinct(words)).alias("word"))
        .groupBy("word")
        .agg(F.sum("toxic").alias("abusive"), F.avg("toxic").alias("precision"))
        .where(
            (F.col("abusive") >= min_documents) & (F.col("precision") >= min_precision)
        )
    )
    return [
        row.word
        for row in word_stats.orderBy(F.desc("abusive"), "word").take(max_labels)
    ]


def _make_scoring_udf(docs: DataFrame, model: QualityModel, max_score: float):
    broadcast_model = broadcast_with_code(docs.sparkSession, model)
    score_fields = "".join(f"{flaw}_score: double, " for flaw in model.weights)
    return text_udf(
        lambda texts: broadcast_model.value.judge(texts, max_score),
        f"struct<{score_fields}accepted: boolean>",
    )


def _build_training_data(
    sample: DataFrame, insults: np.ndarray, labelling_fns: Sequence[LabellingFunction]
) -> tuple[SparseRows, np.ndarray]:
    """Collect the features and votes of the sampled texts in a deterministic order."""

    def featurize(texts: pa.Array) -> pa.StructArray:
        signals = TextSignals(texts, insults)
        features = signals.features()
        return make_struct_array(
            votes=signals.votes(labelling_fns),
            columns=make_list_array(
                features.rows, len(texts), features.columns.astype(np.int32)
            ),
            values=make_list_array(
                features.rows, len(texts), features.values.astype(np.float32)
            ),
        )

    featurize_udf = text_udf(
        featurize,
        "struct<votes: array<tinyint>, columns: array<int>, values: array<float>>",
    )
    featurized = sample.select(
        deterministic_random("text").alias("lot"), featurize_udf("text").alias("row")
    )
    table = featurized.select("lot", "row.*").toArrow().sort_by("lot")
    votes, columns, values = (
        table[name].combine_chunks() for name in ("votes", "columns", "values")
    )
    features = SparseRows(
        len(table),
        np.repeat(np.arange(len(table)), list_lengths(columns)),
        columns.flatten().to_numpy().astype(np.int64),
        values.flatten().to_numpy().astype(float),
    )
    return features, votes.flatten().to_numpy().reshape(-1, len(labelling_fns))

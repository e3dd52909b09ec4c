"""Compression-based language identification.

Each language has a Zstandard dictionary of raw sample text. A text matches more words and suffixes
in its own language's dictionary than in the others, so it compresses to fewer bytes.
"""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import dataclass
from functools import cached_property

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import zstandard
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerdock.llm.batches import broadcast_with_code, make_struct_array, text_udf
from ledgerdock.llm.rows import deterministic_random, with_struct_fields

UNDETERMINED = "und"

_LETTER = r"\p{L}"

# Compress in blocks; otherwise a long text would mostly match itself rather than the dictionary.
_BLOCK_BYTES = 4096


@dataclass(frozen=True)
class LanguageModel:
    """Per-language dictionaries of sample text, and the Zstandard compression level."""

    dictionaries: Mapping[str, bytes]
    level: int = 6

    def encoded_sizes(self, text: bytes) -> list[int]:
        """Return the compressed size in bytes of the full text with each dictionary."""
        blocks = [
            text[start : start + _BLOCK_BYTES]
            for start in range(0, len(text), _BLOCK_BYTES)
        ]
        return [
            sum(len(compressor.compress(block)) for block in blocks)
            for compressor in self._coders
        ]

    def classify(self, texts: pa.Array, min_margin: float) -> pa.StructArray:
        """Return language, best_language and margin for each text; see `identify_language`."""
        labels = np.array([*self.dictionaries, UNDETERMINED])
        best_idx = np.full(len(texts), -1)
        margins = np.zeros(len(texts))
        has_letter = pc.match_substring_regex(texts, _LETTER).fill_null(False)
        rows = np.flatnonzero(has_letter.to_numpy(zero_copy_only=False))
        if self.dictionaries and rows.size:
            lowercased = pc.utf8_lower(texts.take(rows)).cast(pa.binary()).to_pylist()
            sizes = np.array([self.encoded_sizes(text) for text in lowercased], float)
            ranked = np.sort(np.c_[sizes, np.full(len(rows), np.inf)], axis=1)
            best_idx[rows], margins[rows] = (
                sizes.argmin(axis=1),
                1 - ranked[:, 0] / ranked[:, 1],
            )
        accepted_idx = np.where(margins >= min_margin, best_idx, -1)
        return make_struct_array(
            language=labels[accepted_idx],
            best_language=labels[best_idx],
            margin=margins,
        )

    @cached_property
    def _coders(self) -> list[zstandard.ZstdCompressor]:
        def build_compressor(sample: bytes) -> zstandard.ZstdCompressor:
            params = zstandard.ZstdCompressionParameters.from_level(
                self.level, source_size=_BLOCK_BYTES, dict_size=len(sample), min_match=4
            )
            dictionary = zstandard.ZstdCompressionDict(
                sample, zstandard.DICT_TYPE_RAWCONTENT
            )
            dictionary.precompute_compress(compression_params=params)
            return zstandard.ZstdCompressor(
                dict_data=dictionary, compression_params=params
            )

        return [build_compressor(sample) for sample in self.dictionaries.values()]


def fit_language_model(
    labelled_docs: DataFrame,
    excerpts: int = 600,
    excerpt_chars: int = 200,
    text_col: str = "text",
    lang_col: str = "lang",
) -> LanguageModel:
    """Build a dictionary for each language from up to `excerpts` distinct documents.

    Documents and excerpt offsets are sampled by text hash alone, so the model is deterministic.
    Rows with a null language or no letters are ignored. Languages are ordered by document count,
    so ties go to the more frequent language.
    """
    rows = labelled_docs.select(
        F.col(lang_col).alias("lang"), F.col(text_col).alias("text")
    )
    rows = rows.where(F.isnotnull("lang") & F.col("text").rlike(_LETTER))
    max_offset = F.greatest(F.length("text") - excerpt_chars, F.lit(0))
    start = (deterministic_random("text", F.lit("start")) * max_offset).cast("int") + 1
    excerpt = F.lower(F.substring("text", start, excerpt_chars)).alias("excerpt")
    rows = rows.withColumn("lot", deterministic_random("text"))
    doc_counts = dict(rows.groupBy("lang").agg(F.count_distinct("lot")).collect())
    if not doc_counts:
        return LanguageModel({})

    # Pre-sample at twice the required rate, so group sizes stay bounded as the corpus grows.
    doc_count = F.map_from_arrays(
        F.lit(list(doc_counts)), F.lit(list(doc_counts.values()))
    )[F.col("lang")]
    candidates = rows.where(F.col("lot") * doc_count < 2 * excerpts)
    selected = F.slice(
        F.sort_array(F.collect_set(F.struct("lot", excerpt))), 1, excerpts
    )
    samples = dict(
        candidates.groupBy("lang").agg(F.array_join(selected.excerpt, "\n")).collect()
    )
    langs_by_frequency = sorted(samples, key=lambda lang: (-doc_counts[lang], lang))
    return LanguageModel({lang: samples[lang].encode() for lang in langs_by_frequency})


def identify_language(
    docs: DataFrame,
    model: LanguageModel,
    min_margin: float = 0.03,
    text_col: str = "text",
) -> DataFrame:
    """Add language, best_language and margin columns, based only on each document's full text.

    best_language is the language with the smallest compressed size. margin, from 0 to 1, is the
    fraction of bytes it saves over the second best. language is best_language, or "und" if the
    margin is below `min_margin`. Both are "und" with margin 0 if the text is null or has no
    letters, or if the model has no languages. Duplicate rows get identical results, empty input
    returns no rows, and existing columns with the same names are overwritten.
    """
    broadcast_model = broadcast_with_code(
        docs.sparkSession, LanguageModel(model.dictionaries, model.level)
    )
    classify_udf = text_udf(
        lambda texts: broadcast_model.value.classify(texts, min_margin),
        "struct<language: string, best_language: string, margin: double>",
    )
    return with_struct_fields(docs, classify_udf(F.make_valid_utf8(text_col)))

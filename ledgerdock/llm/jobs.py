"""Predefined jobs that run the operators on the corpus tables in a data directory.

Each job takes a SparkSession and the data directory, and returns a result for every input row
without copying the source text. Where the logic can be expressed in SQL, `<job>.sql` provides an
independent DuckDB reference implementation.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerdock.errors import ConfigurationError
from ledgerdock.llm.archive import ContentArchive
from ledgerdock.llm.decontamination import find_contamination
from ledgerdock.llm.embeddings import near_duplicate_vectors
from ledgerdock.llm.language import UNDETERMINED, fit_language_model, identify_language
from ledgerdock.llm.line_templates import drop_template_lines
from ledgerdock.llm.minhash import MinHashConfig, near_duplicate_groups
from ledgerdock.llm.packing import pack_documents
from ledgerdock.llm.quality import (
    INSULTS,
    QualityModel,
    fit_quality_model,
    learn_insults_from_labels,
    score_quality,
)
from ledgerdock.llm.substrings import remove_repeated_passages
from ledgerdock.llm.warc import build_page_records
from ledgerdock.sizing import repartition_small_input
from ledgerdock.sources.datasets import Dataset
from ledgerdock.storage import exists, new_scratch_path

# The corpus, and binary (0 or 1) moderator labels for a subset of its documents.
DOCUMENTS = Dataset(
    "documents",
    "doc_id bigint, text string, lang string, source string, n_chars bigint",
)
LABELS = Dataset("labels", "doc_id bigint, quality int, toxic int")

# Benchmark items that must not leak into the training data.
BENCHMARK = Dataset("benchmark", "item_id bigint, text string")

PAGES = Dataset("pages", "page_id bigint, url string, html string")
EMBEDDINGS = Dataset("embeddings", "vec_id bigint, embedding array<float>, label int")

VOCABULARY = "word_bpe_49k.json"
END_OF_DOCUMENT = 1


def archived_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store the pages as WARC records in a content-addressed archive and return its inventory."""
    records = build_page_records(PAGES.read(spark, data_dir))
    archive = ContentArchive.create(records, new_scratch_path(spark, "archive"))
    metadata_cols = ["payload_bytes", "payload_digest", "record_type", "refers_to"]
    return archive.inventory().select(F.col("origin").alias("page_id"), *metadata_cols)


def boilerplate_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's text after removing lines whose templates recur across documents."""
    cleaned = drop_template_lines(_read_documents(spark, data_dir))
    return cleaned.select("doc_id", "n_lines", "n_dropped", "text")


def near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group near-duplicate documents, linking those that share 85% of their five-word shingles."""
    return near_duplicate_groups(
        _read_documents(spark, data_dir), MinHashConfig(threshold=0.85, band_rows=6)
    )


def languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train a language identifier on 80% of the documents and predict every document's language.

    lang_pred is the top prediction and score is its margin. rejected is true if the margin is too
    small to be reliable.
    """
    docs = _read_documents(spark, data_dir)
    is_held_out = F.crc32(F.col("doc_id").cast("string")) % 5 == 0
    return identify_language(docs, fit_language_model(docs.where(~is_held_out))).select(
        "doc_id",
        is_held_out.alias("held_out"),
        F.col("best_language").alias("lang_pred"),
        F.col("margin").alias("score"),
        (F.col("language") == UNDETERMINED).alias("rejected"),
    )


def packed_pieces(
    spark: SparkSession, data_dir: str, tokenizer_dir: str = ""
) -> DataFrame:
    """Pack all documents into 2,048-token sequences; return each piece's position and checksum."""
    pieces = pack_for_training(_read_documents(spark, data_dir), tokenizer_dir)
    return add_piece_checksums(pieces).drop("ids")


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's quality and abuse probabilities, and whether it passes the filter."""
    docs = _read_documents(spark, data_dir)
    return score_quality(docs, train_quality_model(docs, data_dir)).select(
        "doc_id",
        (1 - F.col("junk_score")).alias("quality_score"),
        "abuse_score",
        F.col("accepted").alias("kept"),
    )


def contamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each document's 13-gram benchmark overlap: the words covered and the items matched."""
    matches = find_contamination(
        _read_documents(spark, data_dir), BENCHMARK.read(spark, data_dir)
    )
    return matches.select(
        "doc_id",
        "n_words",
        "n_hit",
        F.size("item_ids").cast("bigint").alias("n_items"),
        F.sha2(F.array_join("item_ids", ","), 256).alias("items_sha256"),
        "contaminated",
    )


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each document's words in repeated 35-word passages, and hash the remaining text."""
    cleaned = remove_repeated_passages(_read_documents(spark, data_dir), window=35)
    normalized_text = F.btrim(
        F.regexp_replace(F.ifnull("text", F.lit("")), r"\s(?:\s+|(?<! ))", " ")
    )
    return cleaned.select(
        "doc_id",
        "n_words",
        "n_removed",
        F.sha2(normalized_text, 256).alias("kept_sha256"),
    )


def similar_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each vector's link count and group, using a cosine similarity threshold of 0.9."""
    return near_duplicate_vectors(EMBEDDINGS.read(spark, data_dir), threshold=0.9)


def train_quality_model(docs: DataFrame, data_dir: str) -> QualityModel:
    """Train the classifier on `docs`, using any labels in `data_dir` to extend the insult list."""
    spark, insults = docs.sparkSession, list(INSULTS)
    if exists(spark, LABELS.path(data_dir)):
        insults += learn_insults_from_labels(docs, LABELS.read(spark, data_dir))
    return fit_quality_model(docs, insults)


def pack_for_training(docs: DataFrame, tokenizer_dir: str = "") -> DataFrame:
    """Pack `docs` using the VOCABULARY file in `tokenizer_dir`, falling back to $TOKENIZER_DIR."""
    if not (vocab_dir := tokenizer_dir or os.environ.get("TOKENIZER_DIR")):
        raise ConfigurationError(
            f"set TOKENIZER_DIR to the folder that holds {VOCABULARY}"
        )
    return pack_documents(docs, os.path.join(vocab_dir, VOCABULARY), END_OF_DOCUMENT)


def add_piece_checksums(pieces: DataFrame) -> DataFrame:
    """Add an ids_crc32 checksum so readers can verify each piece's token ids."""
    checksum = F.crc32("ids").alias("ids_crc32")
    position_cols = ["doc_tokens", "sequence_id", "offset"]
    return pieces.select("doc_id", "start", "length", checksum, *position_cols, "ids")


def _read_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    return repartition_small_input(DOCUMENTS.read(spark, data_dir))

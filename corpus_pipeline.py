"""From raw documents to packed training sequences, in five stages.

Each stage takes a SparkSession, the previous stage's output and the data directory. All stages
except the last preserve the input columns, including arbitrary extra columns. Every stage handles
texts of any length without truncation and returns an empty result for empty input. Usage:

    spark-submit --conf spark.checkpoint.dir=SHARED_FOLDER corpus_pipeline.py DATA_DIR OUTPUT_DIR
"""

from __future__ import annotations

import argparse

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerdock import build_session
from ledgerdock.llm import jobs
from ledgerdock.llm.decontamination import decontaminate
from ledgerdock.llm.line_templates import TemplateTreeConfig, drop_template_lines
from ledgerdock.llm.minhash import MinHashConfig, drop_near_duplicates
from ledgerdock.llm.quality import drop_low_quality
from ledgerdock.llm.rows import store
from ledgerdock.sizing import repartition_small_input
from ledgerdock.storage import discard_intermediates


def filter_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop blank documents and those the weak-label classifier flags as low quality or abusive.

    Null text is treated as blank, and nulls in other columns are ignored. Duplicate rows are
    either all kept or all dropped.
    """
    docs = repartition_small_input(docs)
    return drop_low_quality(docs, jobs.train_quality_model(docs, sf_dir))


def remove_boilerplate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove recurring template lines and drop documents that end up empty.

    Whole-document duplicates are left for the next stage to deduplicate. n_chars is recomputed.
    Null and blank texts are dropped; duplicate rows are counted once but all retained.
    """
    cleaned = drop_template_lines(
        docs, TemplateTreeConfig(spare_copies=True), counts=False
    )
    cleaned = cleaned.withColumn("n_chars", F.length("text").cast("bigint"))
    return cleaned.where(F.col("text").rlike(r"\S"))


def remove_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Deduplicate documents with MinHash, at 80% similarity over five-word shingles.

    Keeps the document with the lowest id in each cluster, with null ids sorted last. Null and
    blank texts are not clustered and are retained. Duplicate rows with the same id are kept once.
    """
    return drop_near_duplicates(docs, MinHashConfig(threshold=0.8))


def remove_contaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents in which benchmark 13-grams cover at least 5% of the words.

    All other rows pass through unchanged, including null or blank texts and duplicates.
    """
    return decontaminate(docs, jobs.BENCHMARK.read(spark, sf_dir))


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Pack documents into 2,048-token sequences, returning one row per piece with its token ids.

    Null or blank text yields only the end-of-document token. Duplicate rows are all packed.
    """
    return jobs.add_piece_checksums(jobs.pack_for_training(docs))


STAGES = [
    ("quality_classifier", filter_quality),
    ("line_dedup", remove_boilerplate),
    ("minhash_near_dedup", remove_near_duplicates),
    ("benchmark_decontamination", remove_contaminated),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the documents in `sf_dir`, materializing each result as Parquet."""
    docs = jobs.DOCUMENTS.read(spark, sf_dir)
    for name, stage in STAGES:
        docs = store(stage(spark, docs, sf_dir), name)
    return docs


def main() -> None:
    parser = argparse.ArgumentParser(description=__doc__.splitlines()[0])
    parser.add_argument(
        "data_dir", help="the folder with documents, labels and benchmark"
    )
    parser.add_argument("output_dir", help="a new folder for the packed pieces")
    args = parser.parse_args()
    spark = build_session("corpus_pipeline")
    run(spark, args.data_dir).write.parquet(args.output_dir)
    discard_intermediates(spark)


if __name__ == "__main__":
    main()

"""Detect duplicate file deliveries."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerdock.operators.skew import join_lookup
from ledgerdock.sources.series import SplitFiles
from ledgerdock.storage import materialize


def find_duplicate_files(series: SplitFiles) -> DataFrame:
    """Return file_id, first_file_id and record_count for each duplicate of an earlier file.

    Files are duplicates if they have the same column names and the same records in any order,
    regardless of file name. Records are compared by two sums of their 64-bit hashes to avoid
    shuffling file contents. Files without records are excluded.
    """
    hash_exprs = [
        f"sum(CAST(xxhash64({seed}, raw_text) AS DECIMAL(20,0)))" for seed in (1, 2)
    ]
    checksums_df = series.records.groupBy("file_id").agg(
        F.expr("count(*) AS record_count"),
        F.expr(f"array({', '.join(hash_exprs)}) AS hashes"),
    )
    dedup_keys = ["names", "record_count", "hashes"]
    files_df = series.files.join(checksums_df, "file_id").select(
        "file_id", "arrival", *dedup_keys
    )
    files_df = materialize(files_df, "file_hashes")
    originals_df = files_df.groupBy(dedup_keys).agg(
        F.expr("min_by(file_id, (arrival, file_id)) AS first_file_id")
    )
    duplicates_df = join_lookup(files_df, originals_df, dedup_keys).where(
        "file_id != first_file_id"
    )
    return duplicates_df.select("file_id", "first_file_id", "record_count")

"""Replay historical data through a streaming job to backfill its tables."""

from __future__ import annotations

import math
import re
from collections.abc import Callable
from dataclasses import replace

from pyspark.errors import StreamingQueryException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructType

from ledgerdock.errors import PlannedStop
from ledgerdock.storage import new_intermediate_path, list_dir
from ledgerdock.streaming.sink import Sink

# By default Spark ignores files more than a week older than the newest file it has seen.
_MAX_FILE_AGE = "36500d"

FILES_PER_BATCH = 1_000


def stream_parquet(
    spark: SparkSession,
    path: str,
    schema: StructType | str,
    files_per_batch: int = FILES_PER_BATCH,
) -> DataFrame:
    """Stream a Parquet file, or a directory's existing and new files, without copying them."""
    parent_dir, _, name = str(path).rpartition("/")
    if list_dir(spark, str(path)) == [name]:
        # Spark can stream a single file only if its path is a glob pattern.
        path = parent_dir + "/{" + re.sub(r"[][{}*?,\\]", r"\\\g<0>", name) + "}"
    options = {"maxFileAge": _MAX_FILE_AGE, "maxFilesPerTrigger": files_per_batch}
    return spark.readStream.schema(schema).options(**options).parquet(str(path))


def replay_as_stream(
    spark: SparkSession, path: str, schema: StructType | str, batches: int
) -> DataFrame:
    """Replay a table in about `batches` micro-batches, or more if capped by `FILES_PER_BATCH`.

    Spark streams whole files, so a table with too few is first range-partitioned by row index
    into a temporary copy.
    """
    file_count = sum(not name.startswith(("_", ".")) for name in list_dir(spark, path))
    if file_count < batches:
        df = spark.read.schema(schema).parquet(path)
        path = new_intermediate_path(spark, "replay")
        indexed_df = df.selectExpr("*", "_metadata.row_index AS _place")
        indexed_df.repartitionByRange(batches, "_place").drop("_place").write.parquet(
            path
        )
    files_per_batch = min(max(math.ceil(file_count / batches), 1), FILES_PER_BATCH)
    return stream_parquet(spark, path, schema, files_per_batch)


def run_with_restart(
    start_query: Callable[[Sink], StreamingQuery], sink: Sink, stop_after: int
) -> None:
    """Simulate a failure after `stop_after` micro-batches, then restart and finish the job.

    The second run must resume from the checkpoint.
    """
    try:
        start_query(replace(sink, stop_at_batch=stop_after)).awaitTermination()
    except StreamingQueryException as error:
        if PlannedStop.__name__ not in str(error):
            raise
    start_query(sink).awaitTermination()

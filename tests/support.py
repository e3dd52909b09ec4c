"""Helpers for comparing results."""

from __future__ import annotations

import math
import os
import uuid
from collections import Counter
from collections.abc import Callable, Iterable, Iterator
from contextlib import contextmanager
from dataclasses import dataclass
from pathlib import Path

import duckdb
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from ledgerdock import Database
from ledgerdock.operators.skew import HOT_KEY_MIN_ROWS_SETTING
from ledgerdock.plans.expected import load_expected_sql

# These settings force small inputs through the code paths used for large datasets.
LARGE_DATA_SETTINGS = {
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.sql.adaptive.coalescePartitions.minPartitionSize": "1",
    HOT_KEY_MIN_ROWS_SETTING: "1",
}


def get_sample_data_dir(scale: str) -> str:
    """Return the directory of generated tables for a scale factor, such as sf0.01."""
    if "TEST_DATA_DIR" not in os.environ:
        raise RuntimeError(
            "set TEST_DATA_DIR to the folder that holds sf0.001, sf0.01 and sf0.1"
        )
    return str(Path(os.environ["TEST_DATA_DIR"]) / scale)


def as_multiset(rows: DataFrame | Iterable[tuple]) -> Counter:
    """Convert rows to a multiset for order-insensitive comparison."""
    rows = rows.collect() if isinstance(rows, DataFrame) else rows
    return Counter(
        tuple(tuple(v) if isinstance(v, list) else v for v in row) for row in rows
    )


def new_session_with_settings(
    spark: SparkSession, settings: dict[str, str]
) -> SparkSession:
    """Create a separate session with the given config overrides."""
    session = spark.newSession()
    for key, value in settings.items():
        session.conf.set(key, value)
    return session


def simulate_restart(database: Database) -> Database:
    """Reopen the database directory with no catalog entries, as a new application would."""
    return Database.at(database.spark, f"restarted_{uuid.uuid4().hex}", database.path)


@dataclass
class JobMetrics:
    """Metrics aggregated over a set of Spark jobs."""

    jobs: int = 0
    shuffled_rows: int = 0
    shuffled_bytes: int = 0
    written_rows: int = 0
    cpu_seconds: float = 0
    most_rows_shuffled_to_a_task: int = 0


@contextmanager
def work_of(spark: SparkSession) -> Iterator[JobMetrics]:
    """Collect metrics for all jobs that run within the block, in any thread."""
    context = spark.sparkContext._jsc.sc()
    metrics = JobMetrics()
    scheduler = context.dagScheduler()
    first_job_id = scheduler.nextJobId()
    first_stage_id = scheduler.nextStageId()
    yield metrics
    context.listenerBus().waitUntilEmpty()
    metrics.jobs = scheduler.nextJobId() - first_job_id
    for stage_id in range(first_stage_id, scheduler.nextStageId()):
        stage = context.statusStore().lastStageAttempt(stage_id)
        metrics.shuffled_rows += stage.shuffleWriteRecords()
        metrics.shuffled_bytes += stage.shuffleWriteBytes()
        metrics.written_rows += stage.outputRecords()
        metrics.cpu_seconds += stage.executorCpuTime() / 1e9
        if not stage.shuffleReadRecords():
            continue
        tasks = context.statusStore().taskList(
            stage_id, stage.attemptId(), stage.numTasks()
        )
        for index in range(tasks.size()):
            task_metrics = tasks.apply(index).taskMetrics()
            rows_read = (
                task_metrics.get().shuffleReadMetrics().recordsRead()
                if task_metrics.isDefined()
                else 0
            )
            metrics.most_rows_shuffled_to_a_task = max(
                metrics.most_rows_shuffled_to_a_task, rows_read
            )


def create_df(spark: SparkSession, schema: str, rows: Iterable[tuple]) -> DataFrame:
    """Create a DataFrame via Arrow so that reading it needs no Python workers."""
    spark_schema = StructType.fromDDL(schema)
    arrow_schema = to_arrow_schema(spark_schema)
    records = [dict(zip(spark_schema.names, row)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, arrow_schema), spark_schema
    )


def query_duckdb(sql: str, data_dir: str) -> tuple[list[str], list[tuple]]:
    """Query the Parquet tables in a directory with DuckDB and return column names and rows."""
    with duckdb.connect() as connection:
        for path in Path(data_dir).glob("*.parquet"):
            files = path / "*.parquet" if path.is_dir() else path
            connection.execute(
                f"CREATE VIEW {path.stem} AS FROM read_parquet('{files}')"
            )
        result = connection.sql(sql)
        return list(result.columns), result.fetchall()


def assert_matches_sql(spark: SparkSession, job: Callable, data_dir: str) -> None:
    """Run a job and assert that its columns and rows match those of its reference SQL."""
    result_df = job(spark, data_dir)
    expected_columns, expected_rows = query_duckdb(load_expected_sql(job), data_dir)
    assert result_df.columns == expected_columns
    assert_same_rows(result_df.collect(), expected_rows)


def assert_same_rows(actual: Iterable[tuple], expected: Iterable[tuple]) -> None:
    """Assert that rows match in any order, with a small relative tolerance for doubles only."""
    actual = as_multiset(actual)
    expected = as_multiset(expected)
    unexpected = sorted((actual - expected).elements(), key=_row_sort_key)
    missing = sorted((expected - actual).elements(), key=_row_sort_key)
    assert len(unexpected) == len(
        missing
    ), f"unexpected {unexpected[:3]}, missing {missing[:3]}"
    for actual_row, expected_row in zip(unexpected, missing):
        assert all(
            map(_is_close, actual_row, expected_row)
        ), f"got {actual_row}, expected {expected_row}"


def _row_sort_key(row: tuple) -> tuple:
    doubles = [value for value in row if isinstance(value, float)]
    return repr([None if isinstance(value, float) else value for value in row]), doubles


def _is_close(one: object, other: object) -> bool:
    if isinstance(one, float) and isinstance(other, float):
        return math.isclose(one, other, rel_tol=1e-12)
    return one == other

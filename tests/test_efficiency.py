"""Tests for query plan and scratch storage behavior that only matters on a cluster."""

from __future__ import annotations

import re
from types import SimpleNamespace

import pytest

from ledgerdock.analytics.audits import reconcile_with_ledger
from ledgerdock.errors import ConfigurationError
from ledgerdock.sizing import ROWS_PER_TASK_SETTING, repartition_small_input
from ledgerdock.sources.datasets import CSV_RECORDS
from ledgerdock.storage import (
    discard_intermediates,
    list_dir,
    materialize,
    get_shared_dir,
)
from tests.support import (
    LARGE_DATA_SETTINGS,
    as_multiset,
    get_sample_data_dir,
    new_session_with_settings,
    work_of,
)


@pytest.mark.parametrize("ids", [2_000, 4_000])
def test_reconciliation_rows_per_task_stay_bounded_as_ledger_grows(spark, ids):
    session = new_session_with_settings(
        spark, LARGE_DATA_SETTINGS | {ROWS_PER_TASK_SETTING: "200"}
    )
    # ID 0 is a hot key, with 1,000 extra rows across 100 distinct versions.
    ledger_df = session.range(-1_000, ids, numPartitions=4).selectExpr(
        "greatest(id, 0) AS transaction_id",
        "id % 100 AS customer_id",
        "DATE '2000-01-01' AS transaction_date",
        "1.00 AS amount",
    )
    with work_of(session) as metrics:
        report = as_multiset(
            reconcile_with_ledger(ledger_df.where("customer_id = 0"), ledger_df)
        )
    n_equal = ids // 100 - 1
    n_ledger_only = ids - n_equal - 1
    assert report == as_multiset(
        [
            ("different", 1, 11, 1_001, 11, 1_001),
            ("equal", n_equal, n_equal, n_equal, n_equal, n_equal),
            ("only_ledger", n_ledger_only, 0, n_ledger_only, 0, n_ledger_only),
        ]
    )
    assert metrics.most_rows_shuffled_to_a_task < 250


def test_repartitions_only_medium_sized_inputs(spark):
    tiny_df, medium_df = (
        CSV_RECORDS.read(spark, get_sample_data_dir(scale))
        for scale in ("sf0.001", "sf0.1")
    )
    huge_df = spark.range(10**12)
    assert (
        repartition_small_input(tiny_df) is tiny_df
        and repartition_small_input(huge_df) is huge_df
    )
    assert (
        spark.sparkContext.defaultParallelism == 1
        or repartition_small_input(medium_df) is not medium_df
    )


def test_materialize_writes_to_session_checkpoint_dir(spark):
    files = materialize(spark.range(3), "test").inputFiles()
    assert files and all(
        spark.conf.get("spark.checkpoint.dir") in path for path in files
    )


def test_discarding_intermediates_preserves_tables(spark, database):
    intermediate_df = materialize(spark.range(3), "test")
    table = database.store("t", intermediate_df)
    discard_intermediates(spark)
    assert not any(list_dir(spark, path) for path in intermediate_df.inputFiles())
    assert table.read().count() == 3


def test_checkpoint_dir_is_required_on_cluster():
    context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(ConfigurationError, match="spark.checkpoint.dir"):
        get_shared_dir(SimpleNamespace(conf={}, sparkContext=context))

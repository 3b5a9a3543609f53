"""Tests for intermediate storage, cache lifetime, concurrent execution and task sizing."""

from types import SimpleNamespace

import pytest

from tallyhouse.workspace import (
    TASK_BYTES,
    materialize,
    persisted,
    run_concurrently,
    get_shared_folder,
    small_tasks,
)


def test_materialize_writes_to_configured_checkpoint_dir(spark):
    materialized_df = materialize(spark.range(5), "numbers")
    assert materialized_df.count() == 5
    assert all(
        spark.conf.get("spark.checkpoint.dir") in path
        for path in materialized_df.inputFiles()
    )


def test_get_shared_folder_requires_checkpoint_dir_on_cluster():
    sc = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        get_shared_folder(SimpleNamespace(conf={}, sparkContext=sc))


def test_persisted_unpersists_on_exception(spark):
    df = spark.range(5)
    with pytest.raises(InterruptedError), persisted(df):
        assert df.storageLevel.useMemory
        raise InterruptedError
    assert not df.storageLevel.useMemory


def test_run_concurrently_preserves_order_and_inherits_local_properties(spark):
    sc = spark.sparkContext
    sc.setLocalProperty("owner", "caller")
    try:
        results = run_concurrently(
            spark, lambda n: (n, sc.getLocalProperty("owner")), range(12)
        )
    finally:
        sc.setLocalProperty("owner", None)
    assert results == [(n, "caller") for n in range(12)]


@pytest.mark.parametrize(
    ("own", "applied"), [("1GB", str(TASK_BYTES)), ("900k", "900k")]
)
def test_small_tasks_caps_partition_size_and_restores_conf_on_last_exit(
    spark, own, applied
):
    session = spark.newSession()
    conf_key = "spark.sql.files.maxPartitionBytes"
    session.conf.set(conf_key, own)
    original_conf = session.conf.getAll
    first_context = small_tasks(session)
    first_context.__enter__()
    with pytest.raises(InterruptedError), small_tasks(session):
        first_context.__exit__(None, None, None)
        assert session.conf.get(conf_key) == applied
        raise InterruptedError
    assert session.conf.getAll == original_conf

"""Tests for scratch data storage and handling of the caller's Spark session."""

from pathlib import Path
from types import SimpleNamespace

import pytest

from airtally import workspace
from airtally.session import run_concurrently, session_settings
from tests.builders import fail


def test_scratch_data_is_written_to_configured_checkpoint_dir(spark):
    checkpoint_dir = Path(spark.conf.get(workspace.CHECKPOINT_DIR_KEY))
    (file,) = workspace.written(spark.range(1, numPartitions=1)).inputFiles()
    assert file.startswith(checkpoint_dir.as_uri())
    existing_checkpoints = set(checkpoint_dir.glob("*/rdd-*"))
    workspace.checkpoint_dataframe(spark.range(1))
    assert set(checkpoint_dir.glob("*/rdd-*")) > existing_checkpoints


def test_scratch_tables_are_cleaned_up_after_failure(spark):
    checkpoint_dir = Path(spark.conf.get(workspace.CHECKPOINT_DIR_KEY))
    with pytest.raises(RuntimeError, match="made-up failure"), workspace.scratch_tables(
        spark, "trial"
    ) as write:
        assert write(spark.range(3)).count() == 3 and any(
            checkpoint_dir.glob("trial-*")
        )
        fail()
    assert not any(checkpoint_dir.glob("trial-*"))


def test_cluster_requires_shared_checkpoint_dir():
    spark_context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match=workspace.CHECKPOINT_DIR_KEY):
        workspace.get_checkpoint_dir(
            SimpleNamespace(sparkContext=spark_context, conf={})
        )


def test_session_settings_are_restored_after_failure(spark):
    overrides = {
        "spark.sql.shuffle.partitions": "77",
        "spark.sql.files.minPartitionNum": "77",
    }
    original_conf = spark.conf.getAll
    with pytest.raises(RuntimeError, match="made-up failure"), session_settings(
        spark, overrides
    ):
        fail()
    assert spark.conf.getAll == original_conf


def test_all_concurrent_steps_finish_before_failure_is_raised(spark):
    counts = []
    with pytest.raises(RuntimeError, match="made-up failure"):
        run_concurrently(spark, fail, lambda: counts.append(spark.range(3).count()))
    assert counts == [3]

"""Tests for the shared checkpoint directory and concurrent job execution."""

from pathlib import Path
from types import SimpleNamespace

import pytest

from paysentry.session import (
    truncate_lineage,
    new_workspace_path,
    get_checkpoint_dir,
    side_by_side,
)
from paysentry.sources.database import Database


def make_unconfigured_cluster_session():
    context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    return SimpleNamespace(sparkContext=context, conf={})


def test_checkpoints_and_workspaces_use_configured_directory(spark):
    checkpoint_dir = spark.conf.get("spark.checkpoint.dir")
    checkpointed_df = truncate_lineage(spark.range(3))
    assert new_workspace_path(spark, "job").startswith(checkpoint_dir)
    assert (
        any(Path(checkpoint_dir).glob("*/rdd-*/part-*"))
        and checkpointed_df.count() == 3
    )


def test_cluster_requires_explicit_checkpoint_dir_and_jdbc_url():
    with pytest.raises(ValueError, match="spark.checkpoint.dir"):
        get_checkpoint_dir(make_unconfigured_cluster_session())
    with pytest.raises(ValueError, match="spark.paysentry.jdbc.url"):
        Database.from_session(make_unconfigured_cluster_session())


def test_concurrent_jobs_finish_before_failure_is_raised(spark):
    counts = []
    with pytest.raises(ZeroDivisionError):
        side_by_side(
            spark, [lambda: 1 / 0, lambda: counts.append(spark.range(5).count())]
        )
    assert counts == [5]

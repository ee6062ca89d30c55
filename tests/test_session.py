"""Tests for resolving the shared scratch directory."""

from unittest.mock import Mock

import pytest

from lakewright.session import get_shared_scratch_dir


def session(master, configured_dir):
    """Return a mock SparkSession whose context has no checkpoint directory set yet."""
    checkpoint_dirs = [None]
    context = Mock(master=master, setCheckpointDir=checkpoint_dirs.append)
    context.getCheckpointDir = lambda: checkpoint_dirs[-1]
    return Mock(sparkContext=context, conf={"spark.checkpoint.dir": configured_dir})


def test_cluster_uses_configured_checkpoint_dir():
    assert (
        get_shared_scratch_dir(session("yarn", "hdfs:///scratch/")) == "hdfs:///scratch"
    )


def test_cluster_without_checkpoint_dir_raises():
    with pytest.raises(ValueError, match="spark.checkpoint.dir"):
        get_shared_scratch_dir(session("yarn", None))


def test_local_mode_reuses_temp_dir():
    local_session = session("local[2]", None)
    assert get_shared_scratch_dir(local_session) == get_shared_scratch_dir(
        local_session
    )

from contextlib import ExitStack
from pathlib import Path
from unittest.mock import Mock
from urllib.parse import urlparse

import pytest

from fareflow.session import tuned
from fareflow.workspace import materialize, scratch_folder, shared_folder


def make_mock_session(
    master: str, conf: dict[str, str], checkpoint_dir: str | None = None
) -> Mock:
    """Return a mock SparkSession that simulates running on a cluster."""
    session = Mock(conf=conf)
    session.sparkContext.master = master
    session.sparkContext.getCheckpointDir.return_value = checkpoint_dir
    return session


@pytest.mark.parametrize("folder_in_use", [None, "file:/tmp/elsewhere/1"])
def test_uses_configured_checkpoint_dir(folder_in_use):
    session = make_mock_session(
        "yarn", {"spark.checkpoint.dir": "hdfs:///shared"}, folder_in_use
    )
    shared_folder(session)
    session.sparkContext.setCheckpointDir.assert_called_once_with("hdfs:///shared")


def test_reuses_existing_checkpoint_dir_under_configured_path():
    session = make_mock_session(
        "yarn", {"spark.checkpoint.dir": "hdfs:///shared/"}, "hdfs://node:8020/shared/1"
    )
    assert shared_folder(session) == "hdfs://node:8020/shared/1"
    session.sparkContext.setCheckpointDir.assert_not_called()


@pytest.mark.parametrize("master", ["yarn", "local-cluster[2,1,1024]"])
def test_cluster_does_not_fall_back_to_local_checkpoint_dir(master):
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        shared_folder(make_mock_session(master, {}))


def test_scratch_folders_are_unique_and_on_shared_storage(spark):
    first_path = scratch_folder(spark, "work")
    second_path = scratch_folder(spark, "work")
    assert first_path != second_path
    assert first_path.startswith(shared_folder(spark))


def test_materialize_checkpoints_to_shared_storage(spark):
    checkpoint_dir = Path(urlparse(shared_folder(spark)).path)
    checkpoints_before = set(checkpoint_dir.glob("rdd-*"))
    df = materialize(spark.range(5))
    assert set(checkpoint_dir.glob("rdd-*")) - checkpoints_before
    assert df.count() == 5


def test_tuned_preserves_explicit_settings_and_restores_conf_on_error(spark):
    explicit_key = "spark.sql.shuffle.partitions"
    unset_key = "spark.sql.codegen.hugeMethodLimit"
    conf_before = spark.conf.getAll
    with pytest.raises(KeyError), tuned(
        spark, {explicit_key: "999", unset_key: "1234"}
    ):
        assert (spark.conf.get(explicit_key), spark.conf.get(unset_key)) == (
            conf_before[explicit_key],
            "1234",
        )
        raise KeyError
    assert spark.conf.getAll == conf_before


def test_tuned_setting_persists_until_last_overlapping_context_exits(spark):
    key = "spark.sql.codegen.hugeMethodLimit"
    other_session = spark.newSession()
    with ExitStack() as stack:
        with tuned(spark, {key: "1234"}), tuned(other_session, {key: "1234"}):
            stack.enter_context(tuned(spark, {key: "1234"}))
        assert (spark.conf.get(key, None), other_session.conf.get(key, None)) == (
            "1234",
            None,
        )
    assert spark.conf.get(key, None) is None

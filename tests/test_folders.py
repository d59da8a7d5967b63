"""Test that intermediate tables are written to storage shared by all executors."""

from types import SimpleNamespace

import pytest

from tickweave.folders import (
    OwnedFolderTracker,
    Workspace,
    materialize,
    get_shared_folder,
)


def test_materialize_writes_to_configured_checkpoint_dir(spark):
    files = materialize(spark.range(3), "numbers").inputFiles()
    assert files and all(
        spark.conf.get("spark.checkpoint.dir") in file for file in files
    )


@pytest.mark.parametrize(
    "master", ["yarn", "spark://cluster.invalid:7077", "local-cluster[2,1,1024]"]
)
def test_shared_folder_requires_checkpoint_dir_on_cluster(master):
    session = SimpleNamespace(
        conf={},
        sparkContext=SimpleNamespace(master=master, getCheckpointDir=lambda: None),
    )
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        get_shared_folder(session)


def test_reading_missing_path_returns_empty_dataframe(folder):
    df = (folder / "missing").read("coin string, price double")
    assert (df.dtypes, df.count()) == ([("coin", "string"), ("price", "double")], 0)


def test_workspace_cleanup_removes_only_its_own_tables(spark, folder):
    (folder / "other").touch()
    with Workspace(spark, "trial", folder) as workspace:
        assert workspace.save(spark.range(3)).count() == 3
    assert folder.names() == ["other"]


def test_folder_tracker_preserves_preexisting_files(folder):
    (folder / "old").touch()
    tracker = OwnedFolderTracker()
    with tracker.making_in(folder):
        (folder / "new" / "file").touch()
    assert not tracker.remove(folder)
    assert folder.names() == ["old"]

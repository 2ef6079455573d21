"""Test shared folder resolution and workspace overwrite semantics."""

from pathlib import Path
from unittest.mock import Mock

import pytest

from epitherm import storage
from epitherm.errors import JobError
from epitherm.session import run_concurrently
from epitherm.sources.schemas import INT, Table, struct
from epitherm.sources.workspace import Workspace
from tests.support import SimulatedCrash, assert_same_rows

YEARS_TABLE = Table("years", struct(year=INT, value=INT), "year")


def make_mock_session(master: str, shared_folder: str | None) -> Mock:
    session = Mock(conf={storage.SHARED_FOLDER_SETTING: shared_folder})
    sc = session.sparkContext
    sc.configure_mock(master=master, **{"getCheckpointDir.return_value": None})
    sc.setCheckpointDir.side_effect = lambda path: sc.getCheckpointDir.configure_mock(
        return_value=path
    )
    return session


def test_shared_folder_is_read_from_session_config():
    assert (
        storage.get_shared_folder(make_mock_session("yarn", "hdfs:///shared/"))
        == "hdfs:///shared"
    )


def test_shared_folder_defaults_to_temp_folder_only_in_local_mode():
    assert Path(storage.get_shared_folder(make_mock_session("local[2]", None))).is_dir()
    with pytest.raises(JobError, match=storage.SHARED_FOLDER_SETTING):
        storage.get_shared_folder(make_mock_session("yarn", None))


def test_default_workspaces_have_unique_roots(spark):
    first, second = Workspace(spark), Workspace(spark)
    assert first.root != second.root and first.root.startswith(
        storage.get_shared_folder(spark)
    )


@pytest.mark.parametrize("session_mode", ["static", "dynamic"])
def test_writes_ignore_session_partition_overwrite_mode(
    spark, output, settings, session_mode
):
    settings("spark.sql.sources.partitionOverwriteMode", session_mode)
    workspace = Workspace(spark, output)
    storage.write_text(spark, workspace.path("someone_elses.txt"))

    def make_df(*rows: tuple):
        return spark.createDataFrame(rows, YEARS_TABLE.schema)

    workspace.write(YEARS_TABLE, make_df((1, 1), (2, 1), (3, 1)))
    assert_same_rows(
        workspace.replace_partitions(YEARS_TABLE, make_df((2, 2)), partitions=[2, 3]),
        [(1, 1), (2, 2)],
    )
    assert_same_rows(workspace.write(YEARS_TABLE, make_df((4, 4))), [(4, 4)])
    assert Path(output, "someone_elses.txt").exists()


def test_concurrent_actions_preserve_order_and_propagate_properties_and_errors(spark):
    def fail():
        raise SimulatedCrash

    sc = spark.sparkContext
    sc.setLocalProperty("epitherm.test", "inherited")
    assert run_concurrently(
        spark, lambda: sc.getLocalProperty("epitherm.test"), lambda: 2
    ) == ["inherited", 2]
    with pytest.raises(SimulatedCrash):
        run_concurrently(spark, lambda: 1, fail)


def test_only_first_publish_to_a_path_succeeds(spark, output):
    folders = [storage.StagingFolder(spark, f"{output}/pending") for _ in range(2)]
    for writer_id, folder in enumerate(folders):
        storage.write_json(spark, f"{folder.path}/writer.json", writer_id)
    assert [folder.publish(f"{output}/log/entry") for folder in folders] == [
        True,
        False,
    ]
    assert storage.read_json(spark, f"{output}/log/entry/writer.json") == 0
    assert storage.list_names(spark, f"{output}/log/entry") == ["writer.json"]
    assert storage.list_names(spark, f"{output}/pending") == []

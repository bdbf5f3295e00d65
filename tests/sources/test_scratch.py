from unittest.mock import Mock

import pytest

from tallyhouse.sources.files import list_names, read_text_file, write_note
from tallyhouse.sources.scratch import (
    briefly_materialized,
    checkpoint,
    materialize,
    get_checkpoint_dir,
)
from tests.comparing import assert_rows
from tests.extracts import write_lines


def make_mock_session(master: str, checkpoint_dir: str | None) -> Mock:
    session = Mock()
    session.conf.get.return_value = checkpoint_dir
    session.sparkContext.master = master
    session.sparkContext.getCheckpointDir.return_value = None
    return session


def test_checkpoint_dir_is_required_on_cluster():
    assert (
        get_checkpoint_dir(make_mock_session("yarn", "hdfs:///checkpoints"))
        == "hdfs:///checkpoints"
    )
    assert get_checkpoint_dir(make_mock_session("local[2]", None))
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        get_checkpoint_dir(make_mock_session("yarn", None))


@pytest.mark.parametrize("keep", [checkpoint, materialize])
def test_materialized_rows_are_unaffected_by_source_changes(spark, tmp_path, keep):
    materialized_df = keep(
        spark.read.text(write_lines(tmp_path / "source.txt", "before"))
    )
    write_lines(tmp_path / "source.txt", "after!")
    assert_rows(materialized_df, [("before",)])


def test_briefly_materialized_deletes_files_on_exit(spark):
    with briefly_materialized(spark.range(3)) as df:
        scratch_dir = df.inputFiles()[0].rpartition("/")[0]
        assert df.count() == 3 and list_names(spark, scratch_dir)
    assert not list_names(spark, scratch_dir)


def test_write_note_does_not_overwrite_existing_file(spark, tmp_path):
    write_note(spark, f"{tmp_path}/note", "señal")
    with pytest.raises(FileExistsError):
        write_note(spark, f"{tmp_path}/note", "other")
    assert (
        list_names(spark, str(tmp_path)),
        read_text_file(spark, f"{tmp_path}/note"),
    ) == (["note"], "señal")

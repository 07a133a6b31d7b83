from unittest.mock import Mock

import pytest

from rainfare.session import session_settings
from rainfare.sources import batch_table
from rainfare.sources.batch_table import BatchTable
from rainfare.sources.folders import OutputDirectory, get_shared_dir
from rainfare.sources.tables import create_local_df
from tests.comparison import assert_same_rows


def _mock_session_without_checkpoint_dir(master: str) -> Mock:
    """Return a mock session, since the real test session has a checkpoint directory and cannot connect to a cluster."""
    return Mock(
        **{
            "conf.get.return_value": None,
            "sparkContext": Mock(master=master, getCheckpointDir=lambda: None),
        }
    )


@pytest.mark.parametrize("master", ["yarn", "local-cluster[2,1,1024]"])
def test_cluster_requires_checkpoint_dir(master):
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        get_shared_dir(_mock_session_without_checkpoint_dir(master))


def test_local_mode_falls_back_to_temp_checkpoint_dir():
    session = _mock_session_without_checkpoint_dir("local[2]")
    get_shared_dir(session)
    session.sparkContext.setCheckpointDir.assert_called_once()


def test_default_output_dirs_are_unique_and_under_checkpoint_dir(spark):
    first = OutputDirectory(spark).root
    second = OutputDirectory(spark).root
    assert first != second and first.startswith(spark.conf.get("spark.checkpoint.dir"))


def test_save_does_not_overwrite_unmanaged_directory(spark, tmp_path):
    (tmp_path / "model").mkdir()
    (tmp_path / "model/notes.txt").write_text("kept")
    with pytest.raises(FileExistsError):
        OutputDirectory(spark, str(tmp_path)).save("model", spark.range(1))
    assert (tmp_path / "model/notes.txt").read_text() == "kept"


def test_job_cannot_overwrite_or_reuse_table_owned_by_another_job(spark, tmp_path):
    owner, other = (
        OutputDirectory(spark, str(tmp_path), job) for job in ("first", "second")
    )
    owner.save("model", spark.range(3))
    for operation in (
        lambda: other.save("model", spark.range(1)),
        lambda: other.holds("model"),
    ):
        with pytest.raises(FileExistsError):
            operation()
    assert owner.load("model").count() == 3


def test_save_all_propagates_exceptions(spark):
    with pytest.raises(ZeroDivisionError):
        OutputDirectory(spark).save_all(
            good=lambda: spark.range(1), bad=lambda: spark.range(1 // 0)
        )


def test_batch_table_appends_upserts_and_overwrites_batches(spark):
    def make_df(*rows):
        return create_local_df(spark, rows, "key string, total int")

    table = BatchTable(
        OutputDirectory(spark), "totals", make_df().schema, keys=("key",)
    )
    assert table.latest().collect() == []
    table.write(make_df(("a", 1), ("b", 1)), 9)
    table.append(make_df(("a", 99)))
    table.write(make_df(("a", None), ("c", 3)), 10)
    assert table.rows().count() == 4
    assert_same_rows(table.latest(), [("a", None), ("b", 1), ("c", 3)])


def test_latest_skips_batches_before_last_snapshot(spark, monkeypatch):
    monkeypatch.setattr(batch_table, "SNAPSHOT_EVERY", 3)
    batches = [
        create_local_df(spark, [(key, i)], "key string, total int")
        for i, key in enumerate("abbcbbdb")
    ]
    table = BatchTable(
        OutputDirectory(spark), "totals", batches[0].schema, keys=("key",)
    )
    for batch_id in (0, 1, 2, 3, 4, 5, 6, 6, 7):
        table.write(batches[batch_id], batch_id)
    assert_same_rows(table.latest(), [("a", 0), ("b", 7), ("c", 3), ("d", 6)])
    assert {path.split("/")[-2] for path in table.latest().inputFiles()} == {
        "batch=6",
        "batch=7",
    }


def test_session_settings_are_restored_on_exit(spark):
    overrides = {
        "spark.sql.shuffle.partitions": "3",
        "spark.sql.files.maxRecordsPerFile": "5",
    }
    with session_settings(spark, overrides):
        assert spark.conf.get("spark.sql.shuffle.partitions") == "3"
    assert [spark.conf.get(key, None) for key in overrides] == ["8", None]

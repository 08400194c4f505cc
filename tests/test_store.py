"""Test atomic multi-table publishing and the location and cleanup of scratch directories."""

from pathlib import Path
from unittest.mock import Mock
from urllib.parse import urlparse

import pytest
from pyspark.sql import functions as F

from tablewarden import workspace
from tablewarden.sources.files import HadoopFolder
from tablewarden.sources.store import ConcurrentPublishError, Store
from tests.comparing import collect_sorted


def test_publish_replaces_appends_and_preserves_other_tables(spark, store):
    first = store.publish(
        {"a": spark.range(2), "b": spark.range(1), "c": spark.range(1)}, notes={"x": 1}
    )
    first.publish(
        {"a": spark.range(5, 6)}, append={"b": spark.range(7, 8)}, notes={"y": 2}
    )

    latest = Store.open(spark, store.folder)
    assert [collect_sorted(latest.read(name)) for name in "abc"] == [
        [(5,)],
        [(0,), (7,)],
        [(0,)],
    ]
    assert (latest.version, latest.notes) == (2, {"x": 1, "y": 2})
    assert collect_sorted(Store.open(spark, store.folder, version=1).read("a")) == [
        (0,),
        (1,),
    ]


def test_table_can_be_replaced_by_query_on_itself(spark, store):
    store = store.publish({"a": spark.range(3)})
    assert collect_sorted(
        store.publish({"a": store.read("a").where("id > 1")}).read("a")
    ) == [(2,)]


def test_staged_version_is_invisible_until_committed(spark, store):
    staged_version = store.stage({"a": spark.range(2)})
    assert "a" not in Store.open(spark, store.folder)
    staged_version.commit()
    assert Store.open(spark, store.folder).read("a").count() == 2


def test_failed_write_aborts_entire_publish(spark, store):
    store = store.publish({"good": spark.range(1)})
    failing_df = spark.range(1).select(
        F.raise_error("disk full").cast("int").alias("id")
    )
    with pytest.raises(Exception, match="disk full"):
        store.publish({"good": spark.range(9), "bad": failing_df})

    latest = Store.open(spark, store.folder)
    assert list(latest.tables) == ["good"]
    assert latest.read("good").count() == 1


def test_publish_from_stale_version_fails(spark, store):
    store.publish({"a": spark.range(1)})
    with pytest.raises(ConcurrentPublishError):
        store.publish({"a": spark.range(5)})
    assert Store.open(spark, store.folder).read("a").count() == 1


def test_append_rejects_schema_mismatch(spark, store):
    with pytest.raises(ValueError, match="cannot append"):
        store.publish({"a": spark.range(1)}).publish(
            append={"a": spark.range(1).toDF("other")}
        )


def test_open_returns_latest_version(spark, store):
    for version in range(1, 12):
        store = store.publish()
        assert Store.open(spark, store.folder).version == version


def test_scratch_folder_is_under_checkpoint_dir(spark):
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None)
        or spark.sparkContext.getCheckpointDir()
    )
    assert workspace.scratch_folder(spark, "x").startswith(checkpoint_dir)


def test_scratch_folder_requires_checkpoint_dir_on_cluster():
    mock_spark = Mock(
        **{
            "conf.get.return_value": None,
            "sparkContext.getCheckpointDir.return_value": None,
        }
    )
    mock_spark.sparkContext.master = "yarn"
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        workspace.scratch_folder(mock_spark, "x")


def test_short_lived_scratch_deletes_only_its_own_files(spark):
    retained_df = workspace.materialize(spark.range(3))
    with workspace.short_lived_scratch(spark):
        temp_file = Path(
            urlparse(workspace.materialize(spark.range(3)).inputFiles()[0]).path
        )
        assert temp_file.exists()
    assert not temp_file.exists()
    assert retained_df.count() == 3


def test_existing_folder_is_rejected_as_temp_dir(spark, tmp_path):
    with pytest.raises(FileExistsError), HadoopFolder(
        spark, str(tmp_path)
    ).made_for_block():
        pass
    assert tmp_path.exists()

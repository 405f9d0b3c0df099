"""Tests for atomic TableStore commits and use of the shared checkpoint directory."""

from pathlib import Path
from types import SimpleNamespace
from urllib.parse import urlparse

import pytest
from pyspark.sql.functions import col, floor, lit, nullif, raise_error

from entloom import runtime
from entloom.stores.table_store import (
    Append,
    CommitConflict,
    Replace,
    TableStore,
    save_tables,
)
from tests.support import rows_of


def ids(df) -> list[int]:
    return [value for (value,) in rows_of(df, "id")]


def test_failed_commit_leaves_all_tables_unchanged(spark, tmp_path):
    store = save_tables(tmp_path, {"note": "first"}, a=spark.range(2), b=spark.range(3))
    failing_df = spark.range(1).select(
        raise_error("disk on fire").cast("bigint").alias("id")
    )
    with pytest.raises(Exception, match="disk on fire"):
        store.commit(
            Replace("a", spark.range(9)), Replace("b", failing_df), note="second"
        )

    reopened = TableStore(spark, tmp_path)
    assert (
        ids(reopened.read("a")),
        ids(reopened.read("b")),
        reopened.state["note"],
    ) == ([0, 1], [0, 1, 2], "first")


def test_stale_writer_conflicts_until_refreshed(spark, tmp_path):
    first_writer = TableStore(spark, tmp_path)
    second_writer = TableStore(spark, tmp_path)
    first_writer.commit(Append("a", spark.range(1)))
    with pytest.raises(CommitConflict):
        second_writer.commit(Append("a", spark.range(5, 6)))
    second_writer.refresh()
    second_writer.commit(Append("a", spark.range(7, 8)))
    assert ids(TableStore(spark, tmp_path).read("a")) == [0, 7]


def test_partitions_are_read_and_replaced_independently(spark, tmp_path):
    store = TableStore(spark, tmp_path / "a folder [with] odd=name%")
    partition_expr = nullif(floor(col("id") / 10), lit(0))
    store.commit(Append("a", spark.range(0, 40, 5), partition_expr))
    snapshot_df = store.read("a")
    store.commit(
        Replace("a", spark.range(11, 12), partition_expr, partitions=["1", "2"])
    )

    assert store.partitions("a").keys() == {"none", "1", "3"}
    assert ids(store.read("a")) == [0, 5, 11, 30, 35]
    assert ids(store.read("a", ["3", "9"])) == [30, 35]
    assert ids(store.read("a", since=1)) == [11]
    assert ids(snapshot_df) == list(range(0, 40, 5))
    assert sorted(Path(folder).name for folder in store.unused_folders()) == [
        "part=1",
        "part=2",
    ]


def test_table_uses_schema_and_format_of_latest_write(spark, tmp_path):
    store = save_tables(tmp_path, a=spark.range(1))
    store.commit(Append("a", spark.range(1, 2).withColumn("new", lit(True))))
    assert rows_of(store.read("a")) == [(0, None), (1, True)]
    store.commit(Replace("a", spark.range(1).toDF("other"), file_format="orc"))
    assert (store.read("a").columns, rows_of(store.read("a"))) == (["other"], [(0,)])


def test_appends_are_readable_as_parquet_and_metadata_stays_bounded(spark, tmp_path):
    store = TableStore(spark, tmp_path)
    for commit in range(1, 123):
        writes = (
            [Append("a", spark.range(commit, commit + 1))]
            if commit in (3, 9, 10, 57, 100, 119, 121)
            else []
        )
        store.commit(*writes)
    assert (
        ids(store.read("a"))
        == ids(spark.read.parquet(f"{tmp_path}/commits/*/a"))
        == [3, 9, 10, 57, 100, 119, 121]
    )
    assert ids(store.read("a", since=9)) == [10, 57, 100, 119, 121]
    assert ids(store.read("a", since=100)) == [119, 121]
    assert store.partitions("a") == {"": [3, 121]} and not store.unused_folders()


def test_opens_latest_version_regardless_of_commit_count(spark, tmp_path):
    for version in range(20):
        store = TableStore(spark, tmp_path)
        assert (store.version, store.state.get("commits", 0)) == (version, version)
        store.commit(commits=version + 1)


def test_materialize_writes_to_configured_checkpoint_dir(spark):
    paths = runtime.materialize(spark.range(9)).inputFiles()
    assert paths and all(
        spark.conf.get(runtime.CHECKPOINT_DIR_CONF_KEY) in path for path in paths
    )


def test_temporary_steps_cleans_up_only_its_own_intermediate_tables(spark):
    def input_files_exist(df) -> bool:
        return all(Path(urlparse(path).path).exists() for path in df.inputFiles())

    before_df = runtime.materialize(spark.range(3))
    with runtime.temporary_steps(spark):
        temp_df = runtime.materialize(before_df)
        saved_df = save_tables(
            runtime.new_scratch_path(spark, "result"), a=temp_df
        ).read("a")
    after_df = runtime.materialize(before_df)
    assert [
        input_files_exist(df) for df in (before_df, temp_df, saved_df, after_df)
    ] == [True, False, True, True]


@pytest.mark.parametrize(
    "master",
    ["yarn", "spark://host:7077", "k8s://https://host:443", "local-cluster[2,1,1024]"],
)
def test_cluster_requires_configured_checkpoint_dir(master):
    context = SimpleNamespace(master=master, getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match=runtime.CHECKPOINT_DIR_CONF_KEY):
        runtime.get_shared_dir(SimpleNamespace(sparkContext=context, conf={}))

"""Tests for scratch paths and partition counts, using a mock SparkSession to simulate a cluster."""

from pathlib import Path
from unittest.mock import Mock

import pytest

from tillcast.session import (
    new_scratch_path,
    get_shared_dir,
    ship_package,
    shuffle_partitions,
    temporary_folder,
)


def session(master, cores=2, config=None):
    spark_context = Mock(
        master=master,
        defaultParallelism=cores,
        **{"getCheckpointDir.return_value": None}
    )
    return Mock(
        sparkContext=spark_context,
        conf=Mock(get=lambda key, default="200": (config or {}).get(key, default)),
    )


def test_scratch_paths_are_unique_and_under_checkpoint_dir():
    cluster_session = session(
        "yarn", config={"spark.checkpoint.dir": "hdfs:///shared/"}
    )
    paths = {new_scratch_path(cluster_session, "job") for _ in range(2)}
    assert len(paths) == 2
    assert all(path.startswith("hdfs:///shared/tillcast/job-") for path in paths)


@pytest.mark.parametrize("master", ["yarn", "local-cluster[2,1,1024]"])
def test_cluster_does_not_fall_back_to_local_dir(master):
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        get_shared_dir(session(master))


def test_small_cluster_uses_at_least_configured_shuffle_partitions():
    assert shuffle_partitions(session("local[2]")) == 2
    assert shuffle_partitions(session("yarn")) == 200
    assert shuffle_partitions(session("yarn", cores=8000)) == 8000
    assert (
        shuffle_partitions(
            session("yarn", config={"spark.sql.shuffle.partitions": "50"})
        )
        == 50
    )


def test_temporary_folder_is_removed_on_error_without_deleting_siblings(
    spark, tmp_path
):
    (tmp_path / "neighbour").touch()
    with pytest.raises(ZeroDivisionError), temporary_folder(
        spark, "work", inside=str(tmp_path)
    ) as temp_dir:
        Path(temp_dir, "file").touch()
        raise ZeroDivisionError
    assert [path.name for path in tmp_path.iterdir()] == ["neighbour"]


def test_ship_package_is_idempotent(spark):
    ship_package(spark)
    ship_package(spark)
    assert (
        sum(
            name.endswith(".zip") and "tillcast" in name
            for name in spark.sparkContext.listFiles
        )
        == 1
    )

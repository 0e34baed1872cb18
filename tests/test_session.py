"""Partition sizing for large inputs."""

from __future__ import annotations

import pytest

from orderflow.session import shared_folder, sizing_conf, workspace


def test_small_workload_keeps_the_floor():
    conf = sizing_conf(1 << 20)
    assert conf["spark.sql.shuffle.partitions"] == "200"
    assert conf["spark.sql.adaptive.coalescePartitions.initialPartitionNum"] == "200"


def test_partitions_cover_the_largest_shuffle():
    tb = 1 << 40
    conf = sizing_conf(10 * tb, partition_bytes=256 << 20)
    parts = int(conf["spark.sql.shuffle.partitions"])
    assert parts == 40960
    assert parts * (256 << 20) >= 10 * tb
    assert conf["spark.sql.adaptive.advisoryPartitionSizeInBytes"] == str(256 << 20)


def test_partial_partition_rounds_up():
    conf = sizing_conf(200 * 1000 + 1, partition_bytes=1000)
    assert conf["spark.sql.shuffle.partitions"] == "201"


def test_workspaces_lie_under_the_shared_folder_and_are_new(spark):
    first, second = workspace(spark, "job"), workspace(spark, "job")
    assert first != second
    assert first.startswith(spark.conf.get("spark.checkpoint.dir").rstrip("/") + "/")


def test_a_cluster_without_a_shared_folder_is_refused():
    class Cluster:
        class conf:
            get = staticmethod(lambda key, default: default)

        class sparkContext:
            master = "spark://host:7077"

    with pytest.raises(ValueError, match="spark.checkpoint.dir"):
        shared_folder(Cluster)

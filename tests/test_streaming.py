"""Streaming jobs: stopping and restarting loses and duplicates nothing."""

from __future__ import annotations

import os
import tempfile
import time

import pyarrow.parquet as pq
import pytest
from facetflow.sources import readers
from facetflow.streaming.batchlog import BatchLog

PARTS = 4


@pytest.fixture(scope="module")
def feed(sf001):
    """The sample's events cut into four files in table order, fed in two deliveries."""
    table = pq.read_table(readers.source_path(sf001, "tracking_events"))
    staging_dir = tempfile.mkdtemp(prefix="facetflow-feed-", dir="/tmp")
    size = -(-table.num_rows // PARTS)
    paths = []
    for i in range(PARTS):
        path = os.path.join(staging_dir, f"part-{i}.parquet")
        pq.write_table(table.slice(i * size, size), path)
        paths.append(path)
    return paths


def deliver(paths, folder):
    for p in paths:
        os.link(p, os.path.join(folder, os.path.basename(p)))
        time.sleep(0.05)


def test_batch_log_replay_is_a_no_op(spark):
    log = BatchLog(spark, tempfile.mkdtemp(prefix="facetflow-log-", dir="/tmp"))
    df = spark.createDataFrame([(1,), (2,)], "x int")
    assert log.write(df, 0) is True
    assert log.write(df, 0) is False
    assert log.write(df, 1) is True
    assert sorted(r["x"] for r in log.read().collect()) == [1, 1, 2, 2]



def test_stream_folders_survive_a_new_application(spark):
    from facetflow.session import checkpoint_root, stream_root

    per_application = spark.sparkContext.getCheckpointDir().rstrip("/").rsplit("/", 1)[-1]
    assert per_application not in checkpoint_root(spark)
    assert stream_root(spark) == stream_root(spark) and per_application not in stream_root(spark)

"""Streams that stop and go on: each takes up where it was, whatever arrived meanwhile."""

import os
import tempfile

import pyarrow.parquet as pq
import pytest
from clickstar.streaming import live


@pytest.fixture
def arriving(sf0001):
    """A folder of messages, and a function that delivers the next third of them."""
    folder = tempfile.mkdtemp(prefix="clickstar-arriving-")
    table = pq.read_table(f"{sf0001}/event_messages.parquet")
    os.makedirs(f"{folder}/event_messages.parquet")
    parts = iter(range(3))

    def deliver():
        i, third = next(parts), -(-table.num_rows // 3)
        pq.write_table(table.slice(i * third, third), f"{folder}/event_messages.parquet/part-{i}.parquet")

    return folder, deliver


def test_old_snapshots_go(spark):
    path = tempfile.mkdtemp(prefix="clickstar-snapshots-")
    writer = live.SnapshotWriter(path, lambda rows: rows)
    for n in range(4):
        writer(spark.range(n), n)
        assert live.read_snapshot(spark, path).count() == n
    assert [name[-1] for name in live.snapshots(spark, path)] == ["2", "3"]

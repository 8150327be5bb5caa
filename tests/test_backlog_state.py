"""How the state of a job that takes a whole table at once is divided."""

import os

import pytest

from bandwatch.plans import streams
from bandwatch.session import SPLIT_CONF


class Started(Exception):
    pass


def test_state_partitions_grow_with_the_table(spark, odd_dir, monkeypatch):
    def started(writer, session, partitions):
        raise Started(partitions)

    size = os.path.getsize(os.path.join(odd_dir, "sensor_records.parquet"))
    cores = spark.sparkContext.defaultParallelism
    monkeypatch.setattr(streams, "start", started)
    for part, expected in ((size, cores), (size // (3 * cores) + 1, 3 * cores)):
        monkeypatch.setattr(streams, "BACKLOG_BYTES", part)
        with pytest.raises(Started) as found:
            streams.closed_windows(spark, odd_dir)
        assert found.value.args == (expected,)


@pytest.mark.parametrize("query", [
    "alert_preview",
    "alert_stream",
    "closed_windows",
    "routed_alert_stream",
    "temperature_alerts",
])
def test_a_task_reads_a_bounded_part_of_the_table(spark, odd_dir, monkeypatch, query):
    def started(*args, **options):
        raise Started(spark.conf.get(SPLIT_CONF))

    for name in ("start", "start_alert_job", "start_preview"):
        monkeypatch.setattr(streams, name, started)
    before = spark.conf.get(SPLIT_CONF)
    with pytest.raises(Started) as found:
        getattr(streams, query)(spark, odd_dir)
    assert found.value.args == (str(streams.BACKLOG_BYTES),)
    assert spark.conf.get(SPLIT_CONF) == before

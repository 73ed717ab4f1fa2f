"""Tests for streaming jobs: exactly-once processing across restarts and updates from late data."""

from datetime import datetime, timedelta
from pathlib import Path

import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException

from tallyard.jobs import stream
from tallyard.session import session_options
from tallyard.sources.streams import read_stream, replay_table
from tallyard.streaming.base import TableStreamJob
from tallyard.streaming.stations import BusyIncidentStream
from tests.building import READINGS_SCHEMA, create_arrow_table, create_df
from tests.comparing import to_sorted_rows

NOON = datetime(2024, 3, 4, 12)
REVIEW_KEYS_SCHEMA = "user_id string, product_id string"


class FileStreamHarness:
    """Write Parquet files to a source directory and restart the streaming job after each one."""

    def __init__(self, spark, base_dir: Path, kind: str, schema: str, **options):
        self.spark = spark
        self.kind = kind
        self.schema = schema
        self.options = options
        self.arrivals = base_dir / "in"
        self.table = base_dir / "table"
        self.arrivals.mkdir()

    def catch_up(self) -> list[tuple]:
        job = stream.run(
            self.spark, self.kind, str(self.arrivals), str(self.table), **self.options
        )
        return to_sorted_rows(job.read())

    def deliver(self, *rows: tuple) -> list[tuple]:
        file_index = len(list(self.arrivals.iterdir()))
        pq.write_table(
            create_arrow_table(self.schema, rows),
            self.arrivals / f"{file_index}.parquet",
        )
        return self.catch_up()


@pytest.fixture(autouse=True)
def few_state_stores(spark):
    with session_options(spark, {"spark.sql.shuffle.partitions": "2"}):
        yield


@pytest.mark.parametrize("table_is_committed", [False, True])
def test_words_are_counted_exactly_once_after_mid_batch_failure(
    spark, tmp_path, monkeypatch, table_is_committed
):
    original_commit_batch = TableStreamJob.commit_batch

    def failing_commit_batch(job, batch_df, batch_id):
        if table_is_committed:
            original_commit_batch(job, batch_df, batch_id)
        raise InterruptedError

    harness = FileStreamHarness(spark, tmp_path, "word_counts", "line string")
    with monkeypatch.context() as patch, pytest.raises(StreamingQueryException):
        patch.setattr(TableStreamJob, "commit_batch", failing_commit_batch)
        harness.deliver(("one two two",))
    assert harness.deliver(("two three",)) == [("one", 1), ("three", 1), ("two", 3)]


def test_first_reviews_deduplicates_by_user_and_product(spark, tmp_path):
    harness = FileStreamHarness(spark, tmp_path, "first_reviews", REVIEW_KEYS_SCHEMA)
    assert harness.deliver(("U", "A"), ("U", "A"), ("", "A")) == [("U", "A")]
    assert harness.deliver(("U", "A"), ("U", "B")) == [("U", "A"), ("U", "B")]


def test_products_are_paired_across_batches(spark, tmp_path):
    harness = FileStreamHarness(spark, tmp_path, "product_pairs", REVIEW_KEYS_SCHEMA)
    assert harness.deliver(("U", "A"), ("U", "B"), ("V", "A")) == []
    assert harness.deliver(("U", "B"), ("V", "B")) == [("A", "B", 2)]


def test_report_removes_timeslot_that_is_no_longer_critical(spark, tmp_path):
    stations_path = str(tmp_path / "stations")
    create_df(
        spark, "station_id bigint, zone string", [(1, "A"), (2, "B")]
    ).write.parquet(stations_path)
    harness = FileStreamHarness(
        spark,
        tmp_path,
        "criticality_report",
        READINGS_SCHEMA,
        stations_path=stations_path,
    )

    non_critical_rows = [(1, "1", "5", NOON)] * 6
    null_row = (None, None, None, None)
    assert len(harness.deliver((1, "9", "0", NOON), (2, "9", "0", NOON), null_row)) == 3
    assert harness.deliver(*non_critical_rows, (None, "1", "5", None)) == [
        (2, "Mon", "12", 1.0, "B"),
        (None, None, None, 0.5, None),
    ]


def test_late_readings_retract_sliding_windows(spark, tmp_path):
    harness = FileStreamHarness(spark, tmp_path, "sliding_criticality", READINGS_SCHEMA)
    window_starts = [NOON - timedelta(hours=hours) for hours in (2, 1, 0)]
    assert harness.deliver((1, "9", "0", NOON)) == [
        (1, start, 1, 1, 1.0) for start in window_starts
    ]
    assert harness.deliver(*[(1, "1", "5", window_starts[1])] * 6) == [
        (1, NOON, 1, 1, 1.0)
    ]


def test_station_status_ignores_late_and_invalid_readings(spark, tmp_path):
    harness = FileStreamHarness(spark, tmp_path, "station_status", READINGS_SCHEMA)
    status = harness.deliver((1, "8", "1", NOON), (1, "9", "0", NOON))
    assert status == [(1, NOON, 9, 0, True)]
    hour = timedelta(hours=1)
    assert (
        harness.deliver((1, "1", "8", NOON - hour), (1, "0", "0", NOON + hour))
        == status
    )


def test_layer_compaction_preserves_station_status(spark, tmp_path, monkeypatch):
    monkeypatch.setattr("tallyard.sinks.layers.FOLD_FACTOR", 0)
    harness = FileStreamHarness(spark, tmp_path, "station_status", READINGS_SCHEMA)
    later_ts = NOON + timedelta(hours=1)
    harness.deliver((1, "8", "1", NOON), (2, "8", "1", NOON))
    harness.deliver((1, "9", "0", NOON), (2, "3", "6", later_ts))
    assert harness.deliver((3, "4", "5", NOON)) == [
        (1, NOON, 9, 0, True),
        (2, later_ts, 3, 6, False),
        (3, NOON, 4, 5, False),
    ]


def test_running_stream_merges_incidents_when_late_file_arrives(spark, tmp_path):
    harness = FileStreamHarness(spark, tmp_path, "busy_incidents", READINGS_SCHEMA)
    start_ts, middle_ts, end_ts = (NOON + timedelta(hours=hours) for hours in range(3))
    assert len(harness.deliver((1, "9", "0", start_ts), (1, "9", "0", end_ts))) == 2

    job = BusyIncidentStream(spark, str(harness.table))
    query = job.start(
        read_stream(spark, str(harness.arrivals), job.source_table), every_seconds=1
    )
    try:
        late_df = create_df(spark, READINGS_SCHEMA, [(1, "9", "0", middle_ts)])
        late_df.write.mode("append").parquet(str(harness.arrivals))
        query.processAllAvailable()
    finally:
        query.stop()
    assert to_sorted_rows(job.read()) == [(1, start_ts, end_ts, 3)]


def test_replay_table_emits_all_rows_in_multiple_batches(spark, small_tables):
    batch_sizes = []
    source_df = replay_table(spark, small_tables, "reviews")
    writer = source_df.writeStream.foreachBatch(
        lambda batch_df, _: batch_sizes.append(batch_df.count())
    )
    writer.trigger(availableNow=True).start().awaitTermination()
    assert len(batch_sizes) == 3
    assert (
        sum(batch_sizes) == pq.read_metadata(f"{small_tables}/reviews.parquet").num_rows
    )

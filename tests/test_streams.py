"""Test streams across micro-batches, restarts and replays. The invalid records are synthetic."""

from __future__ import annotations

import json
import random
from datetime import timedelta
from pathlib import Path

import pytest
from pyspark.errors import StreamingQueryException

from tests import expected, odd_tables, rules
from tests.support import (
    NOON,
    SimulatedCrash,
    assert_rows,
    data_files,
    write_record_file,
    make_df,
    record,
    run_duckdb,
    settings,
    stop_after_moves,
)
from tillhouse.plans.dead_letters import (
    read_unresolved_dead_letters,
    replay_dead_letters,
)
from tillhouse.sources.datasets import load_table
from tillhouse.sources.raw_zone import read_raw_lines
from tillhouse.sources.records import ENVELOPE_SCHEMA, read_records
from tillhouse.sql_files import read_package_sql
from tillhouse.streaming import buffers, monitors, redeliveries, refunds, sales
from tillhouse.streaming.ingest import ingest_batch, ingest_stream


class StreamHarness:
    """Write records to an input directory and restart the streaming query for each batch."""

    def __init__(self, spark, folder, lake):
        self.spark = spark
        self.folder = str(folder)
        self.lake = lake

    def records(self):
        return read_records(self.spark, self.folder, streaming=True)

    def run(self, start_query, *new_records):
        if new_records:
            write_record_file(self.folder, new_records)
        start_query(self.records(), self.lake, None).awaitTermination()

    def forget_last_commit(self):
        """Delete the latest checkpoint commit to simulate a crash just after the last write."""
        last_commit = max(Path(self.lake.state).glob("checkpoints/*/commits/[0-9]"))
        last_commit.unlink()
        last_commit.with_name(f".{last_commit.name}.crc").unlink(missing_ok=True)

    def run_in_batches(self, start_query, data_dir):
        """Process the records in random order over three batches, replaying the second."""
        rows = [tuple(row.values()) for row in expected.records(data_dir)]
        random.Random(1).shuffle(rows)
        self.run(start_query, *rows[0::3])
        self.run(start_query, *rows[1::3])
        self.forget_last_commit()
        self.run(start_query, *rows[2::3])


@pytest.fixture
def feed(spark, tmp_path, lake):
    return StreamHarness(spark, tmp_path / "drop", lake)


@pytest.fixture(scope="module")
def odd_dir(tmp_path_factory):
    return odd_tables.write_tables(tmp_path_factory.mktemp("streamed"), seed=11)


def raw_events(spark, lake):
    return sorted(
        json.loads(row.body)["n"] for row in read_raw_lines(spark, lake.raw).collect()
    )


def test_region_totals_are_independent_of_batching(spark, feed, lake, odd_dir):
    feed.run_in_batches(sales.track_region_totals, odd_dir)
    assert_rows(
        sales.region_totals(spark, lake).read(), expected.stream_region_totals(odd_dir)
    )


def test_hourly_sales_are_independent_of_batching(spark, feed, lake, odd_dir):
    feed.run_in_batches(sales.track_hourly_sales, odd_dir)
    hourly_sales = sales.hourly_sales(spark, lake).read().drop("sale_month")
    assert_rows(hourly_sales, expected.stream_hourly_sales(odd_dir))
    assert_rows(
        sales.untimed_records(spark, lake).read().select("record_id", "data"),
        [
            (row["record_id"], row["data"])
            for row, event in expected.parse_record_events(odd_dir, once=True)
            if not rules.parse_timestamp(event.get("event_time"))
        ],
    )


def test_latest_sales_are_independent_of_batching(spark, feed, lake, odd_dir):
    feed.run_in_batches(sales.track_latest_sales, odd_dir)
    assert_rows(sales.latest_sales(spark, lake), expected.stream_latest_sales(odd_dir))
    assert sales.compact_sale_versions(sales.sale_versions_table(spark, lake))
    assert_rows(
        sales.sale_versions_table(spark, lake).read(),
        expected.stream_latest_sales(odd_dir),
    )


def test_small_latest_sales_batch_has_low_write_amplification(spark, feed, lake):
    def run_batch(prefix, ids):
        feed.run(
            sales.track_latest_sales,
            *(record(f"{prefix}{n**3}", {"id": n**5}) for n in ids),
        )
        return dict(sales.sale_versions_table(spark, lake).listing().collect())

    before = run_batch("a", range(10_000))
    after = run_batch("b", range(0, 10_000, 50))
    assert before.keys() < after.keys() and sum(after.values()) < 1.04 * sum(
        before.values()
    )
    assert not sales.compact_sale_versions(sales.sale_versions_table(spark, lake))


def test_late_record_scans_only_its_own_hour_partition(spark, feed, lake):
    oldest, middle, latest = (
        record(str(n), {}, NOON - timedelta(hours=n)) for n in (9, 5, 0)
    )
    feed.run(redeliveries.drop_redeliveries, oldest, middle, latest)
    table = redeliveries.unique_records(spark, lake)
    # Corrupt the middle hour's partition so that scanning it would fail the batch.
    next(Path(table.path).glob("*T07/*.parquet")).write_bytes(b"unreadable")
    feed.run(redeliveries.drop_redeliveries, oldest, latest, record("new", {}))
    assert table.read().filter("arrival_hour != '2025-12-30T07'").count() == 3


def test_refund_join_distributes_hot_key_across_tasks(spark):
    records = spark.range(4000).selectExpr(
        "string(id) AS record_id",
        "'hot' AS id",
        "if(id < 20, 'hot', NULL) AS ref_id",
        "1 AS sales",
        "TIMESTAMP_NTZ'2025-12-30 12:00:00' AS arrival_ts",
        "'2025-12-30T12' AS arrival_hour",
    )
    pairs = refunds.match_refunds(records, records).selectExpr(
        "spark_partition_id() AS task"
    )
    rows_per_task = [row["count"] for row in pairs.groupBy("task").count().collect()]
    assert sum(rows_per_task) == 20 * 3999 and max(rows_per_task) < 0.4 * sum(
        rows_per_task
    )


def test_single_consumer_can_archive_processed_files(spark, feed, lake, tmp_path):
    with settings(spark, {"spark.sql.streaming.fileSource.cleaner.numThreads": "0"}):
        for index in range(3):
            write_record_file(feed.folder, [record(str(index), {"n": index})])
        records = read_records(
            spark, feed.folder, True, "parquet", 1, f"{tmp_path}/finished"
        )
        ingest_stream(records, lake, None).awaitTermination()
    assert raw_events(spark, lake) == [0, 1, 2]
    assert (len(data_files(feed.folder)), len(data_files(tmp_path / "finished"))) == (
        1,
        2,
    )


def test_refund_matches_are_independent_of_batching(spark, feed, lake, odd_dir):
    feed.run_in_batches(refunds.track_refunds, odd_dir)
    assert_rows(
        refunds.refund_matches(spark, lake), expected.stream_refund_matches(odd_dir)
    )


def test_redeliveries_are_deduplicated_across_restarts(spark, feed, lake, odd_dir):
    feed.run_in_batches(redeliveries.drop_redeliveries, odd_dir)
    assert_rows(
        redeliveries.unique_records(spark, lake).read().drop("arrival_hour"),
        [
            (*row.values(), rules.result(row["data"]))
            for row in expected.records(odd_dir, once=True)
        ],
    )


def test_alerts_are_independent_of_batching(spark, feed, lake, odd_dir):
    feed.run_in_batches(monitors.watch_failures, odd_dir)
    alerts = monitors.failure_alerts(spark, lake).read()
    actual = alerts.select(
        "producer", "window_start", "record_count", "failed_count", "failure_rate"
    )
    assert_rows(actual, expected.stream_failure_alerts(odd_dir))


def test_sessions_are_independent_of_batching(spark, feed, lake, odd_dir):
    feed.run_in_batches(monitors.watch_activity, odd_dir)
    _, expected_rows = run_duckdb(
        read_package_sql(monitors, "stream_producer_sessions"), odd_dir
    )
    assert_rows(monitors.producer_sessions(spark, lake), expected_rows)


def test_key_warnings_are_independent_of_batching(spark, feed, lake, odd_dir):
    catalog = load_table(spark, odd_dir, "catalog_columns")
    feed.run_in_batches(
        lambda records, *args: monitors.watch_keys(records, catalog, *args), odd_dir
    )
    warnings = monitors.unregistered_keys(spark, lake).read()
    assert_rows(warnings, expected.stream_unregistered_keys(odd_dir))


def test_alert_is_retracted_when_late_records_lower_failure_rate(spark, feed, lake):
    alerts = monitors.failure_alerts(spark, lake)
    feed.run(
        monitors.watch_failures, *[record("bad", None)] * 3, *[record("good", {})] * 12
    )
    assert [row.failure_rate for row in alerts.read().collect()] == [0.2] * 4
    feed.run(monitors.watch_failures, record("late", {}))
    assert alerts.read().count() == 0


def test_ingest_runs_on_trigger_interval_and_reports_each_batch(spark, feed, lake):
    reports = []
    query = ingest_stream(
        feed.records(), lake, 0.2, lambda _, counts: reports.append(counts)
    )
    try:
        for batch in ([record("a", {"N": 1}), record("b", " ")], [record("c", "{")]):
            write_record_file(feed.folder, batch)
            query.processAllAvailable()
    finally:
        query.stop()
    assert [list(counts.values()) for counts in reports] == [[1, 1, 0], [0, 0, 1]]
    assert raw_events(spark, lake) == [1]
    assert_rows(
        read_unresolved_dead_letters(spark, lake), [(*record("c", "{"), "bad_json")]
    )


@pytest.mark.parametrize("moves", [0, 2, 5])
def test_ingest_recovers_after_crash(spark, feed, lake, monkeypatch, moves):
    feed.run(ingest_stream, record("a", {"n": 1}), record("x", "{"))
    late_record = record("c", {"n": 3}, NOON - timedelta(days=400))
    with stop_after_moves(monkeypatch, moves), pytest.raises(StreamingQueryException):
        feed.run(ingest_stream, record("b", {"n": 2}), late_record, record("y", "["))
    feed.run(ingest_stream)
    feed.forget_last_commit()
    feed.run(ingest_stream)
    assert raw_events(spark, lake) == [1, 2, 3]
    assert_rows(
        read_unresolved_dead_letters(spark, lake).select("record_id"), [("x",), ("y",)]
    )


def test_objects_are_flushed_by_time_or_size(spark, feed, lake):
    burst = [
        record(str(n), {"n": n}, NOON + timedelta(seconds=n % 60))
        for n in range(100, 400)
    ]
    next_minute = NOON + timedelta(seconds=60)
    later_records = [record("next", {"n": 1}, next_minute)]
    later_records += [
        record("long", {"n": 2, "note": "x" * 200}, NOON + timedelta(hours=1))
    ]
    feed.run(
        lambda *args: buffers.deliver_buffers(*args, max_bytes=110),
        *burst,
        *later_records,
    )
    assert raw_events(spark, lake) == [1, 2, *range(100, 400)]

    objects = buffers.delivery_log(spark, lake).read().collect()
    sizes = sorted(Path(lake.raw, file).stat().st_size for file in data_files(lake.raw))
    assert sizes == sorted(row.size_bytes for row in objects)
    for row in objects:
        assert row.last_arrival - row.first_arrival < timedelta(seconds=60)
        assert row.size_bytes <= 110 or row.record_count == 1
        assert (row.flush_reason == "size") == (row.size_bytes >= 110)
    assert sum(row.flush_reason == "time" for row in objects) <= 3


@pytest.mark.parametrize("moves", [1, 5, 9])
def test_dead_letter_replay_is_idempotent(spark, lake, monkeypatch, moves):
    array_record = record("packed", [{"N": 1}, {"N": 2}])
    ingest_batch(
        make_df(
            spark, [array_record, array_record, record("lost", "{")], ENVELOPE_SCHEMA
        ),
        lake,
    )
    with stop_after_moves(monkeypatch, moves - 1), pytest.raises(SimulatedCrash):
        replay_dead_letters(spark, lake)
    replay_dead_letters(spark, lake)
    ingest_batch(
        make_df(spark, [array_record, record("more", [{"n": 3}])], ENVELOPE_SCHEMA),
        lake,
    )
    assert [replay_dead_letters(spark, lake) for _ in range(2)] == [1, 0]
    assert raw_events(spark, lake) == [1, 2, 3]
    assert all(file.startswith("2025/12/30/12/") for file in data_files(lake.raw))
    assert_rows(
        read_unresolved_dead_letters(spark, lake).select("record_id"), [("lost",)]
    )

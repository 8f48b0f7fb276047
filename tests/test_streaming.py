"""Streaming results match batch results regardless of input order, batching and restarts."""

import functools
import time
from concurrent.futures import ThreadPoolExecutor
from datetime import timedelta
from itertools import count

import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql.streaming import DataStreamWriter

from celldrift.plans.shared_sql import TIMED_FRAMES
from celldrift.rules import RestRules
from celldrift.sources import sinks
from celldrift.streaming import feeds, sessions, signals, tables_sql, vehicles
from celldrift.streaming.runner import StreamOptions
from tests.compare import assert_same_table, list_data_files, collect_sorted, run_sql
from tests.rows import (
    NOON,
    PACK_MODELS,
    as_raw,
    make_cell_history,
    make_frame,
    write_tables,
)

ONE_FILE_PER_BATCH = StreamOptions(files_per_batch=1)

STREAMS = {
    feeds.stream_record_ingest: ("frame_records", tables_sql.RECORD_OUTCOMES),
    sessions.stream_rest_sessions: ("frames", tables_sql.REST_SESSIONS),
    signals.stream_pack_voltage_alarm: ("frames", tables_sql.LIVE_PACK_ALARMS),
    signals.stream_temp_feature_daily: ("raw_frames", tables_sql.LIVE_TEMP_FEATURES),
    signals.stream_current_steps: ("frames", tables_sql.LIVE_CURRENT_STEPS),
    vehicles.stream_latest_vehicle_state: ("frames", tables_sql.VEHICLE_STATE),
    vehicles.stream_suspect_watchlist: ("soc_history", tables_sql.WATCHLIST),
}

KEYED_TABLES = {
    sessions.stream_rest_sessions: "rest_sessions",
    signals.stream_pack_voltage_alarm: "live_pack_alarms",
    signals.stream_temp_feature_daily: "live_temp_features",
    signals.stream_current_steps: "live_current_steps",
    vehicles.stream_latest_vehicle_state: "vehicle_state",
    vehicles.stream_suspect_watchlist: "watchlist",
}


@pytest.fixture
def deliver(spark, tmp_path):
    """Append one file per list of rows to a table, then resume a stream from its checkpoint."""
    part_ids = count()
    data_dir = write_tables(tmp_path, pack_models=PACK_MODELS)

    def run(job, table, *batches, options=ONE_FILE_PER_BATCH):
        for rows in batches:
            write_tables(tmp_path, part=str(next(part_ids)), **{table: rows})
        return job(spark, data_dir, f"{data_dir}/out", options=options)

    return run


@pytest.fixture
def deliver_with_a_stop(deliver, odd_tables, monkeypatch):
    """Stream a table in three overlapping batches, failing once before the second is committed."""
    original_foreach_batch = DataStreamWriter.foreachBatch

    def foreach_batch_with_failure(writer, handler):
        def process_then_fail(batch_df, batch_id):
            handler(batch_df, batch_id)
            if batch_id == 1:
                raise ConnectionError("stopped by the test")

        return original_foreach_batch(writer, process_then_fail)

    def run(job, table):
        first, second, third = (odd_tables[table][start::3] for start in range(3))
        with monkeypatch.context() as patch:
            patch.setattr(DataStreamWriter, "foreachBatch", foreach_batch_with_failure)
            with pytest.raises(StreamingQueryException, match="stopped by the test"):
                deliver(job, table, first, second)
        return deliver(job, table, third + first[:50])

    return run


@pytest.mark.parametrize("job", STREAMS, ids=lambda job: job.__name__)
def test_out_of_order_and_replayed_batches_match_batch_result(
    job, deliver_with_a_stop, tmp_path
):
    table, reference_sql = STREAMS[job]
    result_df = deliver_with_a_stop(job, table)
    assert_same_table(result_df, run_sql(tmp_path, reference_sql))
    if job in KEYED_TABLES:
        parquet_df = result_df.sparkSession.read.parquet(
            f"{tmp_path}/out/{KEYED_TABLES[job]}"
        )
        assert_same_table(parquet_df.select(result_df.columns), result_df)


def test_dedup_emits_each_reading_exactly_once(deliver_with_a_stop, tmp_path):
    deduped_df = deliver_with_a_stop(feeds.stream_dedup_sleeping, "frames")
    reading_columns = ", ".join(deduped_df.columns[:-1])
    groups = run_sql(
        tmp_path,
        f"""SELECT {reading_columns}, list(rowkey) AS rowkeys FROM ({TIMED_FRAMES})
            WHERE delay_days = 0 GROUP BY ALL""",
    ).to_pylist()
    emitted_by_rowkey = {row.rowkey: row[:-1] for row in deduped_df.collect()}
    assert deduped_df.count() == len(groups)
    for group in groups:
        [rowkey] = emitted_by_rowkey.keys() & group.pop("rowkeys")
        assert emitted_by_rowkey[rowkey] == tuple(group.values())


def test_later_frames_retract_alarm(deliver):
    job = signals.stream_pack_voltage_alarm
    undervoltage_frames = [
        make_frame("A", second, vol_units=[2400] * 96) for second in range(10)
    ]
    assert collect_sorted(
        deliver(job, "frames", undervoltage_frames), "alarm", "day_frames"
    ) == [("under", 10)]
    assert (
        deliver(
            job, "frames", [make_frame("A", second) for second in range(20, 31)]
        ).count()
        == 0
    )


def test_late_frame_merges_sessions_across_midnight(deliver):
    midnight = NOON + timedelta(hours=12)

    def deliver_and_collect_sessions(seconds):
        frames = [make_frame("A", second, midnight) for second in seconds]
        sessions_df = deliver(sessions.stream_rest_sessions, "frames", frames)
        return collect_sorted(
            sessions_df.selectExpr(
                f"start_s - {midnight.timestamp():.0f}", "frame_count"
            )
        )

    assert deliver_and_collect_sessions(
        [-50, -40, -30, -20, -15, 5, 10, 20, 30, 40]
    ) == [(-50, 5), (5, 5)]
    assert deliver_and_collect_sessions([-5]) == [(-50, 11)]
    assert deliver_and_collect_sessions([50]) == [(-50, 12)]


def test_inactive_vehicle_expires_from_watchlist(deliver):
    job = vehicles.stream_suspect_watchlist
    assert (
        deliver(job, "soc_history", make_cell_history("A", [12.0], ages=[43])).count()
        == 1
    )
    assert deliver(job, "soc_history", make_cell_history("B", [None])).count() == 0


def test_late_frame_merges_multi_day_sessions(deliver):
    job = functools.partial(
        sessions.stream_rest_sessions, rules=RestRules(gap_s=7 * 3600)
    )
    hours = [hour for hour in range(-120, 121, 6) if hour]
    frames_with_gap = [
        make_frame("A", 3600 * hour) for hour in [-131, -130, *hours, 130, 131]
    ]
    assert deliver(job, "frames", frames_with_gap).count() == 4
    merged_df = deliver(job, "frames", [make_frame("A", 0)])
    assert [
        frame_count
        for _, frame_count in collect_sorted(merged_df, "start_s", "frame_count")
    ] == [2, 41, 2]


def test_arbitrarily_late_frame_is_counted(deliver):
    job = signals.stream_temp_feature_daily
    deliver(
        job,
        "raw_frames",
        map(as_raw, [make_frame("A", 0), make_frame("B", 0, NOON + timedelta(90))]),
    )
    features_df = deliver(
        job, "raw_frames", [as_raw(make_frame("A", 99, pt="20250706"))]
    )
    assert set(collect_sorted(features_df, "vin", "num")) == {("A", 2), ("B", 1)}


@pytest.mark.parametrize(
    "job",
    [signals.stream_pack_voltage_alarm, vehicles.stream_latest_vehicle_state],
    ids=["alarms", "states"],
)
def test_single_vehicle_batch_reads_and_rewrites_only_its_bucket(
    spark, deliver, tmp_path, monkeypatch, job
):
    def make_undervoltage_frames(vins, seconds):
        return [
            make_frame(vin, second, vol_units=[2400] * 96)
            for vin in vins
            for second in seconds
        ]

    path = f"{tmp_path}/out/{KEYED_TABLES[job]}"
    read_dirs = set()
    original_read = sinks.read_parquet

    def spy(session, schema, folders, **options):
        read_dirs.update(folder.rsplit("/", 1)[1] for folder in folders)
        return original_read(session, schema, folders, **options)

    deliver(job, "frames", make_undervoltage_frames("ABCDEFGH", range(10)))
    initial_files = list_data_files(path)
    monkeypatch.setattr(sinks, "read_parquet", spy)
    result_df = deliver(job, "frames", make_undervoltage_frames("A", [10]))
    assert (
        assert_same_table(spark.read.parquet(path).select(result_df.columns), result_df)
        == 8
    )
    rewritten_buckets = {
        file.parent.name for file in initial_files ^ list_data_files(path)
    }
    assert (
        len(rewritten_buckets) == 1 < len(initial_files)
        and read_dirs - {KEYED_TABLES[job]} == rewritten_buckets
    )


def test_running_stream_picks_up_new_files(spark, deliver, tmp_path):
    interval_options = StreamOptions(interval="100 milliseconds")
    staging_dir = write_tables(
        tmp_path / "later", frames=[make_frame("A", 0), make_frame("A", 10)]
    )
    with ThreadPoolExecutor(1) as pool:
        job = feeds.stream_dedup_sleeping
        future = pool.submit(
            deliver, job, "frames", [make_frame("A", 0)], options=interval_options
        )
        while not (spark.streams.active or future.done()):
            time.sleep(0.1)
        for query in spark.streams.active:
            try:
                query.processAllAvailable()
                [file] = list_data_files(staging_dir)
                (tmp_path / "frames.parquet" / "part-later.parquet").hardlink_to(file)
                query.processAllAvailable()
            finally:
                query.stop()
    assert future.result().count() == 2
    assert not (tmp_path / "out" / "fresh_frames.checkpoint" / "state").exists()

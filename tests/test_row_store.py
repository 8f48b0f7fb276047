"""Row store reads match a full scan and skip files that hold no matching records."""

from datetime import timedelta
from random import Random

import pyarrow.parquet as pq
import pytest

from celldrift.plans import ingest, loading, resistance
from celldrift.plans.ingest_sql import ROWKEY_SCAN
from celldrift.plans.loading_sql import ROW_STORE_INVENTORY
from celldrift.plans.resistance_sql import RESISTANCE_FEATURE_DAILY
from celldrift.sources.landing import LoadLog
from celldrift.sources.schemas import TABLE_SCHEMAS
from celldrift.stores import row_store
from celldrift.stores.row_store import RowStore
from tests.compare import assert_same_table, list_data_files, collect_sorted, run_sql
from tests.rows import NOON, make_rowkey, write_tables

FLEET = [f"TESTVEHICLE{number:06d}" for number in range(0, 6000, 20)]
VIN_HOUR_BY_ROWKEY = {
    make_rowkey(vin, NOON + timedelta(hours=hour)): (vin, hour)
    for vin in [*FLEET, "A", "BA"]
    for hour in range(0, 60, 4)
}
# Synthetic row keys: four that do not parse as a VIN and timestamp, and three unusual ones that do.
EDGE_CASE_KEYS = [
    "",
    "SYPXC0",
    "ABCsypxc0",
    "ABCSYPXC\n",
    "é车 000000",
    "a\nZZZZZZ",
    " ASYPXC0",
]


@pytest.fixture(scope="module")
def folder(spark, tmp_path_factory) -> str:
    records = [{"rowkey": key, "json_text": f"é{key}"} for key in VIN_HOUR_BY_ROWKEY]
    records += [{"rowkey": key, "json_text": None} for key in EDGE_CASE_KEYS]
    Random(0).shuffle(records)
    data_dir = write_tables(tmp_path_factory.mktemp("records"), frame_records=records)
    loading.row_store_build(spark, data_dir, data_dir, records_per_file=100)
    return data_dir


@pytest.fixture(scope="module")
def store(spark, folder) -> RowStore:
    return RowStore.open(spark, f"{folder}/row_store")


def format_timestamp(hour: int | None) -> str | None:
    return None if hour is None else f"{NOON + timedelta(hours=hour):%Y-%m-%d %H:%M:%S}"


def test_load_is_idempotent_and_retains_malformed_keys(spark, folder):
    files_before = list_data_files(folder)
    inventory_df = loading.row_store_build(spark, folder, folder)
    assert_same_table(inventory_df, run_sql(folder, ROW_STORE_INVENTORY))
    assert list_data_files(folder) == files_before
    assert collect_sorted(inventory_df.filter("key_day IS NULL"), "record_count") == [
        (4,)
    ]


def test_files_are_sorted_by_key_and_index_records_their_ranges(store):
    index = store.index().collect()
    assert len(index) == len(list_data_files(f"{store.path}/records")) > 40
    for entry in index:
        keys = (
            pq.ParquetFile(f"{store.path}/records/{entry.file}")
            .read()["rowkey"]
            .to_pylist()
        )
        assert keys == sorted(keys) and len(keys) == entry.record_count <= 100
        assert (entry.first_key, entry.last_key) == (keys[0], keys[-1])
        if entry.key_day:
            seconds = [int(key[-6:], 36) for key in keys]
            assert (entry.first_s, entry.last_s) == (min(seconds), max(seconds))


@pytest.mark.parametrize(
    ("vins", "start", "stop"),
    [
        (None, 12, 36),
        ([FLEET[7].lower(), "a"], None, None),
        (FLEET[::50], 4, 16),
        (
            [f"TESTVEHICLE{n:06d}" for n in range(5260) if n % 20 or n % 1000 == 0],
            36,
            10**6,
        ),
        (FLEET, -6, -1),
        ([], -(10**6), None),
    ],
    ids=[
        "a day",
        "two vins",
        "vins and hours",
        "5,000 vins",
        "before all frames",
        "nobody",
    ],
)
def test_read_skips_files_without_matching_records(store, vins, start, stop):
    requested_vins = None if vins is None else {vin.upper() for vin in vins}
    expected_keys = {
        key
        for key, (vin, hour) in VIN_HOUR_BY_ROWKEY.items()
        if (requested_vins is None or vin in requested_vins)
        and (start or 0) <= hour < (stop or 99)
    }
    records_df = store.read(vins, format_timestamp(start), format_timestamp(stop))
    assert collect_sorted(records_df) == [
        (key, f"é{key}") for key in sorted(expected_keys)
    ]
    files = list_data_files(f"{store.path}/records")
    matching_files = [
        f
        for f in files
        if expected_keys & {*pq.ParquetFile(f).read()["rowkey"].to_pylist()}
    ]
    assert len(records_df.inputFiles()) == len(matching_files) < len(files) / 2


def test_time_range_between_consecutive_frames_is_empty(store):
    assert store.read(FLEET, format_timestamp(1), format_timestamp(4)).count() == 0


def test_load_is_visible_only_after_commit(spark, tmp_path, monkeypatch):
    def make_records_df(keys):
        return spark.createDataFrame(
            [(key, "{}") for key in keys], TABLE_SCHEMAS["frame_records"]
        )

    keys = list(VIN_HOUR_BY_ROWKEY)
    store = RowStore(spark, str(tmp_path))
    with pytest.raises(FileNotFoundError):
        RowStore.open(spark, str(tmp_path))
    store.load(make_records_df([]))
    store.load(make_records_df(keys[:20] * 2))
    with monkeypatch.context() as patch:
        patch.setattr(LoadLog, "record", lambda log, load: None)
        store.load(make_records_df(keys[10:60]))
    assert store.read().count() == store.read(FLEET).count() == 20
    store.load(make_records_df(keys[10:40]))
    assert collect_sorted(store.read(), "rowkey") == [
        (key,) for key in sorted(keys[:40])
    ]


def test_compaction_writes_disjoint_files_without_breaking_in_flight_reads(
    spark, tmp_path
):
    keys = sorted(key for key, (_, hour) in VIN_HOUR_BY_ROWKEY.items() if hour < 12)
    next_day_keys = [key for key, (_, hour) in VIN_HOUR_BY_ROWKEY.items() if hour == 12]
    store = RowStore(spark, str(tmp_path))
    for batch in [keys[0::4] + next_day_keys, keys[1::4], keys[2::4], keys[3::4]]:
        store.load(
            spark.createDataFrame(zip(batch, batch), TABLE_SCHEMAS["frame_records"]),
            500,
        )
    pre_compaction_df = store.read()
    single_vin = [FLEET[9]]
    assert len(store.read(single_vin, stop_time=format_timestamp(12)).inputFiles()) == 3

    store.compact(records_per_file=500)
    assert store.retired_files().count() == 4
    assert len(store.read(single_vin, stop_time=format_timestamp(12)).inputFiles()) == 1
    ranges = collect_sorted(
        store.index().filter(f"key_day = '{NOON:%F}'"), "first_key", "last_key"
    )
    assert all(prev[1] < curr[0] for prev, curr in zip(ranges, ranges[1:]))
    expected = [(key, key) for key in sorted(keys + next_day_keys)]
    assert collect_sorted(store.read()) == collect_sorted(pre_compaction_df) == expected


def test_index_compaction_still_tracks_retired_files(spark, tmp_path, monkeypatch):
    def load_record(hour: int) -> str:
        key = make_rowkey(FLEET[0], NOON + timedelta(hours=hour))
        store.load(spark.createDataFrame([(key, "{}")], TABLE_SCHEMAS["frame_records"]))
        return key

    monkeypatch.setattr(row_store, "INDEX_PARTS", 3)
    store = RowStore(spark, str(tmp_path))
    _, retained_key = load_record(0), load_record(24)
    old_index_df = store.index()
    store.expire(NOON.date() + timedelta(1))
    new_key = load_record(48)
    assert {file.split("/")[-2] for file in store.index().inputFiles()} == {
        "up_to=3",
        "load=4",
    }
    assert collect_sorted(store.read(FLEET), "rowkey") == [(retained_key,), (new_key,)]
    assert store.retired_files().count() == 1 and old_index_df.count() == 2


def test_days_expire_without_rewrite_and_are_not_reloaded(spark, folder, tmp_path):
    def build_and_get_days(**options):
        inventory_df = loading.row_store_build(spark, folder, str(tmp_path), **options)
        return {row.key_day for row in inventory_df.collect()}

    all_days = build_and_get_days()
    cutoff = NOON.date() + timedelta(1)
    files_before = set(tmp_path.rglob("key_day=*/*.parquet"))
    retained_days = {day for day in all_days if day is None or day >= cutoff}
    assert (
        build_and_get_days(first_kept=cutoff)
        == build_and_get_days(first_kept=cutoff)
        == retained_days
        < all_days
    )
    assert set(tmp_path.rglob("key_day=*/*.parquet")) == files_before


def test_jobs_reading_from_row_store_match_reference_sql(spark, odd_dir, tmp_path):
    loading.row_store_build(spark, odd_dir, str(tmp_path), records_per_file=50)
    store_dir = f"{tmp_path}/row_store"
    assert_same_table(
        ingest.rowkey_scan(spark, odd_dir, store_dir), run_sql(odd_dir, ROWKEY_SCAN)
    )
    features_df = resistance.resistance_feature_daily(
        spark, odd_dir, vins=FLEET, store_dir=store_dir
    )
    expected = run_sql(
        odd_dir, f"FROM ({RESISTANCE_FEATURE_DAILY}) WHERE vin = '{FLEET[0]}'"
    )
    assert assert_same_table(features_df, expected) == 2

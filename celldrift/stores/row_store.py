"""Raw record storage with a file index for pruning reads by vehicle and time.

Rowkeys are prefixed by vehicle, so a time filter cannot be pushed down to a key-ordered table.
Here each file holds one day and one key range, sorted by key. An index has one row per file with
its key range, its time range and the key span of each vehicle in it. A read joins the requested
ranges against the index and opens only the matching files.

The index is also the store's manifest. Compaction and expiry *retire* files with tombstone entries,
so they take effect immediately without breaking in-flight reads. Deleting retired files is left to
the store's owner. Each load writes its own index part. The parts are periodically merged into one,
sorted by time, so that read cost does not grow with the number of loads.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_list,
    collect_set,
    concat,
    count,
    expr,
    inline,
    isnull,
    lit,
    lpad,
    size,
    sort_array,
    substring,
    substring_index,
    upper,
)

from celldrift.functions.rowkeys import (
    TIME_DIGITS,
    VIN_LENGTH,
    time_suffix,
    vehicle_prefix,
)
from celldrift.functions.times import SECONDS_PER_DAY, Day, as_date, to_epoch_seconds
from celldrift.operators import rowscan
from celldrift.operators.joins import lookup_join, create_vin_df
from celldrift.sources.landing import LoadLog
from celldrift.sources.schemas import TABLE_SCHEMAS
from celldrift.sources.sinks import isolated_writer, read_parquet

RECORDS_PER_FILE = 1_000_000
LOADS_PER_DAY = 3
INDEX_PARTS = 16

# An entry with only ``file`` set is a tombstone that retires that file.
_INDEX_COLUMNS = """
    file string, key_day date, record_count long, first_key string, last_key string,
    first_s long, last_s long, spans array<struct<first_key: string, last_key: string>>"""

# Exclusive upper bound on the epoch seconds that a rowkey can encode.
_MAX_KEY_EPOCH_S = 36**TIME_DIGITS


def with_key_parts(records: DataFrame) -> DataFrame:
    """Add ``key_s``, ``key_day`` and ``key_vin`` parsed from the rowkey; null if malformed."""
    suffix = f"right(rowkey, {TIME_DIGITS})"
    prefix_len = f"length(rowkey) - {TIME_DIGITS}"
    is_well_formed = f"{prefix_len} > 0 AND {suffix} NOT RLIKE '[^0-9A-Z]'"
    epoch_expr = f"if({is_well_formed}, bigint(conv({suffix}, 36, 10)), NULL)"
    return records.selectExpr("*", f"{epoch_expr} AS key_s").selectExpr(
        "*",
        f"date_from_unix_date(key_s DIV {SECONDS_PER_DAY}) AS key_day",
        f"if(key_s IS NULL, NULL, reverse(left(rowkey, {prefix_len}))) AS key_vin",
    )


def _build_file_index(records: DataFrame) -> DataFrame:
    """Compute ``_INDEX_COLUMNS`` for stored records. File paths start at the load directory."""
    keys = records.selectExpr(
        "rowkey", "substring_index(_metadata.file_path, '/', -3) AS file"
    )
    spans = (
        with_key_parts(keys)
        .groupBy("file", "key_day", substring("rowkey", 1, VIN_LENGTH))
        .agg(
            count("*").alias("records"),
            expr("struct(min(rowkey) AS first_key, max(rowkey) AS last_key) AS span"),
            F.min("key_s").alias("first_s"),
            F.max("key_s").alias("last_s"),
        )
    )
    return spans.groupBy("file", "key_day").agg(
        F.sum("records").alias("record_count"),
        F.min("span.first_key").alias("first_key"),
        F.max("span.last_key").alias("last_key"),
        F.min("first_s").alias("first_s"),
        F.max("last_s").alias("last_s"),
        sort_array(collect_list("span")).alias("spans"),
    )


class RowStore:
    """A directory-backed record store. Loads are append-only and become visible atomically."""

    def __init__(self, spark: SparkSession, path: str) -> None:
        self.spark, self.path = spark, path
        self.log = LoadLog(spark, f"{path}/loads")

    @classmethod
    def open(cls, spark: SparkSession, path: str) -> RowStore:
        """Open an existing store. Raise if it has no loads, so a wrong path does not look empty."""
        store = cls(spark, path)
        if not store.log.last():
            raise FileNotFoundError(f"{path} holds no row store.")
        return store

    def index(self) -> DataFrame:
        """Return one row per active file: key range, time range and per-vehicle key ``spans``."""
        return self._entries().join(self.retired_files(), "file", "left_anti")

    def retired_files(self) -> DataFrame:
        """Return each tombstoned ``file`` under ``records``. New reads never open these."""
        return self._entries().filter(isnull("record_count")).select("file")

    def load(
        self, records: DataFrame, records_per_file: int = RECORDS_PER_FILE
    ) -> None:
        """Append the records that are not yet in the store, deduplicated by rowkey."""
        if self.log.last():
            days = (
                with_key_parts(records).select(col("key_day").alias("day")).distinct()
            )
            files = self.index().join(days, expr("key_day <=> day"), "left_semi")
            new_keys = records.select("rowkey").subtract(
                self._read(files).select("rowkey")
            )
            if new_keys.isEmpty():
                return
            records = lookup_join(records, new_keys, "rowkey", "left_semi")
        self._commit(records, self.index().limit(0), records_per_file)

    def compact(self, records_per_file: int = RECORDS_PER_FILE) -> None:
        """Compact the files of each day that is spread over more than ``LOADS_PER_DAY`` loads.

        Key ranges are disjoint within a load but overlap across loads, so a vehicle-day may span
        one file per load. A load that holds the majority of a day's records is not rewritten.
        """
        day_window = Window.partitionBy("key_day")
        load_dir = substring_index("file", "/", 1)
        record_count = F.sum("record_count")
        is_fragmented = size(collect_set(load_dir).over(day_window)) > LOADS_PER_DAY
        is_small_load = 2 * record_count.over(
            Window.partitionBy("key_day", load_dir)
        ) <= record_count.over(day_window)
        fragments = (
            self.index()
            .withColumn("merges", is_fragmented & is_small_load)
            .filter("merges")
        )
        if not fragments.isEmpty():
            self._commit(self._read(fragments), fragments, records_per_file)

    def expire(self, first_kept: Day) -> None:
        """Retire days before ``first_kept`` without opening data files. Malformed keys are kept."""
        if not (
            expired := self.index().filter(col("key_day") < as_date(first_kept))
        ).isEmpty():
            self._commit(self._scan([]), expired, RECORDS_PER_FILE)

    def _commit(
        self, records: DataFrame, retired_files: DataFrame, records_per_file: int
    ) -> None:
        """Append ``records`` and tombstone ``retired_files`` in a single load."""
        load_id = self.log.last() + 1
        dated_df = with_key_parts(records).select("rowkey", "json_text", "key_day")
        sort_cols = ["key_day", "rowkey"]
        load_dir = f"{self.path}/records/load={load_id}"
        sorted_df = (
            dated_df.repartitionByRange(*sort_cols)
            .dropDuplicates(sort_cols)
            .sortWithinPartitions(sort_cols)
        )
        writer = isolated_writer(sorted_df).options(
            maxRecordsPerFile=records_per_file, partitionOverwriteMode="static"
        )
        writer.parquet(load_dir, mode="overwrite", partitionBy="key_day")
        new_entries = _build_file_index(self._scan([load_dir]))
        entries = new_entries.unionByName(
            retired_files.select("file"), allowMissingColumns=True
        )
        entries.write.parquet(f"{self.path}/index/load={load_id}", mode="overwrite")
        self.log.record(load_id)
        if load_id - self.log.last("merged") >= INDEX_PARTS:
            self._merge_index(load_id)

    def _merge_index(self, load_id: int) -> None:
        """Merge the index up to ``load_id`` into one part. Retired files keep only a tombstone."""
        entries = self.index().unionByName(
            self.retired_files(), allowMissingColumns=True
        )
        sorted_entries = entries.orderBy("key_day", "first_key", "file")
        sorted_entries.write.parquet(
            f"{self.path}/index/up_to={load_id}", mode="overwrite"
        )
        self.log.record(load_id, "merged")

    def read(
        self,
        vins: Sequence[str] | DataFrame | None = None,
        start_time: str | None = None,
        stop_time: str | None = None,
    ) -> DataFrame:
        """Read the records in ``[start_time, stop_time)`` for the given vehicles, or for all.

        ``vins`` is a list or a DataFrame with a ``vin`` column, matched case-insensitively.
        Malformed keys have no vehicle or time, so only an unfiltered read returns them.
        """
        if vins is None and start_time is None and stop_time is None:
            return self._read(self.index())
        start_s = max(to_epoch_seconds(start_time), 0) if start_time else 0
        stop_s = to_epoch_seconds(stop_time) if stop_time else _MAX_KEY_EPOCH_S
        files = self.index().filter(f"first_s < {stop_s} AND last_s >= {start_s}")
        time_filter = f"key_s >= {start_s} AND key_s < {stop_s}"
        if vins is None:
            return (
                with_key_parts(self._read(files))
                .filter(time_filter)
                .select("rowkey", "json_text")
            )

        vin_df = (
            vins if isinstance(vins, DataFrame) else create_vin_df(self.spark, vins)
        )
        stop_suffix = (
            time_suffix(lit(stop_s))
            if stop_s < _MAX_KEY_EPOCH_S
            else lit("~" * TIME_DIGITS)
        )
        start_key, stop_key = (
            concat(vehicle_prefix("vin"), lpad(suffix, TIME_DIGITS, "0"))
            for suffix in (time_suffix(lit(start_s)), stop_suffix)
        )
        ranges = vin_df.select(
            "vin", start_key.alias("start_key"), stop_key.alias("stop_key")
        )
        candidates = with_key_parts(self._read_ranges(files, ranges)).filter(
            time_filter
        )
        requested_vins = vin_df.select(upper("vin").alias("key_vin"))
        matches = lookup_join(
            candidates, requested_vins, "key_vin", "left_semi", spread_by="rowkey"
        )
        return matches.select("rowkey", "json_text")

    def scan(self, requests: DataFrame) -> DataFrame:
        """Run :func:`~celldrift.operators.rowscan.scan_ranges` on files that overlap a request."""
        candidates = self._read_ranges(self.index(), rowscan.with_key_ranges(requests))
        return rowscan.scan_ranges(candidates, requests)

    def _read_ranges(self, files: DataFrame, ranges: DataFrame) -> DataFrame:
        return self._read(
            rowscan.filter_spans_by_ranges(
                files.select("file", inline("spans")), ranges
            )
        )

    def _read(self, files: DataFrame) -> DataFrame:
        """Read the given files. Paths are collected to the driver, where Spark plans every scan."""
        names = sorted(row.file for row in files.select("file").distinct().collect())
        return self._scan([f"{self.path}/records/{name}" for name in names])

    def _scan(self, paths: list[str]) -> DataFrame:
        schema = TABLE_SCHEMAS["frame_records"]
        return read_parquet(self.spark, schema, paths, recursiveFileLookup=True)

    def _entries(self) -> DataFrame:
        last_merged_id = self.log.last("merged")
        parts = [f"up_to={last_merged_id}"] if last_merged_id else []
        parts += [
            f"load={load_id + 1}" for load_id in range(last_merged_id, self.log.last())
        ]
        return read_parquet(
            self.spark, _INDEX_COLUMNS, [f"{self.path}/index/{p}" for p in parts]
        )

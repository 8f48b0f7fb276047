"""Catalog tables whose daily partitions can be replaced, compacted and expired during reads.

Overwriting a partition deletes its files before moving the new ones in, so a concurrent reader sees
partial data or fails. Here every write of a day creates a new *version*: a partition of the managed
table ``<name>_versions``. The table that readers query owns no files. Each of its partitions points
to one version's directory, and a single catalog update switches it to the next version.

Files are removed only by dropping partitions of these two tables; paths are never deleted directly.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterable, Iterator, Mapping, Sequence
from contextlib import contextmanager
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr, lit, struct

from celldrift.functions.times import Day, as_partition
from celldrift.sources import metastore
from celldrift.sources.catalog import CatalogTable, build_table_ddl
from celldrift.sources.layout import CompactionPolicy
from celldrift.sources.sinks import use_small_tasks
from celldrift.sources.storage import checkpoint
from celldrift.sources.tables import is_real_day

_STATE, _FILLED = "celldrift.live", "filled"


@dataclass(frozen=True)
class MaintenancePolicy(CompactionPolicy):
    """Compaction policy that retains ``kept_versions`` previous versions for in-flight readers.

    A read fails if it outlasts more version switches than that, or if the partition expires. It
    never mixes rows from different versions.
    """

    kept_versions: int = 2


def _filter_days(df: DataFrame, days: Iterable[str]) -> DataFrame:
    return df.filter(
        f"pt IN ({', '.join([*map(metastore.quoted_text, days)] or ['NULL'])})"
    )


def _collect_days(df: DataFrame) -> set[str]:
    return {row.pt for row in df.select("pt").distinct().collect()}


class LiveTable:
    """A table partitioned by ``pt`` that retains the latest ``keep_days`` days, or all if unset.

    A missing table is created with the schema of ``template_df``. Only one job may write at a time.
    Every operation can be retried after an interruption.
    """

    def __init__(
        self,
        template_df: DataFrame,
        database: str,
        name: str,
        keep_days: int | None = None,
        upkeep: MaintenancePolicy = MaintenancePolicy(),
    ) -> None:
        if keep_days is not None and keep_days < 1:
            raise ValueError("A live table must keep at least one day.")
        self.spark = template_df.sparkSession
        self.keep_days = keep_days
        self.upkeep = upkeep
        self.name = metastore.quote_table_name(database, name)
        self.versions_name = metastore.quote_table_name(database, f"{name}_versions")
        self._state = metastore.ensure_managed_table(
            self.spark, self.name, build_table_ddl(template_df, "pt"), _STATE
        )
        versions_ddl = build_table_ddl(
            template_df.withColumn("version", lit(0)), "version", "pt"
        )
        metastore.ensure_managed_table(
            self.spark, self.versions_name, versions_ddl, _STATE
        )

    def read(self) -> DataFrame:
        """Read the full table by its catalog name, as any other reader would."""
        return self.spark.read.table(self.name)

    def days(self) -> set[str]:
        """Return the ``pt`` partition values, using only catalog metadata."""
        return {
            partition["pt"]
            for partition in metastore.list_partitions(self.spark, self.name)
        }

    def fill_once(self, df: DataFrame) -> None:
        """Run the initial load from ``df``, unless it has already completed."""
        if self._state != _FILLED:
            self.replace(df)
            metastore.set_property(self.spark, self.name, _STATE, _FILLED)
            self._state = _FILLED

    def replace(self, df: DataFrame, *group_cols: str) -> None:
        """Replace stored rows that match ``df`` on ``pt`` and ``group_cols``, then apply retention.

        Matching is null-safe. Days that would expire immediately are not written. ``df`` is
        evaluated more than once.
        """
        live_days = self.days()
        incoming_days = _collect_days(df)
        days = incoming_days & self._kept(live_days | incoming_days)
        if group_cols and days & live_days:
            group_key = struct("pt", *group_cols).alias("group")
            existing_df = _filter_days(self.read(), days).select("*", group_key)
            unmatched_df = existing_df.join(
                df.select(group_key).distinct(), "group", "left_anti"
            )
            df = df.unionByName(unmatched_df.drop("group"))
        self._publish(_filter_days(df, days).hint("rebalance", "pt"), days)
        self.expire()

    def replace_run(self, df: DataFrame, day: Day) -> DataFrame:
        """Overwrite one day with ``df``, even if it is empty, and return that day's stored rows."""
        pt = as_partition(day)
        if is_real_day(day):
            with self._new_versions({pt}) as versions:
                CatalogTable(self.spark, self.versions_name).replace_run(
                    df, day, version=versions[pt]
                )
            self.expire()
        return _filter_days(self.read(), [pt])

    def roll_back(self, day: Day) -> None:
        """Roll a day back to the version before the live one, without moving any data.

        The abandoned version remains available to in-flight readers until the day is next written.
        """
        pt = as_partition(day)
        live_version = self._live_version(pt)
        if not (
            older_versions := [
                version for version in self._versions()[pt] if version < live_version
            ]
        ):
            raise ValueError(f"{self.name} has no earlier version of {pt}.")
        self._switch({pt: max(older_versions)}, {pt: live_version})

    def append_missing(self, df: DataFrame, keys: Sequence[str]) -> None:
        """Append rows whose keys are not yet in their partition, then compact fragmented days."""
        live_days, days = self.days(), _collect_days(df)
        self._publish(
            _filter_days(df, days - live_days).hint("rebalance", "pt"), days - live_days
        )
        if live_versions := {pt: self._live_version(pt) for pt in days & live_days}:
            existing_df = _filter_days(self.read(), live_versions)
            missing_df = checkpoint(
                _filter_days(df, live_versions).join(
                    existing_df, ["pt", *keys], "left_anti"
                )
            )
            self._insert(
                missing_df.hint("rebalance", "pt"), live_versions, overwrite=False
            )
            self.spark.catalog.refreshTable(self.name)
            self.compact(live_versions)

    def compact(self, days: Iterable[str]) -> None:
        """Rewrite each given day that has too many files as a new version of target-sized files."""
        for pt in days:
            location = metastore.get_location(self.spark, self.name, pt=pt)
            if num_files := self.upkeep.merged_count(self.spark, location):
                self._publish(
                    _filter_days(self.read(), [pt]).repartition(num_files), {pt}
                )

    def expire(self) -> None:
        """Drop days beyond ``keep_days`` and all their versions, leaving other files untouched."""
        live_days = self.days()
        retained_days = self._kept(live_days)
        self._drop(self.name, [{"pt": pt} for pt in live_days - retained_days])
        self._drop_versions(
            {
                pt: versions
                for pt, versions in self._versions().items()
                if pt not in retained_days
            }
        )

    def _kept(self, days: set[str]) -> set[str]:
        return set(sorted(days, reverse=True)[: self.keep_days])

    def _versions(self) -> dict[str, list[int]]:
        """Return all stored versions of each day, including those that are not live."""
        versions = defaultdict(list)
        for partition in metastore.list_partitions(self.spark, self.versions_name):
            versions[partition["pt"]].append(int(partition["version"]))
        return versions

    def _live_version(self, pt: str) -> int:
        location = metastore.get_location(self.spark, self.name, pt=pt)
        return int(location.split("/")[-2].removeprefix("version="))

    def _publish(self, df: DataFrame, days: set[str]) -> None:
        """Write ``df`` as new versions of the given days and switch readers to them."""
        if days:
            with self._new_versions(days) as versions:
                self._insert(df, versions, overwrite=True)

    @contextmanager
    def _new_versions(self, days: set[str]) -> Iterator[dict[str, int]]:
        """Yield the next version number for each day, and publish them if the block succeeds."""
        stored_versions = self._versions()
        live_versions = {pt: self._live_version(pt) for pt in days & self.days()}
        new_versions = {pt: max(stored_versions[pt], default=0) + 1 for pt in days}
        yield new_versions
        self._switch(new_versions, live_versions)
        # Versions newer than the previously live one are leftovers from an interrupted run.
        published = {
            pt: sorted(
                (v for v in stored_versions[pt] if v <= live_versions.get(pt, 0))
            )
            for pt in days
        }
        retained = {pt: published[pt][::-1][: self.upkeep.kept_versions] for pt in days}
        self._drop_versions(
            {pt: set(stored_versions[pt]) - set(retained[pt]) for pt in days}
        )

    def _insert(
        self, df: DataFrame, versions: Mapping[str, int], overwrite: bool
    ) -> None:
        map_args = ", ".join(
            f"{metastore.quoted_text(pt)}, {v}" for pt, v in versions.items()
        )
        versioned_df = df.withColumn("version", expr(f"map({map_args})[pt]"))
        table = CatalogTable(self.spark, self.versions_name)
        with use_small_tasks(self.spark):
            (table.replace_partitions if overwrite else table.append)(versioned_df)

    def _switch(
        self, new_versions: Mapping[str, int], live_versions: Mapping[str, int]
    ) -> None:
        root = metastore.get_location(self.spark, self.versions_name)
        add_clauses = []
        for pt, version in new_versions.items():
            partition_spec = metastore.partition_clause(pt=pt)
            location = (
                f"LOCATION {metastore.quoted_text(f'{root}/version={version}/pt={pt}')}"
            )
            if pt in live_versions:
                self.spark.sql(
                    f"ALTER TABLE {self.name} {partition_spec} SET {location}"
                )
            else:
                add_clauses.append(f"{partition_spec} {location}")
        if add_clauses:
            self.spark.sql(f"ALTER TABLE {self.name} ADD {' '.join(add_clauses)}")

    def _drop_versions(self, versions_by_day: Mapping[str, Iterable[int]]) -> None:
        partitions = [
            {"version": v, "pt": pt}
            for pt, versions in versions_by_day.items()
            for v in versions
        ]
        self._drop(self.versions_name, partitions)

    def _drop(self, table: str, partitions: list[dict]) -> None:
        if clauses := [metastore.partition_clause(**values) for values in partitions]:
            self.spark.sql(f"ALTER TABLE {table} DROP {', '.join(clauses)}")

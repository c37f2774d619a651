"""A Parquet table that supports upserts by key and stays readable if a write is interrupted."""

import uuid
from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, lit, max_by, pmod, struct

from corater.plans.branches import union
from corater.plans.scratch import shuffle_cleanup
from corater.sources import files

MARKER = "_COMMITTED"
PARTS_SETTING = "spark.sql.shuffle.partitions"
# Number of live versions that triggers compaction of the most recent ones.
MAX_VERSIONS = 8


class Version(NamedTuple):
    """A committed directory that covers versions ``since`` through ``number``."""

    path: str
    number: int
    since: int
    n_parts: int
    batch: str


class KeyedTable:
    """A merge-on-read table with one row per key, stored as a snapshot followed by deltas.

    Every write goes to a new directory that becomes visible only once its commit marker exists, so
    an interrupted write leaves the table unchanged. Rows are hash-partitioned on the first key
    column, using the shuffle partition count at table creation, and a lookup reads only the
    partitions it needs. Compaction is size-tiered, so the snapshot is not rewritten until the deltas
    reach a comparable size. Only one writer at a time is supported. It deletes obsolete directories
    that it wrote itself; those from earlier runs are left in place.

    A table that is only written with ``replace`` may hold multiple rows per key.
    """

    def __init__(
        self, spark: SparkSession, path: str, schema: str, keys: Sequence[str]
    ) -> None:
        self._spark = spark
        self._path = path.rstrip("/")
        self._schema = schema
        self._keys = list(keys)
        self._written: dict[int, str] = {}

    def exists(self) -> bool:
        """Return whether any version has been committed."""
        return bool(self._live_versions())

    def has_batch(self, batch: int | str) -> bool:
        """Return whether ``batch`` is the most recently applied batch, indicating a replay."""
        return any(
            version.batch == str(batch) for version in self._live_versions()[-1:]
        )

    def last_changes(self, schema: str) -> DataFrame:
        """Read the columns in ``schema`` from the most recently applied changes."""
        return self._scan(self._live_versions()[-1:], schema).drop("_part")

    def read(self) -> DataFrame:
        """Return the current rows, or an empty DataFrame if nothing has been committed."""
        return self._current(lit(True))

    def lookup(self, rows: DataFrame) -> DataFrame:
        """Return current rows matching the key columns in ``rows``; the first key is required."""
        join_keys = [key for key in self._keys if key in rows.columns]
        candidates_df = self.parts_of(rows)
        return candidates_df.join(
            rows.select(*join_keys).distinct(), join_keys, "left_semi"
        ).select(*candidates_df.columns)

    def parts_of(self, rows: DataFrame) -> DataFrame:
        """Return all current rows in the partitions that the keys of ``rows`` hash to."""
        partition_ids = rows.select(self._part(self._n_parts())).distinct().collect()
        partition_filter = expr(
            f"_part IN ({', '.join(str(part) for (part,) in partition_ids) or 'NULL'})"
        )
        return self._current(partition_filter)

    def lacking(self, rows: DataFrame) -> DataFrame:
        """Return the ``rows`` whose keys are not in the table. ``rows`` should be materialized."""
        return rows.join(self.lookup(rows), self._keys, "left_anti")

    def replace(self, rows: DataFrame) -> None:
        """Overwrite the table with ``rows``."""
        self._commit(rows, since=1)

    def apply(self, changes_df: DataFrame, batch: int | str = "job") -> DataFrame:
        """Upsert ``changes_df`` (one row per key) and return the stored changes with all columns.

        Rows whose optional ``removed`` column is true are tombstones that delete their key.
        """
        if len(live_versions := self._live_versions()) >= MAX_VERSIONS:
            self._compact(live_versions)
        self._commit(changes_df, batch=batch)
        return self.last_changes(changes_df.schema.toNullable().toDDL())

    def _current(self, partition_filter: Column) -> DataFrame:
        merged_df = self._merged(self._live_versions(), partition_filter)
        return merged_df.filter("removed IS NOT TRUE").drop("removed")

    def _merged(self, versions: list[Version], partition_filter: Column) -> DataFrame:
        """Return the latest row per key, without aggregating the first (largest) version."""

        def scan_versions(selected_versions: list[Version]) -> DataFrame:
            return (
                self._scan(selected_versions, f"{self._schema}, removed boolean")
                .filter(partition_filter)
                .drop("_part")
            )

        base_df = scan_versions(versions[:1])
        if len(versions) < 2:
            return base_df
        changes_df = union(
            scan_versions([v]).withColumn("_n", lit(v.number)) for v in versions[1:]
        )
        if len(versions) > 2:
            latest_row = max_by(struct(*base_df.columns), "_n").alias("latest")
            changes_df = (
                changes_df.groupBy(*self._keys).agg(latest_row).select("latest.*")
            )
        unchanged_df = base_df.join(
            changes_df.select(*self._keys), self._keys, "left_anti"
        )
        return changes_df.select(*base_df.columns).unionByName(unchanged_df)

    def _compact(self, live_versions: list[Version]) -> None:
        """Merge the latest versions, retaining their files for readers until the next compaction."""
        for version_number in self._written.keys() - {
            version.number for version in live_versions
        }:
            fs, hadoop_path = files.resolve_hadoop_path(
                self._spark, self._written.pop(version_number)
            )
            fs.delete(hadoop_path, True)
        sizes = [files.size(self._spark, version.path) for version in live_versions]
        start_index = len(live_versions) - 2
        while start_index and sizes[start_index - 1] <= 2 * sum(sizes[start_index:]):
            start_index -= 1
        merged_df = (
            self._merged(live_versions[start_index:], lit(True))
            if start_index
            else self.read()
        )
        self._commit(merged_df, since=live_versions[start_index].since)

    def _commit(
        self, rows: DataFrame, since: int | None = None, batch: int | str = "job"
    ) -> None:
        version_number = (
            max((version.number for version in self._live_versions()), default=0) + 1
        )
        n_partitions = self._n_parts()
        version_dir = f"{version_number:010d}-{since or version_number}-{n_partitions}-{batch}-{uuid.uuid4().hex[:8]}"
        partitioned_df = rows.withColumn("_part", self._part(n_partitions))
        if since or version_number == 1:
            writer = partitioned_df.hint("rebalance", "_part").write.partitionBy(
                "_part"
            )
        else:
            # Skip partitionBy for deltas to avoid writing many small files per batch.
            writer = partitioned_df.write
        with shuffle_cleanup(rows.sparkSession):
            writer.parquet(f"{self._path}/{version_dir}")
        files.write_text(self._spark, f"{self._path}/{version_dir}/{MARKER}", "")
        self._written[version_number] = f"{self._path}/{version_dir}"

    def _scan(self, versions: list[Version], schema: str) -> DataFrame:
        return self._spark.read.schema(f"{schema}, _part int").parquet(
            *(v.path for v in versions)
        )

    def _part(self, n_partitions: int) -> Column:
        return pmod(F.hash(col(self._keys[0]).cast("string")), lit(n_partitions))

    def _n_parts(self) -> int:
        live_versions = self._live_versions()
        return (
            live_versions[0].n_parts
            if live_versions
            else int(self._spark.conf.get(PARTS_SETTING))
        )

    def _live_versions(self) -> list[Version]:
        """Return the committed versions that have not been superseded, oldest first."""
        live_versions: list[Version] = []
        for marker_path in files.matches(self._spark, f"{self._path}/[0-9]*/{MARKER}"):
            path = marker_path.removesuffix(f"/{MARKER}")
            *numeric_fields, batch, _ = path.rpartition("/")[2].split("-")
            version = Version(path, *map(int, numeric_fields), batch)
            live_versions = [
                *(
                    earlier
                    for earlier in live_versions
                    if earlier.number < version.since
                ),
                version,
            ]
        return live_versions

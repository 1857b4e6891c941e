"""A Parquet table that supports upserts and deletes by key."""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from functools import reduce
from itertools import takewhile

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import BooleanType, StructField, StructType

from shopsignal.functions.dates import is_in_epoch_days, collect_distinct_days
from shopsignal.sources.files import list_names_descending
from shopsignal.sources.versions import new_version, iter_published_versions

TOMBSTONE_COLUMN = "withdrawn"

_FULL, _CHANGES = "-full", "-changes"


@dataclass(frozen=True)
class KeyedTable:
    """A merge-on-read table stored as a full snapshot plus one change set per subsequent upsert.

    An upsert writes only its input rows. After ``max_change_sets`` change sets, the next upsert compacts them into
    a new snapshot, which bounds the merge cost of reads. If set, ``date_column`` must be a non-null key column.
    The table is then partitioned by it, and compaction rewrites only the changed partitions.
    """

    spark: SparkSession
    folder: str
    schema: StructType
    keys: Sequence[str]
    date_column: str | None = None
    max_change_sets: int = 16

    def exists(self) -> bool:
        """Return whether any upsert has been published."""
        return any(iter_published_versions(self.spark, self.folder))

    def read(self) -> DataFrame:
        """Read the current table state. Later upserts do not affect the returned DataFrame."""
        return (
            self._merge(self._full_copy(), self._change_sets())
            .filter(~F.col(TOMBSTONE_COLUMN))
            .select(*self.schema.names)
        )

    def upsert(
        self, changes: DataFrame, attachments: Mapping[str, DataFrame] | None = None
    ) -> None:
        """Upsert rows by key, deleting those whose ``withdrawn`` column is true. Input keys must be unique.

        Upserts are idempotent. ``attachments`` are auxiliary tables published atomically in the same version.
        """
        if TOMBSTONE_COLUMN not in changes.columns:
            changes = changes.withColumn(TOMBSTONE_COLUMN, F.lit(False))
        output_df = changes.select(*self.schema.names, TOMBSTONE_COLUMN)
        change_sets = [*self._change_sets(), output_df]
        should_compact = len(change_sets) > self.max_change_sets
        if should_compact:
            base_df = self._full_copy().filter(~F.col(TOMBSTONE_COLUMN))
            if self.date_column:
                changed_days = collect_distinct_days(
                    reduce(DataFrame.unionByName, change_sets), self.date_column
                )
                base_df = base_df.filter(
                    is_in_epoch_days(self.date_column, changed_days)
                )
            # Keep new tombstones in this snapshot so a fully deleted partition still supersedes its older version.
            output_df = self._merge(base_df, change_sets)
        partition_columns = [self.date_column] if self.date_column else []
        if partition_columns:
            output_df = output_df.hint("rebalance", *partition_columns)
        with new_version(
            self.spark,
            self.folder,
            _FULL if should_compact or not self.exists() else _CHANGES,
        ) as path:
            output_df.write.partitionBy(*partition_columns).parquet(f"{path}/rows")
            for name, attachment_df in (attachments or {}).items():
                attachment_df.write.parquet(f"{path}/{name}")

    def attachment(self, name: str, schema: str) -> DataFrame:
        """Read an auxiliary table published with the latest upsert."""
        return self.spark.read.schema(schema).parquet(
            f"{next(iter_published_versions(self.spark, self.folder))}/{name}"
        )

    def _change_sets(self) -> list[DataFrame]:
        """Return the change sets since the latest full snapshot, oldest first."""
        paths = takewhile(
            lambda path: path.endswith(_CHANGES),
            iter_published_versions(self.spark, self.folder),
        )
        return [self._read_version(path) for path in paths][::-1]

    def _full_copy(self) -> DataFrame:
        """Read the latest full snapshot of the table, or of each date partition if partitioned."""
        snapshots, seen_partitions = [], set()
        for path in filter(
            lambda path: path.endswith(_FULL),
            iter_published_versions(self.spark, self.folder),
        ):
            if not self.date_column:
                return self._read_version(path)
            if (
                partitions := {
                    name
                    for name in list_names_descending(self.spark, f"{path}/rows")
                    if "=" in name
                }
                - seen_partitions
            ):
                snapshots.append(self._read_version(path, *sorted(partitions)))
                seen_partitions |= partitions
        null_columns = [
            F.lit(None).cast(field.dataType).alias(field.name)
            for field in self._stored_schema()
        ]
        return reduce(
            DataFrame.unionByName,
            snapshots or [self.spark.range(0).select(*null_columns)],
        )

    def _read_version(self, path: str, *partitions: str) -> DataFrame:
        reader = self.spark.read.schema(self._stored_schema()).option(
            "basePath", f"{path}/rows"
        )
        return reader.parquet(*(f"{path}/rows/{name}" for name in partitions or [""]))

    def _stored_schema(self) -> StructType:
        return StructType([*self.schema, StructField(TOMBSTONE_COLUMN, BooleanType())])

    def _merge(self, base_df: DataFrame, change_sets: Sequence[DataFrame]) -> DataFrame:
        if not change_sets:
            return base_df
        keys = list(self.keys)
        value_struct = F.struct(*(name for name in base_df.columns if name not in keys))
        versioned_changes = [
            changes.withColumn("version", F.lit(i))
            for i, changes in enumerate(change_sets)
        ]
        all_changes = reduce(DataFrame.unionByName, versioned_changes)
        latest_changes = all_changes.groupBy(keys).agg(
            F.max_by(value_struct, "version").alias("latest")
        )
        return base_df.join(all_changes, keys, "left_anti").unionByName(
            latest_changes.select(*keys, "latest.*")
        )

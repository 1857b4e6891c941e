"""An append-only, date-partitioned Parquet table written in named batches."""

from dataclasses import dataclass
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from shopsignal.functions.dates import EPOCH, epoch_day
from shopsignal.sources.files import list_names_descending
from shopsignal.sources.versions import new_version, iter_published_versions

_DAY_COLUMN = "epoch_day"


@dataclass(frozen=True)
class AppendOnlyTable:
    """A table of batches, each partitioned by the UTC date of ``ts``. Late-arriving rows go into a later batch."""

    spark: SparkSession
    folder: str
    schema: StructType

    def exists(self) -> bool:
        """Return whether any batch has been published."""
        return any(iter_published_versions(self.spark, self.folder))

    def append(self, df: DataFrame, batch_name: str) -> None:
        """Publish a batch atomically. Skip it if ``batch_name`` is already published, so retries are idempotent."""
        if any(
            path.endswith(f"-{batch_name}")
            for path in iter_published_versions(self.spark, self.folder)
        ):
            return
        batch_df = df.select(*self.schema.names, epoch_day("ts").alias(_DAY_COLUMN))
        with new_version(self.spark, self.folder, f"-{batch_name}") as path:
            batch_df.hint("rebalance", _DAY_COLUMN).write.partitionBy(
                _DAY_COLUMN
            ).parquet(path)

    def read(self, start_date: date = date.min, end_date: date = date.max) -> DataFrame:
        """Read an inclusive date range in a single scan, pruning all other partitions."""
        epoch_days = range(
            (start_date - EPOCH.date()).days, (end_date - EPOCH.date()).days + 1
        )
        paths = [
            f"{batch_path}/{name}"
            for batch_path in iter_published_versions(self.spark, self.folder)
            for name in list_names_descending(self.spark, batch_path)
            if name.startswith(_DAY_COLUMN)
            and int(name.partition("=")[2]) in epoch_days
        ]
        if not paths:
            return self.spark.range(0).select(
                *(F.lit(None).cast(f.dataType).alias(f.name) for f in self.schema)
            )
        return self.spark.read.schema(self.schema).parquet(*paths)

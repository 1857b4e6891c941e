"""Helpers for running streaming queries and publishing their updates."""

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter

from shopsignal.session import SHUFFLE_PARTITIONS, overridden, get_shuffle_partitions

FILES_PER_BATCH = 1000

# State grows with key cardinality, so keep it on disk in RocksDB and use changelog checkpointing.
_STATE_STORE_PREFIX = "spark.sql.streaming.stateStore"
_STATE_STORE_CONFIG = {
    f"{_STATE_STORE_PREFIX}.providerClass": "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
    f"{_STATE_STORE_PREFIX}.rocksdb.changelogCheckpointing.enabled": True,
}


def run_streams(
    spark: SparkSession, *writers: DataStreamWriter, every_seconds: int | None = None
) -> None:
    """Process all available input or, if ``every_seconds`` is set, trigger at that interval until any query stops."""
    trigger = (
        {"processingTime": f"{every_seconds} seconds"}
        if every_seconds
        else {"availableNow": True}
    )
    queries = []
    try:
        with overridden(
            spark,
            {**_STATE_STORE_CONFIG, SHUFFLE_PARTITIONS: get_shuffle_partitions(spark)},
        ):
            for writer in writers:
                queries.append(writer.trigger(**trigger).start())
        should_stop = any if every_seconds else all
        while not should_stop([query.awaitTermination(1) for query in queries]):
            continue
    finally:
        for query in queries:
            query.stop()


def publish_changes(
    agg_df: DataFrame,
    folder: str,
    publish: Callable[[DataFrame], None],
    every_seconds: int | None = None,
) -> None:
    """Run a streaming aggregation and pass each micro-batch's updated rows to ``publish``.

    Rows contain totals rather than deltas, so replaying a batch after a failure is idempotent and does not
    double count. Each batch is persisted so that it is evaluated only once, because every evaluation
    updates the state store.
    """

    def process_batch(batch_df: DataFrame, _: int) -> None:
        try:
            if batch_df.persist().count() > 0:
                # Stateful streams run with AQE disabled, but joins need it to handle skewed keys.
                with overridden(
                    batch_df.sparkSession, {"spark.sql.adaptive.enabled": True}
                ):
                    publish(batch_df)
        finally:
            batch_df.unpersist()

    writer = agg_df.writeStream.outputMode("update").option(
        "checkpointLocation", f"{folder}/progress"
    )
    run_streams(
        agg_df.sparkSession,
        writer.foreachBatch(process_batch),
        every_seconds=every_seconds,
    )

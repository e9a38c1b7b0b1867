"""Helpers for streaming landing files and writing each micro-batch to tables exactly once."""

from collections.abc import Callable, Collection
from dataclasses import dataclass
from datetime import timedelta

from pyspark.errors import StreamingQueryException
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import current_timestamp, greatest, lit, unix_micros
from pyspark.sql.types import StructType

from tillhouse.errors import ConcurrentWriteError, TillhouseError
from tillhouse.session import scoped_settings
from tillhouse.sources.feeds import get_feed_path, get_feed_schema
from tillhouse.sources.lake import Lake
from tillhouse.sources.table import CommitMetadata, Partition, Table

_BYTES_PER_CORE_AND_BATCH = 128 * 1024 * 1024

_STATE_SETTINGS = {
    # Keep state on disk rather than on the heap, since several days of state may not fit in memory.
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    # Use the minimum of multiple watermarks; the jobs rely on this so that future-dated rows cannot evict state early.
    "spark.sql.streaming.multipleWatermarkPolicy": "min",
    # No job waits for the watermark to emit output, so state eviction can wait for the next non-empty batch.
    "spark.sql.streaming.noDataMicroBatches.enabled": "false",
}


@dataclass(frozen=True)
class MicroBatch:
    """A streaming micro-batch with idempotent table writes.

    After a restart, Spark replays the unfinished batch. Each table therefore commits the batch id together with its
    rows, and batches that are already committed are skipped.
    """

    stream_id: str
    number: int
    rows: DataFrame

    def append_to(
        self, table: Table, df: DataFrame, notes: CommitMetadata | None = None
    ) -> None:
        """Append ``df`` and compact small writes, unless this batch is already committed."""
        if self._is_new_to(table):
            table.append(df, {**self._notes, **(notes or {})})
            table.merge_small_writes()

    def replace_in(
        self, table: Table, df: DataFrame, partitions: Collection[Partition] = ()
    ) -> None:
        """Overwrite partitions, or an entire unpartitioned table, unless this batch is already committed."""
        if self._is_new_to(table):
            table.replace_partitions(df, partitions, self._notes)

    @property
    def _notes(self) -> CommitMetadata:
        return {"stream_id": self.stream_id, "last_batch": self.number}

    def _is_new_to(self, table: Table) -> bool:
        notes = table.notes()
        if notes.get("stream_id", self.stream_id) != self.stream_id:
            raise ConcurrentWriteError(
                f"{table.path} was filled by another stream, or one whose progress is lost"
            )
        return notes.get("last_batch", -1) < self.number


@dataclass(frozen=True)
class StateHorizon:
    """The cutoff for guaranteed state retention, based on the latest ingestion time committed to ``table``.

    Files may arrive out of order. A row older than the cutoff may have been evicted from state or dropped by the
    watermark, so it is looked up in the table instead.
    """

    table: Table
    delay: timedelta

    def excludes(self, event_time_col: str) -> Column:
        """Return a predicate for rows whose state may have expired."""
        latest_load_micros = self.table.notes().get("newest_load")
        if latest_load_micros is None:
            return lit(False)
        return unix_micros(
            event_time_col
        ) <= latest_load_micros - self.delay // timedelta(microseconds=1)

    def advanced_by(self, df: DataFrame, load_time_col: str) -> CommitMetadata:
        """Return the updated ingestion high-water mark as metadata to commit with a batch."""
        previous_max = lit(self.table.notes().get("newest_load"))
        return {
            "newest_load": df.agg(
                greatest(F.max(unix_micros(load_time_col)), previous_max)
            ).first()[0]
        }

    @property
    def watermark_delay(self) -> str:
        """The delay as an interval string for ``withWatermark``."""
        return f"{self.delay // timedelta(seconds=1)} seconds"


def read_landing_stream(
    spark: SparkSession,
    folder: str,
    schema: StructType,
    file_format: str = "parquet",
    **options: str,
) -> DataFrame:
    """Stream files as they arrive in ``folder``, splitting any backlog into batches sized for the cluster."""
    batch_bytes = spark.sparkContext.defaultParallelism * _BYTES_PER_CORE_AND_BATCH
    return spark.readStream.load(
        folder, file_format, schema, maxBytesPerTrigger=batch_bytes, **options
    )


def read_feed_stream(spark: SparkSession, data_dir: str, feed: str) -> DataFrame:
    """Stream a feed from ``data_dir``. The path is passed as a glob, so it can be a single file or a folder."""
    return read_landing_stream(
        spark, get_feed_path(data_dir, f"{{{feed}}}"), get_feed_schema(feed)
    )


def deduplicate_stream(df: DataFrame) -> DataFrame:
    """Emit each distinct row of a watermarked stream once, in the batch where it first appears.

    ``dropDuplicates`` would shuffle every duplicate to one task, whereas partial aggregation merges them first. A row
    is new if it has appeared in only one batch. Batches are identified by their timestamp, which is stable on replay.
    """
    timestamped_df = df.withColumn("batch_time", current_timestamp())
    flagged_df = timestamped_df.groupBy(*df.columns).agg(
        (F.min("batch_time") == F.max("batch_time")).alias("is_new")
    )
    return flagged_df.filter("is_new").drop("is_new")


def run_stream(
    df: DataFrame,
    name: str,
    lake: Lake,
    process_batch: Callable[[MicroBatch], None],
    every: str | None = None,
    state_partitions: int | None = None,
) -> None:
    """Process all available micro-batches. With ``every``, such as ``"5 minutes"``, keep triggering at that interval.

    ``state_partitions`` cannot be changed after the first run. It defaults to one per core, so set it higher if the
    cluster will grow.
    """
    spark = df.sparkSession
    batch_errors: list[TillhouseError] = []

    def handle_batch(batch_df: DataFrame, batch_id: int) -> None:
        stream_id = spark.sparkContext.getLocalProperty("sql.streaming.queryId")
        # count() consumes every partition, which stateful operators require even if no rows end up being written.
        batch_df.persist()
        try:
            if batch_df.count():
                with scoped_settings(
                    batch_df.sparkSession, {"spark.sql.adaptive.enabled": "true"}
                ):
                    process_batch(MicroBatch(stream_id, batch_id, batch_df))
        except TillhouseError as error:
            batch_errors.append(error)
            raise
        finally:
            batch_df.unpersist()

    writer = df.writeStream.outputMode("update").foreachBatch(handle_batch)
    writer = (
        writer.trigger(processingTime=every)
        if every
        else writer.trigger(availableNow=True)
    )
    partitions = {
        "spark.sql.shuffle.partitions": str(
            state_partitions or spark.sparkContext.defaultParallelism
        )
    }
    with scoped_settings(spark, _STATE_SETTINGS | partitions):
        query = writer.start(checkpointLocation=lake.stream_progress(name))
    try:
        query.awaitTermination()
    except StreamingQueryException:
        # Spark propagates only the message of a foreachBatch error, so re-raise the original exception.
        if batch_errors:
            raise batch_errors[0] from None
        raise
    finally:
        query.stop()

"""Read a directory of incoming Parquet files as a stream and run streaming queries on it."""

from __future__ import annotations

import json
import logging
import threading
from collections.abc import Callable, Iterator, Sequence
from contextlib import contextmanager, suppress
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.errors import StreamingQueryException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from sparksift.plans.partitions import SHUFFLE_PARTITIONS, get_shuffle_partition_count
from sparksift.plans.scratch import short_lived_scratch
from sparksift.sources.files import Location
from sparksift.sources.store import Commit, Store

# Defaults the session config can override: keep state in RocksDB and merge session windows before the shuffle.
_STATE_STORE_SETTINGS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    "spark.sql.streaming.sessionWindow.merge.sessions.in.local.partition": "true",
}
_QUERY_START_LOCK = threading.Lock()
_POLL_INTERVAL_SECONDS = 5


@dataclass(frozen=True)
class Feed:
    """A streaming file source at `path`, with an explicit `schema` and a `checkpoint` location.

    By default, a job processes all available files and blocks until it finishes. If `every` sets a trigger
    interval, such as '1 minute', it returns immediately and polls for new files until the query is stopped.
    """

    spark: SparkSession
    path: str
    schema: str
    checkpoint: str
    files_per_batch: int | None = None
    every: str | None = None

    def read(self) -> DataFrame:
        reader = self.spark.readStream.schema(self.schema)
        if self.files_per_batch:
            reader = reader.option("maxFilesPerTrigger", self.files_per_batch)
        location = Location(self.spark, self.path)
        parent_dir, _, name = location.uri.rpartition("/")
        # The streaming file source accepts a directory or a glob pattern, but not a single file path.
        return reader.parquet(
            f"{parent_dir}/{{{name}}}" if location.is_file() else location.uri
        )

    def run(self, writer: DataStreamWriter) -> StreamingQuery:
        trigger = (
            {"processingTime": self.every} if self.every else {"availableNow": True}
        )
        with _QUERY_START_LOCK, _use_state_store_settings(self.spark):
            query = (
                writer.option("checkpointLocation", self.checkpoint)
                .trigger(**trigger)
                .start()
            )
        if self.every:
            threading.Thread(
                target=self._note_disorder, args=[query], daemon=True
            ).start()
        else:
            self._note_disorder(query)
            query.awaitTermination()
        return query

    def rows_out_of_order(self) -> int:
        """Return the number of rows from out-of-order files that the watermark dropped, across all runs.

        Includes late duplicates of rows that were already processed. If rows are pre-aggregated before the
        watermark check, each partial aggregate counts as one row.
        """
        metrics_dir = self._disorder()
        batch_ids = (
            [name for name in metrics_dir.names() if name.isdigit()]
            if metrics_dir.exists()
            else []
        )
        return sum(int((metrics_dir / batch_id).read_text()) for batch_id in batch_ids)

    def _disorder(self) -> Location:
        return Location(self.spark, self.checkpoint) / "out_of_order"

    def _note_disorder(self, query: StreamingQuery) -> None:
        """Log and persist the number of rows dropped by the watermark per micro-batch until the query terminates."""
        is_active = True
        while is_active:
            # Query failures are still raised to the caller that awaits termination.
            with suppress(StreamingQueryException):
                query.awaitTermination(_POLL_INTERVAL_SECONDS)
            is_active = query.isActive
            for progress in query.recentProgress:
                dropped = sum(
                    operator.numRowsDroppedByWatermark
                    for operator in progress.stateOperators
                )
                if (
                    dropped
                    and not (
                        count_file := self._disorder() / str(progress.batchId)
                    ).exists()
                ):
                    count_file.publish_text(str(dropped))
                    logging.getLogger(__name__).warning(
                        "%d rows of %s came too far out of order", dropped, self.path
                    )

    def run_into(
        self,
        store: Store,
        stream: DataFrame,
        write_batch: Callable[[DataFrame, Commit], object],
        mode: str = "append",
    ) -> StreamingQuery:
        """Write each micro-batch as one idempotent commit, skipping committed batches replayed after a restart."""

        def commit_batch(batch_df: DataFrame, batch_id: int) -> None:
            # A different checkpoint would restart batch IDs at 0, so new batches would be mistaken for replays.
            query_id = json.loads(
                (Location(self.spark, self.checkpoint) / "metadata").read_text()
            )["id"]
            store.require_settings(checkpoint=query_id)
            if batch_id <= store.notes.get("batch", -1):
                # Spark only updates its state store when the batch is consumed.
                batch_df.write.format("noop").mode("append").save()
                return
            with short_lived_scratch(self.spark), store.commit(
                checkpoint=query_id, batch=batch_id
            ) as commit:
                write_batch(batch_df, commit)

        return self.run(stream.writeStream.outputMode(mode).foreachBatch(commit_batch))


@contextmanager
def _use_state_store_settings(spark: SparkSession) -> Iterator[None]:
    """Temporarily apply defaults for unset configs. A query copies them at startup, so they are only needed then."""
    defaults = {
        **_STATE_STORE_SETTINGS,
        SHUFFLE_PARTITIONS: str(get_shuffle_partition_count(spark)),
    }
    unset_keys = [key for key in defaults if spark.conf.get(key, None) is None]
    for key in unset_keys:
        spark.conf.set(key, defaults[key])
    try:
        yield
    finally:
        for key in unset_keys:
            spark.conf.unset(key)


def drop_copies(
    stream: DataFrame, keys: Sequence[str], watermark: tuple[str, str] | None = None
) -> DataFrame:
    """Deduplicate a stream by `keys`, keeping the first row. A `watermark` on a key column evicts old state.

    Streaming deduplication shuffles every row to the task that holds its key's state. Deduplicating each Arrow
    batch first prevents heavily duplicated keys from skewing the shuffle.
    """

    def deduplicate_batches(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            indexed = pa.table(batch.select(keys)).append_column(
                "_row", pa.array(np.arange(len(batch)))
            )
            yield batch.take(
                indexed.group_by(keys, use_threads=False)
                .aggregate([("_row", "min")])["_row_min"]
                .combine_chunks()
            )

    keys = list(keys)
    locally_deduped = stream.mapInArrow(deduplicate_batches, stream.schema)
    return (
        locally_deduped.withWatermark(*watermark) if watermark else locally_deduped
    ).dropDuplicates(keys)

"""Streaming sinks with exactly-once semantics across restarts."""

from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr, lit
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from ebbwatch.sources.scratch import literal_frame
from ebbwatch.sources.store import Table

# State never expires, so keep it on disk in RocksDB and checkpoint only each batch's changes.
_STATE_CONF = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}

Transform = Callable[[DataFrame], DataFrame]


def make_append_writer(df: DataFrame, path: str) -> DataStreamWriter:
    """Build a writer that appends to a Parquet table through Spark's exactly-once file sink."""
    return df.writeStream.format("parquet").options(
        path=path, checkpointLocation=f"{path}/_progress"
    )


def keep_latest_by(keys: Sequence[str]) -> Transform:
    """Return a merge function that keeps the row with the highest `batch_no` for each key."""
    return (
        lambda df: df.groupBy(*keys)
        .agg(expr("max_by(struct(*), batch_no) AS newest"))
        .select("newest.*")
    )


@dataclass(frozen=True)
class KeyedSink:
    """A merge-on-read upsert sink with one current row per key.

    Each batch appends only its `changes`, tagged with its `batch_no`, without reading the table. Readers apply
    `merge` to reduce each key to one row. Recent parts are compacted at least `parts_per_merge` at a time, and
    compaction starts only from a part that is no larger than all later parts combined.
    """

    table: Table
    merge: Transform
    changes: Transform = lambda batch_df: batch_df
    parts_per_merge: int = 10

    def read(self) -> DataFrame:
        """Return the current row for each key."""
        return self.merge(self.table.read()).drop("batch_no")

    def upsert(self, batch_df: DataFrame, batch_no: int) -> None:
        """Write a micro-batch's changes, skipping already committed batches that are replayed after a restart."""
        if batch_no <= self.table.last_batch():
            # The batch must still be consumed so that the state store is updated.
            batch_df.write.save(format="noop", mode="append")
            return
        self.table.append(self._stamped(batch_df, batch_no), batch_no)
        sizes = self.table.part_sizes()
        merge_start = next(
            (i for i, size in enumerate(sizes) if size <= sum(sizes[i + 1 :])),
            len(sizes),
        )
        if len(sizes) - merge_start >= self.parts_per_merge:
            self.table.merge_parts(merge_start, self.merge)

    def writer(self, stream: DataFrame) -> DataStreamWriter:
        """Build a writer that upserts each micro-batch. State uses RocksDB unless the session config overrides it."""
        spark = stream.sparkSession
        for key, value in _STATE_CONF.items():
            spark.conf.set(key, spark.conf.get(key, value))
        self.table.create(self._stamped(literal_frame(spark, [], stream.schema), -1))
        return (
            stream.writeStream.outputMode("update")
            .option("checkpointLocation", f"{self.table.path}/_progress")
            .foreachBatch(self.upsert)
        )

    def _stamped(self, batch_df: DataFrame, batch_no: int) -> DataFrame:
        return self.changes(batch_df).withColumn(
            "batch_no", lit(batch_no).cast("bigint")
        )


def run_available_now(*writers: DataStreamWriter) -> list[StreamingQuery]:
    """Process all data available since the last checkpoint in micro-batches and return the stopped queries."""
    queries = []
    try:
        for writer in writers:
            queries.append(writer.trigger(availableNow=True).start())
        for query in queries:
            query.awaitTermination()
    finally:
        for query in queries:
            query.stop()
    return queries

"""Start streaming queries that can resume from a checkpoint without losing or duplicating rows."""

from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from touchloom.sources.inputs import Inputs
from touchloom.sources.scratch import scratch_scope
from touchloom.sources.tables import (
    BucketSpec,
    get_or_create_database_in_dir,
    overwrite_table,
)


@dataclass(frozen=True)
class StreamSettings:
    """Checkpoint, trigger and rate limit settings for a stream.

    ``checkpoint`` is a durable, shared directory dedicated to one stream and its table. With a trigger ``interval``
    such as ``"5 minutes"`` the stream runs until stopped; otherwise it processes all available input and terminates.
    """

    checkpoint: str
    interval: str | None = None
    max_files_per_batch: int | None = None

    def read(self, inputs: Inputs, table: str) -> DataFrame:
        """Read the input ``table`` as a stream."""
        read_options = (
            {"maxFilesPerTrigger": str(self.max_files_per_batch)}
            if self.max_files_per_batch
            else {}
        )
        return inputs.stream(table, **read_options)

    def lookup(
        self, df: DataFrame, name: str, bucket_by: Sequence[str] = ()
    ) -> DataFrame:
        """Write a lookup table for all micro-batches under the checkpoint, overwriting it on each stream start.

        With ``bucket_by``, the bucket count equals the session's number of shuffle partitions.
        """
        spark = df.sparkSession
        database = get_or_create_database_in_dir(
            spark, "stream_lookups", f"{self.checkpoint.rstrip('/')}/lookups"
        )
        buckets = (
            BucketSpec(bucket_by, int(spark.conf.get("spark.sql.shuffle.partitions")))
            if bucket_by
            else None
        )
        return overwrite_table(df, f"{database}.{name}", buckets=buckets)

    def writer(self, df: DataFrame) -> DataStreamWriter:
        """Return a stream writer for ``df`` with the checkpoint and trigger configured, but no sink."""
        trigger = (
            {"processingTime": self.interval}
            if self.interval
            else {"availableNow": True}
        )
        return df.writeStream.option("checkpointLocation", self.checkpoint).trigger(
            **trigger
        )

    def merge_batches(
        self, df: DataFrame, merge: Callable[[DataFrame], None]
    ) -> StreamingQuery:
        """Start a query that passes each micro-batch to ``merge``.

        ``merge`` must be idempotent, because a restart may replay the last batch.
        """

        def process_batch(batch_df: DataFrame, _batch_id: int) -> None:
            with scratch_scope(batch_df.sparkSession):
                merge(batch_df)

        return self.writer(df).foreachBatch(process_batch).start()

"""Base class for streaming jobs.

Duplicate and late lines can arrive with any delay, so a watermark cannot bound streaming state.
Jobs persist their state in tables instead, and the streaming queries themselves are stateless.
"""

import uuid
from abc import ABC, abstractmethod

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from tillmark.sources import storage


class StreamingJob(ABC):
    """Maintains the tables under ``output``. Results do not depend on input order or batching."""

    def __init__(self, spark: SparkSession, output: str):
        self.spark = spark
        self.output = output.rstrip("/")

    @abstractmethod
    def apply(self, batch_id: str, batch_df: DataFrame) -> None:
        """Apply one micro-batch to the tables. Implementations must be idempotent."""

    @abstractmethod
    def read(self) -> DataFrame:
        """Return the job's result as of the last committed batch."""

    def start(
        self, stream_df: DataFrame, trigger_interval: str | None = None
    ) -> StreamingQuery:
        """Start the query or resume from its checkpoint, replaying any uncommitted batch.

        With a ``trigger_interval``, such as ``"5 minutes"``, the query runs until stopped. Otherwise,
        it processes all available data and terminates.
        """
        checkpoint_path = f"{self.output}/_checkpoint"
        prefix = self._batch_prefix(checkpoint_path)
        trigger = (
            {"processingTime": trigger_interval}
            if trigger_interval
            else {"availableNow": True}
        )
        return (
            stream_df.writeStream.foreachBatch(
                lambda batch_df, epoch_id: self.apply(f"{prefix}-{epoch_id}", batch_df)
            )
            .option("checkpointLocation", checkpoint_path)
            .trigger(**trigger)
            .start()
        )

    def catch_up(self, stream_df: DataFrame) -> DataFrame:
        """Process all available data and return the result."""
        self.start(stream_df).awaitTermination()
        return self.read()

    def _batch_prefix(self, checkpoint_path: str) -> str:
        """Get or create the batch ID prefix for this checkpoint.

        A new checkpoint restarts numbering at 0, so the prefix avoids collisions with committed batch IDs.
        """
        path = f"{checkpoint_path}/batch_prefix"
        prefix = storage.read_text(self.spark, path)
        if not prefix:
            prefix = f"stream-{uuid.uuid4().hex[:12]}"
            storage.write_text(self.spark, path, prefix)
        return prefix

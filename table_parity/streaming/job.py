"""Base class for streaming jobs."""

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery


class StreamingJob:
    """A streaming job that stores its tables and checkpoint in the shared directory ``path``.

    ``trigger`` holds the keyword arguments for ``DataStreamWriter.trigger``. By default the job processes
    all available data and then stops; ``{"processingTime": "1 minute"}`` keeps it running.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        trigger: Mapping[str, object] | None = None,
    ):
        self.spark = spark
        self.path = path
        self.trigger = trigger or {"availableNow": True}

    def write_batch(self, batch_df: DataFrame, batch_id: int) -> None:
        """Apply a micro-batch to the job's tables. Must be idempotent, as Spark replays the batch after a failure."""
        raise NotImplementedError

    def _start(self, stream_df: DataFrame) -> StreamingQuery:
        writer = stream_df.writeStream.outputMode("update").option(
            "checkpointLocation", f"{self.path}/checkpoint"
        )
        return writer.trigger(**self.trigger).foreachBatch(self.write_batch).start()

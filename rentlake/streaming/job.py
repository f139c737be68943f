"""The base class for streaming jobs, providing a file source and checkpoint recovery."""

from abc import ABC, abstractmethod
from dataclasses import KW_ONLY, dataclass
from typing import ClassVar

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery
from pyspark.sql.types import StructType

from rentlake.schemas import TABLE_SCHEMAS
from rentlake.session import held_settings
from rentlake.sources.folders import read_small_file, write_small_file

# State grows with the history, so keep it on disk and checkpoint only each batch's changes.
_ROCKSDB_STATE_SETTINGS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}


@dataclass(frozen=True)
class StreamJob(ABC):
    """Streams Parquet files from `inbox`, and stores its tables and checkpoints under `root`.

    A job restarted with the same `root` resumes from its checkpoints.
    """

    table: ClassVar[str]

    spark: SparkSession
    inbox: str
    root: str
    _: KW_ONLY
    max_batch_bytes: int = 256 * 1024**3

    def catch_up(self) -> None:
        """Process all available input, then stop."""
        for writer in self._writers():
            self._launch(writer.trigger(availableNow=True)).awaitTermination()

    def start(self, interval: str = "1 minute") -> list[StreamingQuery]:
        """Start and return the streaming queries, which run until stopped."""
        return [
            self._launch(writer.trigger(processingTime=interval))
            for writer in self._writers()
        ]

    @abstractmethod
    def result(self) -> DataFrame:
        """Return the output published so far."""

    @abstractmethod
    def _stages(self, stream_df: DataFrame) -> dict[str, DataStreamWriter]:
        """Return the job's stream writers by name, in dependency order."""

    def _watch(self, path: str, schema: StructType | str) -> DataFrame:
        return (
            self.spark.readStream.schema(schema)
            .option("maxBytesPerTrigger", self.max_batch_bytes)
            .parquet(path)
        )

    def _is_first_attempt(self, batch_id: int) -> bool:
        """Mark the batch as started and return whether this is its first attempt, meaning it has written no rows yet."""
        marker_path = f"{self.root}/last-batch-begun"
        last_started = read_small_file(self.spark, marker_path)
        write_small_file(self.spark, marker_path, f"{batch_id}\n".encode())
        return last_started is None or (
            last_started.endswith(b"\n") and int(last_started) < batch_id
        )

    def _launch(self, writer: DataStreamWriter) -> StreamingQuery:
        with held_settings(self.spark, _ROCKSDB_STATE_SETTINGS):
            return writer.start()

    def _writers(self) -> list[DataStreamWriter]:
        stages = self._stages(self._watch(self.inbox, TABLE_SCHEMAS[self.table]))
        return [
            writer.option("checkpointLocation", f"{self.root}/checkpoints/{name}")
            for name, writer in stages.items()
        ]

"""Shared checkpointing, query execution and replay protection for streaming jobs."""

import json
from abc import ABC, abstractmethod

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from chargelens.session import while_set
from chargelens.storage.files import Folder
from chargelens.storage.tables import Table

# Spark assigns the query id when it creates the checkpoint; the job stores a copy with its tables.
_CHECKPOINT_METADATA = "checkpoint/metadata"
_OWNER = "query_id"


class CheckpointMismatch(RuntimeError):
    """Raised when the checkpoint differs from the one used to write the tables.

    Its batch ids refer to different batches, so continuing would skip or duplicate rows.
    """


class StreamJob(ABC):
    """Base class for resumable jobs that store their tables and checkpoint under one location.

    Spark replays the uncommitted batch after a restart, so `apply_batch` must be idempotent.
    """

    output_mode = "append"

    def __init__(self, spark: SparkSession, location: str):
        self.spark = spark
        self.location = location
        self._folder = Folder(spark, location)

    def transform(self, stream: DataFrame) -> DataFrame:
        """Transform the streaming DataFrame before it reaches `apply_batch`."""
        return stream

    def settings(self) -> dict[str, str]:
        """Return Spark config overrides that apply only to this query."""
        return {}

    @abstractmethod
    def apply_batch(self, batch: DataFrame, batch_id: int) -> None:
        """Apply one micro-batch of the transformed stream to the stored tables."""

    @abstractmethod
    def result(self) -> DataFrame:
        """Read the job's current output from its stored tables."""

    def start(self, stream: DataFrame, **trigger: str | bool) -> StreamingQuery:
        """Start or resume the job with an optional trigger, e.g. `processingTime="1 minute"`."""
        self._check_checkpoint()
        writer = (
            self.transform(stream)
            .writeStream.outputMode(self.output_mode)
            .option("checkpointLocation", f"{self.location}/checkpoint")
            .foreachBatch(self._claim_and_apply)
        )
        # A streaming query copies the session config when it starts.
        with while_set(self.spark, self.settings()):
            return (writer.trigger(**trigger) if trigger else writer).start()

    def drain(self, stream: DataFrame) -> None:
        """Process all available data, then stop."""
        self.start(stream, availableNow=True).awaitTermination()

    def _checkpoint_id(self) -> str | None:
        if not self._folder.has(_CHECKPOINT_METADATA):
            return None
        return json.loads(self._folder.read_text(_CHECKPOINT_METADATA))["id"]

    def _check_checkpoint(self) -> None:
        if (
            self._folder.has(_OWNER)
            and self._folder.read_text(_OWNER) != self._checkpoint_id()
        ):
            raise CheckpointMismatch(
                f"The checkpoint of {self.location} was lost or replaced. "
                "Restore it, or start the job at a new location."
            )

    def _claim_and_apply(self, batch: DataFrame, batch_id: int) -> None:
        if not self._folder.has(_OWNER):
            self._folder.create_text(_OWNER, self._checkpoint_id())
        self.apply_batch(batch, batch_id)


def is_new_batch(table: Table, batch_id: int) -> bool:
    """Return whether the batch is new to `table`, which must record `batch_id` on every write."""
    last_batch_id = table.note("batch_id", -1)
    if last_batch_id > batch_id:
        raise CheckpointMismatch(
            f"{table.location} has batch {last_batch_id}, but {batch_id} is due"
        )
    return last_batch_id < batch_id

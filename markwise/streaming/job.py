"""Base class for streaming jobs."""

from abc import ABC, abstractmethod
from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructType

from markwise.settings import DEFAULTS, Settings
from markwise.sources.incremental import IncrementalTable
from markwise.sources.inputs import Inputs
from markwise.sources.scratch import Scratch
from markwise.sources.tables import empty_frame


class StreamingJob(ABC):
    """A resumable streaming job that stores its tables and checkpoint under `location`.

    `SOURCE` names the streaming input table. `inputs` supplies the master data, which is treated as
    static: if a student changes class or an exam paper is retagged, backfill into a new location.
    """

    SOURCE = "scores"

    def __init__(self, inputs: Inputs, location: str, settings: Settings = DEFAULTS):
        self.spark = inputs.spark
        self.inputs = inputs
        self.location = location
        self.settings = settings

    @abstractmethod
    def absorb(self, batch_df: DataFrame, batch_id: int, scratch: Scratch) -> None:
        """Apply a micro-batch to the tables. Must be idempotent, since Spark replays interrupted batches."""

    @abstractmethod
    def result(self) -> DataFrame:
        """Return the current contents of the job's output table."""

    def start(self, stream_df: DataFrame, **trigger) -> StreamingQuery:
        """Start the streaming query. `trigger` is passed to Spark, e.g. `processingTime="1 minute"`."""

        def process_batch(batch_df: DataFrame, batch_id: int) -> None:
            # Rebind the batch to the job's session, since the stream's own session may have AQE disabled.
            rebound_df = empty_frame(self.spark, batch_df.schema).union(batch_df)
            with Scratch(self.spark) as scratch:
                self.absorb(rebound_df, batch_id, scratch)

        writer = stream_df.writeStream.foreachBatch(process_batch)
        writer = writer.option("checkpointLocation", f"{self.location}/checkpoint")
        return (writer.trigger(**trigger) if trigger else writer).start()

    def catch_up(self, stream_df: DataFrame) -> DataFrame:
        """Process all available data, then stop and return the result."""
        self.start(stream_df, availableNow=True).awaitTermination()
        return self.result()

    def _table(
        self, name: str, schema_ddl: str, key: Sequence[str], group: Sequence[str]
    ) -> IncrementalTable:
        location = f"{self.location}/{name}"
        return IncrementalTable.open_or_create(
            self.spark, location, StructType.fromDDL(schema_ddl), key, group
        )

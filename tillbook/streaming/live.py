"""Shared streaming job logic: query startup, checkpoint recovery and exactly-once publishing."""

from abc import ABC, abstractmethod
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from tillbook.sources.warehouse import Draft, Release, Warehouse


class StreamingJob(ABC):
    """Applies each micro-batch to a warehouse exactly once.

    A batch's changes and its batch ID are published together in one release. When Spark replays
    a batch after a restart, the stored ID shows whether it was already applied.
    """

    output_mode = "append"

    def __init__(self, warehouse: Warehouse):
        self.warehouse = warehouse
        self.name = type(self).__name__

    def prepare(self, stream: DataFrame) -> DataFrame:
        """Apply the transformations that run before `foreachBatch`, including any stateful aggregation."""
        return stream

    @abstractmethod
    def apply(self, batch: DataFrame, draft: Draft) -> None:
        """Write the changes from one micro-batch of the prepared stream to `draft`."""

    @abstractmethod
    def result(self, release: Release) -> DataFrame:
        """Return the job's result as of `release`."""

    def start(self, stream: DataFrame, every: str | None = None) -> StreamingQuery:
        """Start or resume the query with trigger interval `every`. If unset, process available data and stop."""
        trigger = {"processingTime": every} if every else {"availableNow": True}
        return (
            self.prepare(stream)
            .writeStream.outputMode(self.output_mode)
            .option(
                "checkpointLocation", f"{self.warehouse.root}/checkpoints/{self.name}"
            )
            .foreachBatch(self._publish)
            .trigger(**trigger)
            .start()
        )

    def run(self, stream: DataFrame, every: str | None = None) -> DataFrame:
        """Start the query, wait for it to terminate, and return the job's result."""
        self.start(stream, every).awaitTermination()
        if self.name not in self.warehouse.current().notes:
            # No input files have arrived yet. Publish an empty batch so that the tables exist for readers.
            self._publish(
                self.warehouse.spark.createDataFrame([], self.prepare(stream).schema),
                batch_id=-1,
            )
        return self.result(self.warehouse.current())

    def _publish(self, batch: DataFrame, batch_id: int) -> None:
        with self.warehouse.publishing() as draft:
            last_batch_id = draft.notes.get(self.name)
            if last_batch_id is None or batch_id > last_batch_id:
                self.apply(batch, draft)
                draft.notes[self.name] = batch_id
            elif batch_id == last_batch_id:
                # A replayed batch must still be evaluated for the state stores to commit their updates.
                batch.write.format("noop").save(mode="append")
            else:
                raise RuntimeError(
                    f"{self.name} is at batch {batch_id} but has published batch {last_batch_id}. "
                    "Its checkpoint was lost; start it again in a new warehouse."
                )


@contextmanager
def cached(rows: DataFrame) -> Iterator[DataFrame]:
    """Persist `rows` for reuse across a batch's writes. Lost blocks are recomputed from the batch's source files."""
    try:
        yield rows.persist()
    finally:
        rows.unpersist()

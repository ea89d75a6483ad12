"""Run streaming queries over an inbox directory with exactly-once semantics.

Spark replays the last micro-batch after a crash. The warehouse commits each batch ID atomically
with its rows, so replayed batches are detected and skipped.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from starmart.runtime.scratch import releasing_scratch
from starmart.sources.ledger import Batch
from starmart.sources.tables import Table
from starmart.sources.warehouse import Warehouse

BATCHES_PER_COMPACTION = 100


@dataclass(frozen=True)
class Inbox:
    """A landing directory for incoming Parquet files.

    Without ``poll_seconds``, a stream processes the available files and stops, resuming from its
    checkpoint on restart. ``batch_bytes`` limits the micro-batch size, but each batch includes at
    least one file.
    """

    path: str
    poll_seconds: int | None = None
    batch_bytes: int = 64 * 2**30

    def read(self, spark: SparkSession, table: Table) -> DataFrame:
        """Read the inbox as a streaming DataFrame with the declared schema of ``table``."""
        reader = spark.readStream.schema(table.schema)
        return reader.option("maxBytesPerTrigger", self.batch_bytes).parquet(self.path)


def start_stream(
    name: str,
    stream_df: DataFrame,
    inbox: Inbox,
    warehouse: Warehouse,
    targets: Sequence[Table],
    write_batch: Callable[[DataFrame, Batch], object],
) -> StreamingQuery:
    """Call ``write_batch`` for each micro-batch not yet committed to ``targets``.

    ``write_batch`` must publish all targets atomically under the batch it receives. Small appends
    are compacted periodically. The checkpoint is stored inside the warehouse so that it moves with
    the data.
    """

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        batch = Batch(name, batch_id)
        if not warehouse.has_batch(targets[0], batch):
            with releasing_scratch(warehouse.spark):
                write_batch(batch_df, batch)
        if (batch_id + 1) % BATCHES_PER_COMPACTION == 0:
            for table in targets:
                warehouse.compact(table)

    writer = stream_df.writeStream.foreachBatch(process_batch)
    if inbox.poll_seconds is None:
        writer = writer.trigger(availableNow=True)
    else:
        writer = writer.trigger(processingTime=f"{inbox.poll_seconds} seconds")
    return writer.start(checkpointLocation=f"{warehouse.location}/_progress/{name}")

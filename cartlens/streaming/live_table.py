"""The sink shared by all streams: a versioned table that commits each micro-batch exactly once."""

import posixpath
from collections.abc import Callable, Iterator
from contextlib import contextmanager
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from cartlens.sources import files
from cartlens.sources.versioned import VersionedTable

_BATCH_PREFIX = "stream-"


@contextmanager
def computed_once(rows: DataFrame) -> Iterator[DataFrame]:
    """Eagerly cache a DataFrame derived from a micro-batch for the duration of the block.

    Use it when a batch is read twice, or feeds a join that the optimizer may eliminate: Spark
    commits a batch's state only if its rows are consumed.
    """
    try:
        rows.persist().count()
        yield rows
    finally:
        rows.unpersist()


@dataclass
class LiveTable:
    """A versioned table maintained by a streaming query.

    ``store`` receives each micro-batch of ``rows`` with a batch name, and must commit that batch to
    ``table`` as its last step. On restart, Spark replays the last unconfirmed batch under the same
    name, and it is skipped if already in the table, which gives exactly-once semantics. The
    stream's checkpoint is stored inside the table's directory so that the two stay in sync.
    """

    table: VersionedTable
    rows: DataFrame
    output_mode: str
    store: Callable[[DataFrame, str], None]

    def start(self, interval: str | None = None) -> StreamingQuery:
        """Start the query. Without an ``interval`` such as '1 minute', it stops once caught up."""
        checkpoint_path = posixpath.join(self.table.root, "_checkpoint")
        is_resuming = self.table.has(f"{_BATCH_PREFIX}0")
        if is_resuming and not files.exists(self.table.spark, checkpoint_path):
            raise FileNotFoundError(
                f"Cannot resume without the checkpoint {checkpoint_path}"
            )
        trigger = {"processingTime": interval} if interval else {"availableNow": True}
        return (
            self.rows.writeStream.outputMode(self.output_mode)
            .option("checkpointLocation", checkpoint_path)
            .foreachBatch(self._store_once)
            .trigger(**trigger)
            .start()
        )

    def run(self, interval: str | None = None) -> DataFrame:
        """Run the query until it terminates, and return the table's rows."""
        query = self.start(interval)
        try:
            query.awaitTermination()
        finally:
            query.stop()
        return self.table.read()

    def _store_once(self, rows: DataFrame, batch_id: int) -> None:
        batch = f"{_BATCH_PREFIX}{batch_id}"
        if not self.table.has(batch):
            self.store(rows, batch)
        else:
            # The rows must still be consumed for Spark to commit the batch's state.
            rows.write.format("noop").mode("append").save()

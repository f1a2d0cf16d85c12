"""Helpers for starting the streaming jobs.

No job uses a watermark: historical data arrives newest first and replies can be days late, so late
rows must never be dropped. Job state is persisted in store tables instead.
Spark replays the last micro-batch on restart, so every batch handler is idempotent.
"""

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from marketframe.session import passing_results
from marketframe.sources.store import Store
from marketframe.sources.tables import Table, TableSpec

# Compaction interval in micro-batches. Partitions appended to by more than this many batches are rewritten.
COMPACT_EVERY = 16

# A store table is re-read for every micro-batch, so the job picks up data from concurrent loads.
StaticSource = DataFrame | Table


def read_snapshot(rows: StaticSource) -> DataFrame:
    """Return the current rows of a static source to join with the next micro-batch."""
    return rows.scan() if isinstance(rows, Table) else rows


def start_stream(
    rows: DataFrame,
    store: Store,
    name: str,
    handle_batch: Callable[[DataFrame], None],
    every: str | None = None,
    compacting: Sequence[TableSpec] = (),
) -> StreamingQuery:
    """Start or resume job ``name``, passing each micro-batch of new or updated ``rows`` to ``handle_batch``.

    The job stops after processing all available data, unless ``every`` sets a trigger interval such as
    ``"1 minute"``. ``compacting`` lists the tables it appends to, which are compacted periodically to
    limit their file count. Intermediate results materialized by ``handle_batch`` are deleted from the
    shared directory as soon as the batch ends.
    """

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        with passing_results(store.spark):
            handle_batch(batch_df)
        if (batch_id + 1) % COMPACT_EVERY == 0:
            for spec in compacting:
                store.table(spec).compact(COMPACT_EVERY)

    trigger = {"processingTime": every} if every else {"availableNow": True}
    return (
        rows.writeStream.outputMode("update")
        .option("checkpointLocation", f"{store.root}/streams/{name}")
        .trigger(**trigger)
        .foreachBatch(process_batch)
        .start()
    )

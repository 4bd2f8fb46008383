"""Run streaming queries that are checkpointed in the lake."""

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from contractlake.sources.lake import Lake


def start_stream(
    lake: Lake,
    name: str,
    stream_df: DataFrame,
    process_batch: Callable[[DataFrame], None],
    interval: str | None = None,
) -> StreamingQuery:
    """Call `process_batch` on each micro-batch, resuming from the checkpoint for `name`.

    With an `interval` such as "5 minutes", the query keeps running. Otherwise it processes the
    available data and stops. Interrupted batches are replayed, so `process_batch` must be
    idempotent.
    """
    trigger = {"processingTime": interval} if interval else {"availableNow": True}
    return (
        stream_df.writeStream.foreachBatch(lambda batch_df, _: process_batch(batch_df))
        .option("checkpointLocation", lake.folder("_streams", name).path)
        .trigger(**trigger)
        .start()
    )


def await_all(queries: Sequence[StreamingQuery]) -> None:
    """Wait for all queries to terminate. If one fails, stop the others and raise its error."""
    try:
        active = list(queries)
        while active:
            active = [query for query in active if not query.awaitTermination(1)]
    finally:
        for query in queries:
            query.stop()

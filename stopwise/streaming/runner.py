"""Starting a streaming result with durable state and a per-batch sink."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

# Micro-batch interval of the live jobs.
BATCH_INTERVAL = "15 seconds"

BatchSink = Callable[[DataFrame, int], None]


def run_checkpointed(
    result: DataFrame,
    sink: BatchSink,
    checkpoint: str,
    mode: str = "complete",
    interval: str | None = BATCH_INTERVAL,
    name: str | None = None,
) -> StreamingQuery:
    """Start ``result`` with its state kept in ``checkpoint``.

    Each micro-batch hands the sink the rows of ``mode`` (``complete``: all
    current totals; ``update``: the changed ones; ``append``: new rows)
    together with the batch id.  ``interval`` is the processing-time
    trigger; ``None`` processes everything available now and stops, which
    replays a finished input.  Restarting with the same checkpoint resumes
    after the last committed batch, so no input row is lost or counted
    twice; a batch that failed half-way is run again with the same id.
    With no new input no batch starts (there is no watermark or timeout).
    """
    writer = result.writeStream.outputMode(mode).option("checkpointLocation", checkpoint).foreachBatch(sink)
    if name:
        writer = writer.queryName(name)
    writer = writer.trigger(availableNow=True) if interval is None else writer.trigger(processingTime=interval)
    return writer.start()

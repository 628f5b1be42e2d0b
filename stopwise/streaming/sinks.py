"""Per-micro-batch sinks for :func:`stopwise.streaming.runner.run_checkpointed`.

Each writes into the batch's own ``batch_id=N`` folder, so a replayed
batch replaces exactly its own output and readers skip unfinished folders.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame

from stopwise.sources.saved_visits import save_visit_cells
from stopwise.sources.sinks import write_batch


def publish_totals(output_dir: str) -> Callable[[DataFrame, int], None]:
    """Write all rows the batch hands over (all current totals in complete mode)."""

    def sink(batch: DataFrame, batch_id: int) -> None:
        write_batch(batch, output_dir, batch_id)

    return sink


def publish_ranking(output_dir: str, rank: Callable[[DataFrame], DataFrame]) -> Callable[[DataFrame, int], None]:
    """Re-rank the all-time totals of the batch and write the ranking."""

    def sink(batch: DataFrame, batch_id: int) -> None:
        write_batch(rank(batch), output_dir, batch_id)

    return sink


def save_visits(output_dir: str, after: Callable[[int], None] | None = None) -> Callable[[DataFrame, int], None]:
    """Save the visit cells changed in the batch, merging old batches as they add up; then call ``after(batch_id)``."""

    def sink(batch: DataFrame, batch_id: int) -> None:
        save_visit_cells(batch, output_dir, batch_id)
        if after is not None:
            after(batch_id)

    return sink


def split_ingest(pings_dir: str, quarantine_dir: str) -> Callable[[DataFrame, int], None]:
    """Write typed pings, and copy malformed raw lines to a quarantine folder."""

    def sink(batch: DataFrame, batch_id: int) -> None:
        batch = batch.persist()
        try:
            write_batch(batch.drop("value"), pings_dir, batch_id)
            write_batch(
                batch.where("is_malformed").select("line_id", "arrival_ts", "value"), quarantine_dir, batch_id
            )
        finally:
            batch.unpersist()

    return sink

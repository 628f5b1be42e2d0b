"""The streaming jobs as (result, output mode, sink) triples over streaming lines.

Each builder takes streaming DataFrames of raw lines (a ``value`` column,
plus ``line_id`` and ``arrival_ts`` where the job keeps them) and the
folders to publish to.  :func:`start` runs a job with durable state; the
same builders serve a live landing folder and a replayed table.

Totals are plain streaming aggregates without a watermark: all-time
counts never close, so late lines always count, and with no watermark and
no timeout Spark starts no batch when no input arrived.  Rankings need all
totals, so they run in complete mode and are re-ranked in the sink after
every micro-batch.  The visit matrix runs in update mode, so each batch
saves only the cells it changed.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from stopwise.operators import counts
from stopwise.operators.pings import CATCH_ALL, SLOT_WIDTH, current_positions, filter_stops, label_feed, parse_pings, union_feeds
from stopwise.operators.ranking import top_k_per_group
from stopwise.sources import storage
from stopwise.sources.sinks import BATCH_KEY
from stopwise.sources.window_visits import KEEP_DAYS, save_window_visits
from stopwise.streaming import sinks
from stopwise.streaming.runner import BATCH_INTERVAL, run_checkpointed


class ExistingOutputError(ValueError):
    """A job without saved state was to write into a folder that holds batches already."""


@dataclass(frozen=True)
class StreamJob:
    """A streaming result with the output mode and per-batch sink it runs with, and the folder of its batches."""

    result: DataFrame
    mode: str
    sink: Callable[[DataFrame, int], None]
    output: str


def start(job: StreamJob, checkpoint: str, interval: str | None = BATCH_INTERVAL) -> StreamingQuery:
    """Run a job with its state in ``checkpoint`` (see :func:`run_checkpointed`).

    A new checkpoint numbers batches from 0 again, so it needs an output folder
    without batches of an earlier run.
    """
    spark = job.result.sparkSession
    if not storage.exists(spark, f"{checkpoint}/offsets") and storage.all_ids(spark, job.output, BATCH_KEY):
        raise ExistingOutputError(
            f"{job.output} holds batches of another run; resume with its checkpoint or name a new folder"
        )
    return run_checkpointed(job.result, job.sink, checkpoint, mode=job.mode, interval=interval)


def publish_totals(
    totals: DataFrame, output_dir: str, checkpoint: str, interval: str | None = BATCH_INTERVAL
) -> StreamingQuery:
    """Start a streaming aggregate that publishes all its current rows after every batch."""
    return start(StreamJob(totals, "complete", sinks.publish_totals(output_dir), output_dir), checkpoint, interval)


def save_visits(
    visits: DataFrame, visits_dir: str, checkpoint: str, interval: str | None = BATCH_INTERVAL
) -> StreamingQuery:
    """Start a streaming visit matrix that saves the cells each batch changed."""
    return start(StreamJob(visits, "update", sinks.save_visits(visits_dir), visits_dir), checkpoint, interval)


def stops_per_vehicle_job(lines: DataFrame, output_dir: str) -> StreamJob:
    """Job 1: all-time stops per vehicle, all totals published after every batch."""
    return StreamJob(counts.stops_per_vehicle(parse_pings(lines)), "complete", sinks.publish_totals(output_dir), output_dir)


def stops_per_destination_job(lines: DataFrame, output_dir: str) -> StreamJob:
    """All-time stops per destination, ``Otro`` included."""
    return StreamJob(counts.stops_per_destination(parse_pings(lines)), "complete", sinks.publish_totals(output_dir), output_dir)


def stops_per_location_job(lines: DataFrame, output_dir: str) -> StreamJob:
    """All-time stops per coordinate pair: the totals behind job 3's ranking."""
    return StreamJob(counts.stops_per_location(parse_pings(lines)), "complete", sinks.publish_totals(output_dir), output_dir)


def pings_per_slot_job(lines: DataFrame, output_dir: str, width: int = SLOT_WIDTH) -> StreamJob:
    """Job 4: all-time pings per slot; slots never close."""
    return StreamJob(counts.pings_per_slot(parse_pings(lines), width), "complete", sinks.publish_totals(output_dir), output_dir)


def top_destinations_job(
    feeds: Iterable[DataFrame], output_dir: str, k: int = 3, exclude: Iterable[str] = (CATCH_ALL,)
) -> StreamJob:
    """Job 2: the k destinations with the most stops over merged feeds.

    Totals are kept for every destination; the excluded ones are dropped
    when ranking, so changing the exclusion needs no new state.
    """
    exclude = list(exclude)
    totals = counts.stops_per_destination(union_feeds(*[parse_pings(f) for f in feeds]))

    def ranked(batch: DataFrame) -> DataFrame:
        kept = batch.where(~F.col("destination").isin(exclude)) if exclude else batch
        return counts.rank_destinations(kept, k)

    return StreamJob(totals, "complete", sinks.publish_ranking(output_dir, ranked), output_dir)


def top_destinations_per_slot_job(
    feeds: Iterable[DataFrame],
    output_dir: str,
    k: int = 3,
    exclude: Iterable[str] = (CATCH_ALL,),
    width: int = SLOT_WIDTH,
) -> StreamJob:
    """The k busiest destinations of every slot over merged feeds, re-ranked after every batch."""
    totals = counts.stops_per_destination_per_slot(union_feeds(*[parse_pings(f) for f in feeds]), width, exclude)

    def ranked(batch: DataFrame) -> DataFrame:
        return top_k_per_group(batch, ["slot"], k, [F.col("stops").desc(), F.col("destination").asc()])

    return StreamJob(totals, "complete", sinks.publish_ranking(output_dir, ranked), output_dir)


def top_locations_job(lines: DataFrame, output_dir: str, k: int = 10) -> StreamJob:
    """Job 3: the k coordinate pairs with the most stops."""
    totals = counts.stops_per_location(parse_pings(lines))
    return StreamJob(totals, "complete", sinks.publish_ranking(output_dir, lambda b: counts.rank_locations(b, k)), output_dir)


def visit_matrix_job(
    lines: DataFrame, visits_dir: str, after: Callable[[int], None] | None = None
) -> StreamJob:
    """Job 5a: the all-time visit matrix, saving the changed cells of every batch."""
    return StreamJob(counts.visit_matrix(parse_pings(lines)), "update", sinks.save_visits(visits_dir, after), visits_dir)


def window_visits_job(lines: DataFrame, visits_dir: str, keep_days: int = KEEP_DAYS) -> StreamJob:
    """The visit matrix saved per arrival window; days before the last ``keep_days`` merge into one batch.

    The saved matrix itself holds the running totals, so the stream keeps no state.
    """
    stops = filter_stops(parse_pings(lines, keep=["arrival_ts"])).select("arrival_ts", "vehicle_id", "destination")
    return StreamJob(stops, "append", lambda batch, batch_id: save_window_visits(batch, visits_dir, batch_id, keep_days), visits_dir)


def current_positions_job(feeds: Iterable[DataFrame], output_dir: str) -> StreamJob:
    """The latest known position of every vehicle over merged feeds, all published after every batch."""
    positions = current_positions(union_feeds(*[parse_pings(f) for f in feeds]))
    return StreamJob(positions, "complete", sinks.publish_totals(output_dir), output_dir)


def malformed_counts_job(feeds: dict[str, DataFrame], output_dir: str) -> StreamJob:
    """Received and malformed lines per named feed."""
    labelled = [label_feed(parse_pings(lines), name) for name, lines in feeds.items()]
    return StreamJob(counts.feed_health(union_feeds(*labelled)), "complete", sinks.publish_totals(output_dir), output_dir)


def ingest_job(lines: DataFrame, pings_dir: str, quarantine_dir: str) -> StreamJob:
    """Typed pings of every line, and a copy of each malformed raw line in quarantine."""
    typed = parse_pings(lines, keep=["line_id", "arrival_ts", "value"])
    return StreamJob(typed, "append", sinks.split_ingest(pings_dir, quarantine_dir), pings_dir)


def ingest_batch(lines: DataFrame, pings_dir: str, quarantine_dir: str) -> None:
    """Batch ingest: write the typed pings of ``lines`` and quarantine its malformed lines.

    The same split as :func:`ingest_job`, for a stored table: the typed
    table holds every row (malformed ones flagged), and the quarantine
    folder a copy of each malformed raw line with its id and arrival time.
    """
    typed = parse_pings(lines, keep=["line_id", "arrival_ts", "value"])
    typed.drop("value").write.mode("errorifexists").parquet(pings_dir)
    typed.where("is_malformed").select("line_id", "arrival_ts", "value").write.mode("errorifexists").parquet(
        quarantine_dir
    )

"""The streaming jobs, run over stored feeds replayed in arrival order.

A live deployment points :func:`stopwise.sources.feeds.read_lines_stream`
at the collector's landing folder and runs with the 15-second trigger.
Here a stored feed is replayed: :class:`~stopwise.sources.feeds.FeedReplay`
offers it in arrival-ordered chunks, from where it lies if its files are in
order.  For each chunk the job resumes from its checkpoint, takes all of it as
one micro-batch, however many files it is, and stops.  Each job returns its
final published result, read back from its output folder.
"""

from __future__ import annotations

from collections.abc import Callable
from concurrent.futures import Future, ThreadPoolExecutor

from pyspark.sql import DataFrame, SparkSession

from stopwise import schemas
from stopwise.operators import als, recommend as rec
from stopwise.plans.inputs import MAIN_FEED, SECOND_FEED
from stopwise.sources import saved_visits, sinks, storage
from stopwise.sources.feeds import FeedReplay, read_lines_stream
from stopwise.sources.tables import table_path
from stopwise.sources.window_visits import KEEP_DAYS, load_window_visits
from stopwise.streaming import jobs
from stopwise.streaming.jobs import StreamJob, start

# Arrival-ordered chunks a stored feed is replayed in.
REPLAY_CHUNKS = 8

# Micro-batches between two retrainings of the continuous recommender.
RETRAIN_EVERY = 4

def replay(
    spark: SparkSession,
    tables_dir: str,
    run_dir: str,
    feeds: dict[str, str],
    build: Callable[[dict[str, DataFrame]], StreamJob],
    chunks: int = REPLAY_CHUNKS,
) -> None:
    """Replay stored feeds through a streaming job, one micro-batch for each chunk.

    ``feeds`` maps a feed name to its table; ``build`` turns the streaming
    lines of each feed into the job to run.
    """
    # Feeds are prepared side by side; Spark runs jobs from several threads.
    with ThreadPoolExecutor(max_workers=len(feeds)) as pool:
        prepared = {
            name: pool.submit(FeedReplay, spark, table_path(tables_dir, table), f"{run_dir}/copies/{name}", chunks)
            for name, table in feeds.items()
        }
        replays = {name: found.result() for name, found in prepared.items()}
    for chunk in range(chunks):
        streams = {name: read_lines_stream(spark, r.path(chunk)) for name, r in replays.items()}
        query = start(build(streams), f"{run_dir}/checkpoint", interval=None)
        query.awaitTermination()
        if query.exception() is not None:
            raise query.exception()


def stream_stops_per_vehicle(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Job 1: all-time stops per vehicle over the main feed as a stream."""
    out = storage.new_run_dir(spark, "stream_stops_per_vehicle")
    replay(spark, tables_dir, out, {"main": MAIN_FEED}, lambda s: jobs.stops_per_vehicle_job(s["main"], f"{out}/output"))
    return sinks.read_latest(spark, f"{out}/output", "vehicle_id string, stops bigint")


def stream_stops_per_destination(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All-time stops per destination over the main feed as a stream."""
    out = storage.new_run_dir(spark, "stream_stops_per_destination")
    replay(
        spark, tables_dir, out, {"main": MAIN_FEED},
        lambda s: jobs.stops_per_destination_job(s["main"], f"{out}/output"),
    )
    return sinks.read_latest(spark, f"{out}/output", "destination string, stops bigint")


def stream_stops_per_location(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All-time stops per coordinate pair over the main feed as a stream, ``Otro`` included."""
    out = storage.new_run_dir(spark, "stream_stops_per_location")
    replay(
        spark, tables_dir, out, {"main": MAIN_FEED},
        lambda s: jobs.stops_per_location_job(s["main"], f"{out}/output"),
    )
    return sinks.read_latest(spark, f"{out}/output", "coord_a string, coord_b string, stops bigint")


def stream_pings_per_slot(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Job 4: all-time pings per 500-tick slot; slots never close, late pings count."""
    out = storage.new_run_dir(spark, "stream_pings_per_slot")
    replay(spark, tables_dir, out, {"main": MAIN_FEED}, lambda s: jobs.pings_per_slot_job(s["main"], f"{out}/output"))
    return sinks.read_latest(spark, f"{out}/output", "slot bigint, pings bigint")


RANKING_SCHEMA = "rank int, destination string, stops bigint"


def _top_destinations_run(spark: SparkSession, tables_dir: str, job: str) -> str:
    run = storage.new_run_dir(spark, job)
    replay(
        spark, tables_dir, run, {"main": MAIN_FEED, "second": SECOND_FEED},
        lambda s: jobs.top_destinations_job([s["main"], s["second"]], f"{run}/output"),
    )
    return f"{run}/output"


def stream_top_destinations(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Job 2: the three destinations with the most stops over both feeds, ``Otro`` left out."""
    return sinks.read_latest(spark, _top_destinations_run(spark, tables_dir, "stream_top_destinations"), RANKING_SCHEMA)


def published_ranking_history(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every top-3 ranking job 2 published, one set of rows per micro-batch."""
    out = _top_destinations_run(spark, tables_dir, "published_ranking_history")
    return sinks.read_all_complete(spark, out, RANKING_SCHEMA)


def stream_top_destinations_per_slot(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Job 2 per 500-tick slot: the three busiest destinations of every slot over both feeds, ``Otro`` left out."""
    run = storage.new_run_dir(spark, "stream_top_destinations_per_slot")
    replay(
        spark, tables_dir, run, {"main": MAIN_FEED, "second": SECOND_FEED},
        lambda s: jobs.top_destinations_per_slot_job([s["main"], s["second"]], f"{run}/output"),
    )
    return sinks.read_latest(spark, f"{run}/output", "slot bigint, rank int, destination string, stops bigint")


def stream_top_locations(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Job 3: the ten coordinate pairs with the most stops in the main feed as a stream."""
    run = storage.new_run_dir(spark, "stream_top_locations")
    replay(spark, tables_dir, run, {"main": MAIN_FEED}, lambda s: jobs.top_locations_job(s["main"], f"{run}/output"))
    return sinks.read_latest(spark, f"{run}/output", "rank int, coord_a string, coord_b string, stops bigint")


def stream_current_positions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The latest known position of every vehicle, both feeds streaming."""
    run = storage.new_run_dir(spark, "stream_current_positions")
    replay(
        spark, tables_dir, run, {"main": MAIN_FEED, "second": SECOND_FEED},
        lambda s: jobs.current_positions_job([s["main"], s["second"]], f"{run}/output"),
    )
    return sinks.read_latest(
        spark, f"{run}/output", "vehicle_id string, coord_a string, coord_b string, tick bigint, destination string"
    )


def stream_malformed_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Running counts of received and malformed lines per feed, both feeds streaming."""
    run = storage.new_run_dir(spark, "stream_malformed_counts")
    replay(
        spark, tables_dir, run, {"main": MAIN_FEED, "second": SECOND_FEED},
        lambda s: jobs.malformed_counts_job(s, f"{run}/output"),
    )
    return sinks.read_latest(spark, f"{run}/output", "feed string, lines bigint, malformed bigint")


def stream_visit_matrix(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Job 5a: the all-time visit matrix, saving the changed cells of every micro-batch.

    Returns the saved matrix read back (largest visits per cell over all
    finished batches).
    """
    run = storage.new_run_dir(spark, "stream_visit_matrix")
    replay(spark, tables_dir, run, {"main": MAIN_FEED}, lambda s: jobs.visit_matrix_job(s["main"], f"{run}/visits"))
    return saved_visits.load_visits(spark, f"{run}/visits")


def stream_compacted_visits(spark: SparkSession, tables_dir: str, keep_days: int = KEEP_DAYS) -> DataFrame:
    """The visit matrix saved per 15-second arrival window while old days merge by themselves.

    Returns the merged batch, if any, and all later windows, as ``batch_start`` and
    the cells that had a stop in it with their all-time visits at its end.
    """
    run = storage.new_run_dir(spark, "stream_compacted_visits")
    replay(
        spark, tables_dir, run, {"main": MAIN_FEED},
        lambda s: jobs.window_visits_job(s["main"], f"{run}/visits", keep_days),
    )
    return load_window_visits(spark, f"{run}/visits")


def retrain_and_publish(
    spark: SparkSession, visits_dir: str, models_root: str, published_root: str, as_of: int | None = None
) -> int | None:
    """Train on the finished saved batches (up to ``as_of`` if given), save a new model, publish fleet recommendations.

    The published table gets a new version named after the last batch
    trained on; a version already published is not redone.  Returns that
    batch id, or None when nothing is saved yet.  At fleet scale this runs
    as its own scheduled job, since it reads only the saved folders.
    """
    last = saved_visits.latest_visit_batch(spark, visits_dir, as_of)
    if last is None:
        return None
    if last in storage.complete_ids(spark, published_root, sinks.VERSION_KEY):
        return last
    model = als.als_fit(saved_visits.load_visits(spark, visits_dir, as_of=last)).model
    path = sinks.save_model(model, sinks.new_model_dir(models_root))
    saved = sinks.load_model(spark, path)
    sinks.publish_version(rec.recommend_all(saved.vehicles, saved.destinations, saved.visits), published_root, last)
    return last


def stream_refresh_recommendations(
    spark: SparkSession, tables_dir: str, retrain_every: int = RETRAIN_EVERY
) -> DataFrame:
    """Continuous recommender: stream the visit matrix, retrain on a schedule, republish.

    After every ``retrain_every`` micro-batches (and once more at the end)
    the model is retrained on the finished saved batches, saved in a new
    folder, and the fleet recommendations are published as a new complete
    version of the recommendations table.  The stream goes on meanwhile.
    """
    run = storage.new_run_dir(spark, "stream_refresh_recommendations")
    visits_dir, models_root, published = f"{run}/visits", f"{run}/models", f"{run}/recommendations"

    trainings: list[Future] = []
    with ThreadPoolExecutor(max_workers=1) as trainer:

        def after(batch_id: int) -> None:
            if (batch_id + 1) % retrain_every == 0:
                trainings.append(trainer.submit(retrain_and_publish, spark, visits_dir, models_root, published, batch_id))

        replay(spark, tables_dir, run, {"main": MAIN_FEED}, lambda s: jobs.visit_matrix_job(s["main"], visits_dir, after))
    for training in trainings:
        training.result()
    retrain_and_publish(spark, visits_dir, models_root, published)
    return sinks.read_published(spark, published, schemas.RECOMMENDATIONS)


def ingest_feed_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Ingest the main feed into a typed ping table, quarantining malformed lines.

    Streams the feed in append mode; every micro-batch writes its typed
    pings and copies its malformed raw lines (with ``line_id`` and
    ``arrival_ts``) to the quarantine folder.  Returns the typed table.
    """
    run = storage.new_run_dir(spark, "ingest_feed_lines")
    pings_dir = f"{run}/pings"
    replay(
        spark, tables_dir, run, {"main": MAIN_FEED},
        lambda s: jobs.ingest_job(s["main"], pings_dir, f"{run}/quarantine"),
    )
    typed = sinks.read_all_complete(spark, pings_dir, schemas.PINGS)
    return typed.select(*[f.name for f in schemas.PINGS.fields])

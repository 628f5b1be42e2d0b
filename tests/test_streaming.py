"""Streaming jobs equal the batch result across micro-batches, stops and restarts."""

import datetime as dt
import tempfile

import pytest
from pyspark.sql import functions as F

from stopwise import schemas
from stopwise.operators import counts, snapshots
from stopwise.operators.pings import parse_pings
from stopwise.plans import stream_jobs
from stopwise.sources import saved_visits, sinks, storage
from stopwise.sources.feeds import read_lines_stream
from stopwise.streaming import sinks as stream_sinks
from stopwise.streaming.runner import run_checkpointed
from tests.conftest import data_root

# Made-up feed lines for the test, including repeats and a late tick.
BATCHES = [
    ["1;10;20;0;Escuela", "1;10;21;499;", "2;10;20;500;Escuela"],
    ["2;11;20;999;Otro", "3;12;22;1000;Plaza", "3;12;22;1001;u", "2;10;20;500;Escuela"],
    ["1;12;22;1499;Plaza", "2;11;20;20;Otro", "4;10.0;20;-1;Farmacia", "9;bad"],
]


def _land(spark, folder, batch_no, values):
    ts = dt.datetime(2026, 3, 2, 0, 0, batch_no)
    rows = [(batch_no * 100 + i, ts, v) for i, v in enumerate(values)]
    df = spark.createDataFrame(rows, "line_id bigint, arrival_ts timestamp, value string")
    df.coalesce(1).write.mode("errorifexists").parquet(f"{folder}/chunk-{batch_no:05d}")
    return df


def _run(spark, folder, build, sink, checkpoint, mode):
    stream = read_lines_stream(spark, f"{folder}/chunk-*", max_files_per_trigger=1)
    q = run_checkpointed(build(parse_pings(stream)), sink, checkpoint, mode=mode, interval=None)
    q.awaitTermination()
    assert q.exception() is None
    return q


@pytest.fixture()
def work():
    return tempfile.mkdtemp(prefix="run-", dir="/tmp")


def test_totals_survive_restart(spark, work):
    landing, out, ckpt = f"{work}/landing", f"{work}/out", f"{work}/ckpt"
    everything = _land(spark, landing, 0, BATCHES[0])
    _run(spark, landing, counts.stops_per_vehicle, stream_sinks.publish_totals(out), ckpt, "complete")
    first = sinks.latest_complete_id(spark, out)
    # Nothing new: a restart starts no batch.
    _run(spark, landing, counts.stops_per_vehicle, stream_sinks.publish_totals(out), ckpt, "complete")
    assert sinks.latest_complete_id(spark, out) == first
    for i in (1, 2):
        everything = everything.unionByName(_land(spark, landing, i, BATCHES[i]))
    _run(spark, landing, counts.stops_per_vehicle, stream_sinks.publish_totals(out), ckpt, "complete")
    assert sinks.latest_complete_id(spark, out) == first + 2
    got = {r.vehicle_id: r.stops for r in sinks.read_latest(spark, out, "vehicle_id string, stops bigint").collect()}
    expected = {r.vehicle_id: r.stops for r in counts.stops_per_vehicle(parse_pings(everything)).collect()}
    assert got == expected == {"1": 2, "2": 4, "3": 1, "4": 1}


def test_saved_visit_cells_rebuild_the_matrix(spark, work):
    landing, out, ckpt = f"{work}/landing", f"{work}/visits", f"{work}/ckpt"
    everything = None
    for i, values in enumerate(BATCHES):
        df = _land(spark, landing, i, values)
        everything = df if everything is None else everything.unionByName(df)
        _run(spark, landing, counts.visit_matrix, stream_sinks.save_visits(out), ckpt, "update")
    saved = saved_visits.read_visit_snapshots(spark, out)
    # Each batch saved only the cells it changed.
    per_batch = {r.batch_id: r.n for r in saved.groupBy("batch_id").agg(F.count(F.lit(1)).alias("n")).collect()}
    assert per_batch == {0: 2, 1: 3, 2: 3}
    got = {(r.vehicle_id, r.destination): r.visits for r in snapshots.latest_visits(saved).collect()}
    expected = {(r.vehicle_id, r.destination): r.visits for r in counts.visit_matrix(parse_pings(everything)).collect()}
    assert got == expected
    as_of_0 = {(r.vehicle_id, r.destination): r.visits for r in snapshots.latest_visits(saved, as_of=0).collect()}
    assert as_of_0 == {("1", "Escuela"): 1, ("2", "Escuela"): 1}


@pytest.fixture()
def merging(monkeypatch):
    monkeypatch.setattr(saved_visits, "FAN_OUT", 2)


def _cells(spark, batch_no):
    """Made-up cells: one grows with every batch, one is new in each."""
    return spark.createDataFrame([("v", "d", batch_no + 1), (f"v{batch_no}", "d", 1)], "vehicle_id string, destination string, visits bigint")


def _matrix(spark, out, as_of=None):
    return sorted(map(tuple, saved_visits.load_visits(spark, out, as_of).collect()))


def _expected(last):
    return sorted([("v", "d", last + 1), *((f"v{i}", "d", 1) for i in range(last + 1))])


def test_saved_batches_merge_by_themselves(spark, work, merging):
    out = f"{work}/visits"
    for i in range(11):
        saved_visits.save_visit_cells(_cells(spark, i), out, i)
    assert [(p.last, p.tier) for p in saved_visits.live_parts(spark, out)] == [(7, 3), (9, 1), (10, 0)]
    assert saved_visits.latest_visit_batch(spark, out) == 10
    for as_of in (None, *range(11)):
        assert _matrix(spark, out, as_of) == _expected(10 if as_of is None else as_of)
    assert _matrix(spark, out, -1) == []


@pytest.mark.parametrize("step", ["merged folder", "list of parts"])
def test_crash_during_a_merge(spark, work, merging, monkeypatch, step):
    out = f"{work}/visits"
    for i in range(3):
        saved_visits.save_visit_cells(_cells(spark, i), out, i)
    replace = storage.replace_text

    def lost(session, path, text):
        if path.endswith("_made_of" if step == "merged folder" else "_live"):
            raise RuntimeError("lost")
        replace(session, path, text)

    with monkeypatch.context() as broken, pytest.raises(RuntimeError, match="lost"):
        broken.setattr(storage, "replace_text", lost)
        saved_visits.save_visit_cells(_cells(spark, 3), out, 3)
    # Readers still see the matrix before the batch; the restarted job saves the batch again.
    assert _matrix(spark, out) == _expected(2)
    saved_visits.save_visit_cells(_cells(spark, 3), out, 3)
    assert _matrix(spark, out) == _expected(3)
    # A finished batch that comes once more changes nothing.
    saved_visits.save_visit_cells(_cells(spark, 3), out, 3)
    assert [p.last for p in saved_visits.live_parts(spark, out)] == [3] and _matrix(spark, out, 1) == _expected(1)


def test_loading_takes_no_more_calls_after_many_batches(spark, work, monkeypatch):
    parts, most = [], 0
    for i in range(10_000):
        parts = saved_visits.with_batch(parts, i, lambda due: saved_visits.Part(due[-1].last, due[-1].tier + 1))
        most = max(most, len(parts))
    assert most <= 21 and parts[-1].last == 9_999

    calls = []
    find = storage._fs_and_path
    monkeypatch.setattr(storage, "_fs_and_path", lambda session, path: calls.append(path) or find(session, path))
    taken = []
    for count in (1, 9):
        out = f"{work}/visits-{count}"
        for i in range(count):
            saved_visits.save_visit_cells(_cells(spark, i), out, i)
        calls.clear()
        saved_visits.load_visits(spark, out)
        taken.append(len(calls))
    assert taken == [1, 1]


def test_a_folder_of_single_batches_is_taken_over(spark, work, merging):
    out = f"{work}/visits"
    for i in range(3):
        sinks.write_batch(_cells(spark, i), out, i)
    assert _matrix(spark, out) == _expected(2)
    saved_visits.save_visit_cells(_cells(spark, 3), out, 3)
    assert _matrix(spark, out) == _expected(3) and _matrix(spark, out, 1) == _expected(1)


def test_unfinished_batch_folder_is_skipped(spark, work):
    out = f"{work}/out"
    df = spark.createDataFrame([("a", 1)], "vehicle_id string, stops bigint")
    sinks.write_batch(df, out, 0)
    sinks.write_batch(df.withColumn("stops", F.lit(2).cast("bigint")), out, 1)
    # A batch that died while writing: its folder has data but no success marker.
    df.withColumn("stops", F.lit(99).cast("bigint")).write.parquet(f"{out}/batch_id=2")
    import os

    os.remove(f"{out}/batch_id=2/_SUCCESS")
    latest = sinks.read_latest(spark, out, "vehicle_id string, stops bigint").collect()
    assert [r.stops for r in latest] == [2]
    every = sinks.read_all_complete(spark, out, "vehicle_id string, stops bigint").collect()
    assert sorted(r.batch_id for r in every) == [0, 1]


def test_batch_ingest_keeps_every_row(spark, work):
    from stopwise.streaming.jobs import ingest_batch

    ts = dt.datetime(2026, 3, 2)
    values = [v for batch in BATCHES for v in batch] + [None, ""]
    lines = spark.createDataFrame(
        [(i, ts, v) for i, v in enumerate(values)], "line_id bigint, arrival_ts timestamp, value string"
    )
    ingest_batch(lines, f"{work}/pings", f"{work}/quarantine")
    typed = spark.read.parquet(f"{work}/pings")
    quarantined = spark.read.parquet(f"{work}/quarantine")
    assert typed.count() == len(values)
    malformed = typed.where("is_malformed").count()
    assert quarantined.count() == malformed == 3
    assert set(quarantined.columns) == {"line_id", "arrival_ts", "value"}


def test_replayed_batch_replaces_its_own_output_only(spark, work):
    import os

    out = f"{work}/out"
    schema = "vehicle_id string, stops bigint"
    sinks.write_batch(spark.createDataFrame([("a", 1)], schema), out, 0)
    sinks.write_batch(spark.createDataFrame([("a", 5)], schema), out, 0)
    assert [r.stops for r in sinks.read_latest(spark, out, schema).collect()] == [5]
    spark.createDataFrame([("a", 99)], schema).write.parquet(f"{out}/batch_id=1")
    os.remove(f"{out}/batch_id=1/_SUCCESS")
    sinks.write_batch(spark.createDataFrame([("a", 2)], schema), out, 1)
    assert [r.stops for r in sinks.read_latest(spark, out, schema).collect()] == [2]


def test_publish_totals_query(spark, work):
    from stopwise.streaming import jobs

    landing, out = f"{work}/landing", f"{work}/out"
    everything = _land(spark, landing, 0, BATCHES[0]).unionByName(_land(spark, landing, 1, BATCHES[1]))
    stream = read_lines_stream(spark, f"{landing}/chunk-*", max_files_per_trigger=1)
    q = jobs.publish_totals(counts.pings_per_slot(parse_pings(stream)), out, f"{work}/ckpt", interval=None)
    q.awaitTermination()
    got = {r.slot: r.pings for r in sinks.read_latest(spark, out, "slot bigint, pings bigint").collect()}
    assert got == {r.slot: r.pings for r in counts.pings_per_slot(parse_pings(everything)).collect()}


@pytest.mark.parametrize("kind", ["totals", "visits"])
def test_restart_after_a_crash_between_write_and_commit(spark, work, kind):
    from dataclasses import replace

    from stopwise.streaming import jobs

    landing, out, checkpoint = f"{work}/landing", f"{work}/out", f"{work}/ckpt"
    everything = _land(spark, landing, 0, BATCHES[0]).unionByName(_land(spark, landing, 1, BATCHES[1]))

    def job():
        lines = read_lines_stream(spark, f"{landing}/chunk-*", max_files_per_trigger=1)
        return jobs.stops_per_vehicle_job(lines, out) if kind == "totals" else jobs.visit_matrix_job(lines, out)

    def crash(batch, batch_id):
        job().sink(batch, batch_id)
        if batch_id == 1:
            raise RuntimeError("lost between write and commit")

    with pytest.raises(Exception, match="lost between write and commit"):
        jobs.start(replace(job(), sink=crash), checkpoint, interval=None).awaitTermination()
    jobs.start(job(), checkpoint, interval=None).awaitTermination()
    pings = parse_pings(everything)
    if kind == "totals":
        got, exact = sinks.read_latest(spark, out, "vehicle_id string, stops bigint"), counts.stops_per_vehicle(pings)
    else:
        got, exact = saved_visits.load_visits(spark, out), counts.visit_matrix(pings)
    assert sorted(map(tuple, got.collect())) == sorted(map(tuple, exact.collect()))

    with pytest.raises(jobs.ExistingOutputError):
        jobs.start(job(), f"{work}/other", interval=None)


def test_micro_batches_do_not_depend_on_the_number_of_files(spark, work):
    from stopwise.plans.stream_jobs import replay
    from stopwise.streaming import jobs

    tables = f"{data_root()}/sf0.001"
    many = f"{work}/tables"
    spark.read.parquet(f"{tables}/feed_lines.parquet").repartition(24).write.parquet(f"{many}/feed_lines.parquet")
    replay(spark, many, f"{work}/run", {"main": "feed_lines"}, lambda s: jobs.pings_per_slot_job(s["main"], f"{work}/out"), chunks=3)
    assert storage.complete_ids(spark, f"{work}/out", sinks.BATCH_KEY) == [0, 1, 2]


@pytest.mark.parametrize("in_order", [True, False])
def test_a_table_in_arrival_order_is_streamed_from_where_it_lies(spark, work, in_order):
    from stopwise.plans.stream_jobs import replay
    from stopwise.streaming import jobs

    lines = spark.read.parquet(f"{data_root()}/sf0.001/feed_lines.parquet")
    dealt = lines.repartitionByRange(12, "arrival_ts") if in_order else lines.repartition(12)
    dealt.write.parquet(f"{work}/tables/feed_lines.parquet")
    replay(spark, f"{work}/tables", f"{work}/run", {"main": "feed_lines"}, lambda s: jobs.stops_per_vehicle_job(s["main"], f"{work}/out"), chunks=4)
    assert storage.exists(spark, f"{work}/run/copies") != in_order
    assert storage.complete_ids(spark, f"{work}/out", sinks.BATCH_KEY) == [0, 1, 2, 3]
    got = sinks.read_latest(spark, f"{work}/out", "vehicle_id string, stops bigint")
    assert sorted(map(tuple, got.collect())) == sorted(map(tuple, counts.stops_per_vehicle(parse_pings(lines)).collect()))


def test_replay_of_an_empty_feed_and_of_gaps(spark, work):
    from stopwise.sources.feeds import FeedReplay

    _land(spark, f"{work}/gap", 0, BATCHES[0])
    _land(spark, f"{work}/gap", 50, BATCHES[1])
    files = FeedReplay(spark, f"{work}/gap/chunk-*", f"{work}/copies", chunks=4, window_seconds=1)
    found = [files.path(i) for i in range(4)]
    assert files.in_place and found[0] == found[1] == found[2] != found[3]
    spark.createDataFrame([], "line_id bigint, arrival_ts timestamp, value string").write.parquet(f"{work}/none")
    assert not FeedReplay(spark, f"{work}/none", f"{work}/no-copies").in_place


def test_window_visits_after_a_crash(spark, work, monkeypatch):
    from stopwise.sources import window_visits

    day = lambda d, second, *stops: spark.createDataFrame(
        [(dt.datetime(2026, 3, d, 12, 0, second), *s) for s in stops], "arrival_ts timestamp, vehicle_id string, destination string"
    )
    batches = [day(1, 3, ("a", "x"), (None, "x")), day(1, 4, ("a", "x")), day(3, 0, ("a", "x"), ("b", "y")), day(4, 20, ("b", "y"))]
    save = lambda i: window_visits.save_window_visits(batches[i], f"{work}/visits", i, keep_days=1)
    read = lambda: sorted(
        (r.batch_start.day, r.batch_start.second, r.vehicle_id or "", r.visits) for r in window_visits.load_window_visits(spark, f"{work}/visits").collect()
    )
    save(0)
    save(1)
    # Both batches fell into one window.
    before = [(1, 0, "", 1), (1, 0, "a", 2)]
    assert read() == before
    with monkeypatch.context() as broken, pytest.raises(RuntimeError, match="lost"):
        def lost(*_):
            raise RuntimeError("lost")

        broken.setattr(storage, "replace_text", lost)
        save(2)
    assert read() == before
    save(2)
    assert read() == [(1, 0, "", 1), (1, 0, "a", 2), (3, 0, "a", 3), (3, 0, "b", 1)]
    save(3)
    save(3)
    assert read() == [(3, 0, "", 1), (3, 0, "a", 3), (3, 0, "b", 1), (4, 15, "b", 2)]


def test_every_published_ranking(spark, work):
    from stopwise.plans import stream_jobs
    from stopwise.sources.feeds import FeedReplay, read_lines

    tables = f"{data_root()}/sf0.001"
    feeds = [FeedReplay(spark, f"{tables}/{name}.parquet", f"{work}/{name}") for name in ("feed_lines", "feed2_lines")]
    got = sorted(map(tuple, stream_jobs.published_ranking_history(spark, tables).collect()))
    stops, expected = None, []
    for i in range(stream_jobs.REPLAY_CHUNKS):
        for feed in feeds:
            part = parse_pings(read_lines(spark, feed.path(i)))
            stops = part if stops is None else stops.unionByName(part)
        expected += [(i, *r) for r in counts.top_destinations(stops, 3).collect()]
    assert got == sorted(expected) and len(got) == 3 * stream_jobs.REPLAY_CHUNKS


def test_training_on_the_matrix_as_of_a_batch(spark, work):
    """A training that starts late, as the stream goes on, still uses the batch that it was due for."""
    for i in range(5):
        saved_visits.save_visit_cells(_cells(spark, i), f"{work}/visits", i)
    assert stream_jobs.retrain_and_publish(spark, f"{work}/visits", f"{work}/models", f"{work}/published", as_of=1) == 1
    assert sinks.read_published(spark, f"{work}/published", schemas.RECOMMENDATIONS).count() == 0
    [model] = storage.glob_names(spark, f"{work}/models/model-*")
    assert sorted(map(tuple, sinks.load_model(spark, f"{work}/models/{model}").visits.collect())) == _expected(1)

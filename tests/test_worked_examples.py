"""Feed reports over a dozen made-up lines, with answers worked out by hand."""

import datetime as dt

import pytest

from stopwise.operators.snapshots import visit_changes_per_batch
from stopwise.plans import feed_reports as fr

START = dt.datetime(2026, 3, 2)
LINES = "line_id bigint, arrival_ts timestamp, value string"

MAIN = [
    (0, "A;1;1;100;Sur"), (5, "A;1;1;4000;Sur"), (14, "B;2;1;100;Norte"),
    (15, "B;1;1;399;Sur"), (16, "B;2;2;400;Norte"), (20, "B;2;2;x;Sur"),
    (31, "A;2;1;600;Norte"), (31, "C;9"), (32, None), (33, "C;9;9;7"), (34, "C;9;9;700;uu"),
]
SECOND = [(0, "D;1;1;100;Sur"), (0, "D;1;1;y;Este")]


def after(seconds):
    return START + dt.timedelta(seconds=seconds)


@pytest.fixture(scope="module")
def tables(spark, tmp_path_factory):
    folder = str(tmp_path_factory.mktemp("feeds"))
    for name, lines in (("feed_lines", MAIN), ("feed2_lines", SECOND)):
        rows = [(i, after(seconds), value) for i, (seconds, value) in enumerate(lines)]
        spark.createDataFrame(rows, LINES).write.parquet(f"{folder}/{name}.parquet")
    return folder


@pytest.mark.parametrize(
    "job, expected",
    [
        (fr.lines_per_arrival_batch, {(after(0), 3, 3, 0), (after(15), 3, 3, 1), (after(30), 5, 1, 3)}),
        # A tick is late below 4000 - 3600.
        (fr.late_pings_per_batch, {(after(15), 1, 399), (after(30), 1, 7)}),
        (fr.busiest_slot_per_destination, {("Sur", 0, 2), ("Norte", 0, 2)}),
        (fr.top_destinations_per_slot, {(0, 1, "Norte", 2), (0, 2, "Sur", 2), (1, 1, "Norte", 1), (8, 1, "Sur", 1)}),
        (
            fr.location_destination_mix,
            {("1", "1", "Sur", 3), ("2", "2", "Sur", 1), ("2", "1", "Norte", 2), ("2", "2", "Norte", 1)},
        ),
        (fr.top_location_per_destination, {("Sur", "1", "1", 3), ("Norte", "2", "1", 2)}),
        (fr.feed_share_per_destination, {("Sur", 4, 1), ("Norte", 3, 0), ("Este", 0, 1)}),
        (
            fr.malformed_reasons,
            {
                ("main", "bad tick", 1), ("main", "bad tick, short line", 1), ("main", "no line", 1),
                ("main", "short line", 1), ("second", "bad tick", 1),
            },
        ),
    ],
    ids=lambda value: getattr(value, "__name__", ""),
)
def test_feed_report(spark, tables, job, expected):
    rows = job(spark, tables).collect()
    assert len(rows) == len(expected)
    assert {tuple(r) for r in rows} == expected


def test_visits_added_by_each_batch(spark):
    # Batch 1 wrote one cell twice, as a replayed write does.
    saved = [(1, "A", "Sur", 2), (1, "A", "Sur", 2), (1, "B", "Sur", 1), (3, "A", "Sur", 5), (3, "B", "Norte", 4)]
    rows = spark.createDataFrame(saved, "batch_id bigint, vehicle_id string, destination string, visits bigint")
    assert {tuple(r) for r in visit_changes_per_batch(rows).collect()} == {(1, 2, 3), (3, 2, 7)}

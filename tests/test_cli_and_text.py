"""The command line and plain-text feeds."""

from stopwise.__main__ import main
from stopwise.operators.counts import stops_per_vehicle
from stopwise.operators.pings import parse_pings
from stopwise.sources.feeds import read_feed
from tests.conftest import data_root


def test_cli_writes_a_job_result(spark, tmp_path):
    out = str(tmp_path / "top")
    main(["top_destinations", f"{data_root()}/sf0.001", "--out", out])
    rows = spark.read.parquet(out).orderBy("rank").collect()
    assert [r["rank"] for r in rows] == [1, 2, 3]


def test_text_feed_parses_like_a_table(spark, tmp_path):
    # Made-up lines for the test, one per row of a text file.
    path = tmp_path / "feed.txt"
    path.write_text("1;10;20;0;Escuela\n1;10;21;499;\n2;10;20;500;Escuela\n3;12;22;1001;u\n")
    lines = read_feed(spark, str(path), fmt="text")
    got = {r.vehicle_id: r.stops for r in stops_per_vehicle(parse_pings(lines)).collect()}
    assert got == {"1": 1, "2": 1}

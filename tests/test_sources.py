"""Declared schemas, saved models and published versions."""

import pytest

from stopwise import schemas
from stopwise.sources import sinks
from stopwise.sources.tables import SchemaMismatchError, read_table


def test_schema_mismatch_fails(spark, tmp_path):
    path = str(tmp_path / "u")
    spark.createDataFrame([("a", "1.5")], "vehicle_id string, factor string").write.parquet(path)
    with pytest.raises(SchemaMismatchError):
        read_table(spark, path, schemas.VEHICLE_FACTORS)
    missing = str(tmp_path / "t")
    spark.createDataFrame([("a",)], "destination string").write.parquet(missing)
    with pytest.raises(SchemaMismatchError):
        read_table(spark, missing, schemas.DESTINATION_FACTORS)


def test_model_round_trip_and_no_overwrite(spark, tmp_path):
    u = spark.createDataFrame([("v", 1.5), ("v", 2.0)], "vehicle_id string, factor double")
    t = spark.createDataFrame([("d", 0.5)], "destination string, factor double")
    r = spark.createDataFrame([("v", "d", 3)], "vehicle_id string, destination string, visits bigint")
    model = sinks.Model(u, t, r)
    path = sinks.save_model(model, sinks.new_model_dir(str(tmp_path)))
    back = sinks.load_model(spark, path)
    assert sorted(tuple(x) for x in back.factors().collect()) == [
        ("destination", "d", 0.5), ("vehicle", "v", 1.5), ("vehicle", "v", 2.0),
    ]
    with pytest.raises(Exception):
        sinks.save_model(model, path)
    assert sinks.new_model_dir(str(tmp_path)) != sinks.new_model_dir(str(tmp_path))


def test_published_versions_switch_whole(spark, tmp_path):
    root = str(tmp_path / "recs")
    first = spark.createDataFrame([("v", "d1", 1.0)], schemas.RECOMMENDATIONS)
    second = spark.createDataFrame([("v", "d2", 2.0), ("w", "d1", 1.0)], schemas.RECOMMENDATIONS)
    sinks.publish_version(first, root, 3)
    assert [x.destination for x in sinks.read_published(spark, root, schemas.RECOMMENDATIONS).collect()] == ["d1"]
    sinks.publish_version(second, root, 7)
    got = sinks.read_published(spark, root, schemas.RECOMMENDATIONS).orderBy("vehicle_id").collect()
    assert [(x.vehicle_id, x.destination) for x in got] == [("v", "d2"), ("w", "d1")]


def test_empty_output_folder_reads_as_no_rows(spark, tmp_path):
    df = sinks.read_latest(spark, str(tmp_path / "nothing"), "slot bigint, pings bigint")
    assert df.count() == 0 and df.columns == ["slot", "pings"]
    every = sinks.read_all_complete(spark, str(tmp_path / "nothing"), "slot bigint, pings bigint")
    assert every.count() == 0 and every.columns == ["batch_id", "slot", "pings"]

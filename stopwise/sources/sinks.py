"""Sinks and saved state: per-batch folders, models, published tables.

Every writer puts one write into its own ``key=N`` folder.  Spark's commit
protocol leaves a ``_SUCCESS`` marker only when the write finished, and
every reader here skips folders without it, so a reader never sees half a
batch.  Running a batch again (as ``foreachBatch`` may after a failure)
computes it again and replaces its own folder, and no other.
"""

from __future__ import annotations

import time
import uuid
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from stopwise import schemas
from stopwise.sources import storage
from stopwise.sources.tables import as_schema, read_table

BATCH_KEY = "batch_id"
VERSION_KEY = "version"

def write_batch(df: DataFrame, root: str, batch_id: int, key: str = BATCH_KEY) -> None:
    """Write ``df`` as folder ``key=batch_id`` under ``root``, replacing an earlier attempt of this batch.

    The rows are always computed: a streaming aggregate commits its state only
    for a batch whose output was read.
    """
    df.write.mode("overwrite").parquet(f"{root.rstrip('/')}/{key}={int(batch_id)}")


def latest_complete_id(spark: SparkSession, root: str, key: str = BATCH_KEY) -> int | None:
    ids = storage.complete_ids(spark, root, key)
    return ids[-1] if ids else None


def read_latest(spark: SparkSession, root: str, schema: T.StructType | str, key: str = BATCH_KEY) -> DataFrame:
    """The rows of the newest finished ``key=N`` folder, or no rows."""
    schema = as_schema(schema)
    last = latest_complete_id(spark, root, key)
    if last is None:
        return spark.createDataFrame([], schema)
    return read_table(spark, f"{root.rstrip('/')}/{key}={last}", schema)


def read_all_complete(
    spark: SparkSession,
    root: str,
    schema: T.StructType | str,
    key: str = BATCH_KEY,
    up_to: int | None = None,
) -> DataFrame:
    """All finished ``key=N`` folders as one table with ``key`` as a column.

    The folder layout is a Hive-style partitioned table, so a bound on
    ``key`` prunes whole folders before any file is opened.
    """
    root = root.rstrip("/")
    schema = as_schema(schema)
    full = T.StructType([T.StructField(key, T.LongType(), True)] + list(schema.fields))
    done = storage.complete_ids(spark, root, key)
    if up_to is not None:
        done = [i for i in done if i <= up_to]
    if not done:
        return spark.createDataFrame([], full)
    last = done[-1]
    unfinished = sorted(set(storage.all_ids(spark, root, key)) - set(done))
    df = spark.read.schema(full).option("basePath", root).parquet(root)
    cond = F.col(key) <= F.lit(last)
    skip = [i for i in unfinished if i < last]
    if skip:
        cond = cond & ~F.col(key).isin(skip)
    return df.where(cond).select(*[f.name for f in full.fields])


# ---------------------------------------------------------------- models

@dataclass(frozen=True)
class Model:
    """A trained model: vehicle factors U, destination factors T, and the R trained on."""

    vehicles: DataFrame
    destinations: DataFrame
    visits: DataFrame

    def factors(self) -> DataFrame:
        """U and T as one table ``side, id, factor``."""
        u = self.vehicles.select(F.lit("vehicle").alias("side"), F.col("vehicle_id").alias("id"), "factor")
        t = self.destinations.select(
            F.lit("destination").alias("side"), F.col("destination").alias("id"), "factor"
        )
        return u.unionByName(t)


def new_model_dir(models_root: str) -> str:
    """A new folder name under ``models_root``; names sort by creation time."""
    stamp = time.strftime("%Y%m%dT%H%M%S", time.gmtime())
    return f"{models_root.rstrip('/')}/model-{stamp}-{uuid.uuid4().hex[:12]}"


def save_model(model: Model, path: str) -> str:
    """Write U, T and R under ``path``; an existing model is never overwritten."""
    path = path.rstrip("/")
    model.vehicles.select("vehicle_id", "factor").write.mode("errorifexists").parquet(f"{path}/U")
    model.destinations.select("destination", "factor").write.mode("errorifexists").parquet(f"{path}/T")
    model.visits.select("vehicle_id", "destination", "visits").write.mode("errorifexists").parquet(f"{path}/R")
    return path


def load_model(spark: SparkSession, path: str, version: int | None = None) -> Model:
    """Read a saved model back with declared schemas; ``version`` picks one of those written by :func:`write_versions`."""
    path, own = path.rstrip("/"), "" if version is None else f"/{VERSION_KEY}={int(version)}"
    return Model(
        vehicles=read_table(spark, f"{path}/U{own}", schemas.VEHICLE_FACTORS),
        destinations=read_table(spark, f"{path}/T{own}", schemas.DESTINATION_FACTORS),
        visits=read_table(spark, f"{path}/R{own}", schemas.VISITS),
    )


def write_versions(df: DataFrame, path: str) -> DataFrame:
    """Write a table with a folder of its own for each ``version``, and read it back; nothing is overwritten."""
    df.hint("rebalance", F.col(VERSION_KEY)).write.mode("errorifexists").partitionBy(VERSION_KEY).parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path).select(*df.columns)


def load_factor_tables(spark: SparkSession, vehicles_path: str, destinations_path: str) -> DataFrame:
    """Saved U and T tables as one ``side, id, factor`` table, rows kept as stored."""
    u = read_table(spark, vehicles_path, schemas.VEHICLE_FACTORS)
    t = read_table(spark, destinations_path, schemas.DESTINATION_FACTORS)
    empty_r = spark.createDataFrame([], schemas.VISITS)
    return Model(u, t, empty_r).factors()


# ---------------------------------------------------------------- published tables

def publish_version(df: DataFrame, root: str, version: int) -> None:
    """Publish a whole new version of a table; readers switch only once it is complete."""
    write_batch(df, root, version, VERSION_KEY)


def read_published(spark: SparkSession, root: str, schema: T.StructType) -> DataFrame:
    """The newest complete version of a published table."""
    return read_latest(spark, root, schema, VERSION_KEY)

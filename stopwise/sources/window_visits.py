"""The visit matrix saved per arrival window, with old days merged into one batch.

Every window keeps the cells that had a stop in it, with their all-time visits at its end.
One small file names the live folders, one for each micro-batch and UTC day, and the last
micro-batch in them.  It is replaced as a whole, together with the merge that a new day brings,
so readers see the old windows or the merged batch, and a job that was cut short
starts again from what the file names.
"""

from __future__ import annotations

import json

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from stopwise.functions import arrival_window_start
from stopwise.functions.slots import floor_div
from stopwise.sources import storage

SAVED = "batch_start timestamp, vehicle_id string, destination string, visits bigint"
CELL = ["vehicle_id", "destination"]
KEEP_DAYS = 7
LIVE = "_live"
_DAY_SECONDS = 86_400


def _live(spark: SparkSession, root: str) -> dict:
    """The last micro-batch, and the day, folder and kind of each live part."""
    return json.loads(storage.read_text(spark, f"{root}/{LIVE}") or '{"last": -1, "parts": []}')


def _read(spark: SparkSession, root: str, parts: list[dict]) -> DataFrame:
    if not parts:
        return spark.createDataFrame([], SAVED)
    return spark.read.schema(SAVED).parquet(*[f"{root}/{p['folder']}" for p in parts])


def load_window_visits(spark: SparkSession, root: str) -> DataFrame:
    """The saved matrix: the merged batch, if any, and all later windows.

    A window that two micro-batches shared has its cells' final visits.
    """
    saved = _read(spark, root.rstrip("/"), _live(spark, root.rstrip("/"))["parts"])
    return saved.groupBy("batch_start", *CELL).agg(F.max("visits").alias("visits"))


def _merge(spark: SparkSession, root: str, parts: list[dict], batch_id: int) -> dict:
    """Write the latest visits of all cells in ``parts`` under their last window."""
    rows = _read(spark, root, parts)
    last = rows.agg(F.max(F.unix_micros("batch_start"))).first()[0]
    merged = {"day": max(p["day"] for p in parts), "folder": f"merged={batch_id}", "merged": True}
    visits = rows.groupBy(*CELL).agg(F.max("visits").alias("visits"))
    visits.select(F.timestamp_micros(F.lit(last)).alias("batch_start"), *CELL, "visits").write.mode("overwrite").parquet(
        f"{root}/{merged['folder']}"
    )
    return merged


def save_window_visits(stops: DataFrame, root: str, batch_id: int, keep_days: int = KEEP_DAYS, seconds: int = 15) -> None:
    """Add the ``stops`` of a micro-batch (``arrival_ts, vehicle_id, destination``) to the saved matrix.

    The windows of the last ``keep_days`` UTC days up to that of the latest stop stay as they were
    saved; all earlier ones are merged.  A micro-batch that was saved before is
    passed over.  Stops without an arrival time belong to no window and are left out.
    """
    root, spark = root.rstrip("/"), stops.sparkSession
    state = _live(spark, root)
    if batch_id <= state["last"]:
        return
    own = stops.where("arrival_ts is not null").groupBy(arrival_window_start(F.col("arrival_ts"), seconds).alias("batch_start"), *CELL)
    own = own.agg(F.count(F.lit(1)).alias("visits"))
    # Visits before this batch stand ahead of its windows, as if in a window of their own.
    before = _read(spark, root, state["parts"]).groupBy(*CELL).agg(F.max("visits").alias("visits"))
    before = before.select(F.lit(None).cast("timestamp").alias("batch_start"), *CELL, "visits")
    upto = Window.partitionBy(*CELL).orderBy(F.col("batch_start").asc_nulls_first()).rowsBetween(Window.unboundedPreceding, 0)
    saved = own.unionByName(before).withColumn("visits", F.sum("visits").over(upto)).where("batch_start is not null")
    day = floor_div(F.unix_seconds("batch_start"), _DAY_SECONDS)
    saved.withColumn("day", day).write.mode("overwrite").partitionBy("day").parquet(f"{root}/batch={batch_id}")

    days = [int(name.removeprefix("day=")) for name in storage.glob_names(spark, f"{root}/batch={batch_id}/day=*")]
    parts = state["parts"] + [{"day": d, "folder": f"batch={batch_id}/day={d}", "merged": False} for d in days]
    old = [p for p in parts if p["day"] <= max(days, default=0) - keep_days] if days else []
    if any(not p["merged"] for p in old):
        parts = [_merge(spark, root, old, batch_id)] + [p for p in parts if p not in old]
    storage.replace_text(spark, f"{root}/{LIVE}", json.dumps({"last": batch_id, "parts": parts}))

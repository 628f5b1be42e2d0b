"""The saved running visit matrix: latest state, state as of a batch, changes."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def distinct_snapshot_rows(snapshots: DataFrame) -> DataFrame:
    """Drop replayed writes: rows equal in all columns are kept once."""
    return snapshots.select("batch_id", "vehicle_id", "destination", "visits").distinct()


def latest_visits(snapshots: DataFrame, as_of: int | None = None) -> DataFrame:
    """The visit matrix R after the last saved batch, or after batch ``as_of``.

    Totals only grow, so a cell's value is its largest saved ``visits``;
    replayed rows change nothing.  The bound on ``batch_id`` is a plain
    filter, pushed into the scan (and pruning folders of a partitioned table).
    """
    if as_of is not None:
        snapshots = snapshots.where(F.col("batch_id") <= F.lit(int(as_of)))
    return snapshots.groupBy("vehicle_id", "destination").agg(F.max("visits").alias("visits"))


def visits_per_version(snapshots: DataFrame, last: int) -> DataFrame:
    """``version, vehicle_id, destination, visits``: the visit matrix after each version from 1 to ``last``.

    ``snapshots`` have a ``version`` from which on each row counts.  Every saved row
    crosses the network once; a cell is then repeated in all versions until it changes.
    """
    changed = snapshots.groupBy("vehicle_id", "destination", "version").agg(F.max("visits").alias("visits"))
    cell = Window.partitionBy("vehicle_id", "destination").orderBy("version")
    until = F.coalesce(F.lead("version").over(cell), F.lit(last + 1))
    held = changed.select("version", "vehicle_id", "destination", F.max("visits").over(cell).alias("visits"), until.alias("until"))
    versions = F.explode(F.sequence(F.col("version"), F.col("until") - 1))
    return held.select(versions.alias("version"), "vehicle_id", "destination", "visits")


def visit_changes_per_batch(snapshots: DataFrame) -> DataFrame:
    """``batch_id, cells, added_visits``: how much each saved batch changed R.

    For each cell the batches that wrote it are ordered, and the visits
    added in a batch are its total minus the cell's largest earlier total
    (zero before the first write).  Rows are spread by cell once; the
    removal of replayed rows and the per-cell window then reuse that
    layout, so the rows cross the network once before the final per-batch
    sums.  A cell has at most one row per batch, so a window over one cell
    is bounded by the number of batches.
    """
    by_cell = snapshots.repartition("vehicle_id", "destination")
    # Rows equal in (batch, vehicle, destination) are replays of one write.
    rows = by_cell.groupBy("vehicle_id", "destination", "batch_id").agg(F.max("visits").alias("visits"))
    earlier = (
        Window.partitionBy("vehicle_id", "destination")
        .orderBy("batch_id")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    prior = F.coalesce(F.max("visits").over(earlier), F.lit(0))
    return (
        rows.withColumn("added", F.col("visits") - prior)
        .groupBy("batch_id")
        .agg(
            F.count(F.lit(1)).alias("cells"),
            F.sum("added").cast("bigint").alias("added_visits"),
        )
    )


def visit_differences(saved: DataFrame, counted: DataFrame) -> DataFrame:
    """Cells whose visits differ between two visit matrices, a missing cell counting as 0.

    Both sides are added up per cell in one aggregation, with no join.
    """
    none = F.lit(0).cast("bigint")
    cell = ["vehicle_id", "destination"]
    both = saved.select(*cell, F.col("visits").alias("saved_visits"), none.alias("counted_visits")).unionByName(
        counted.select(*cell, none.alias("saved_visits"), F.col("visits").alias("counted_visits"))
    )
    return (
        both.groupBy(*cell)
        .agg(F.sum("saved_visits").alias("saved_visits"), F.sum("counted_visits").alias("counted_visits"))
        .withColumn("difference", F.col("saved_visits") - F.col("counted_visits"))
        .where("difference <> 0")
    )


def vehicle_history(visits: DataFrame, vehicle_id: str) -> DataFrame:
    """``destination, visits``: what one vehicle has visited."""
    return visits.where(F.col("vehicle_id") == F.lit(vehicle_id)).select("destination", "visits")

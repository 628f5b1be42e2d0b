"""The running visit matrix, saved micro-batch by micro-batch and merged as it grows.

Each batch saves the cells that it changed in a folder of its own.  One small file names the
*live parts*: the folders that together hold the matrix.  It is replaced as a whole once a
batch is written, so readers see all of a batch or nothing, and find the parts without
listing the folder.

Whenever ``FAN_OUT`` neighbouring parts have one tier, they are merged into a part of the
next, with the latest visits of each cell.  After n batches there are less than
``FAN_OUT * log(n)`` live parts, and a cell has been written once for each tier.  Merged
parts stay where they are, and each merge notes what it was made of, so the matrix can
be read as of any batch.  One job at a time saves into a folder.
"""

from __future__ import annotations

import json
from collections.abc import Callable
from dataclasses import astuple, dataclass

from pyspark.sql import DataFrame, SparkSession

from stopwise import schemas
from stopwise.operators.snapshots import latest_visits
from stopwise.sources import storage
from stopwise.sources.sinks import BATCH_KEY, write_batch

FAN_OUT = 4
LIVE = "_live"
# Spark's readers of the matrix folder pass over this one.
MERGED = "_merged"
MADE_OF = "_made_of"


@dataclass(frozen=True)
class Part:
    """Saved cells up to batch ``last``, from where the part before ends; tier 0 is a single batch."""

    last: int
    tier: int = 0

    def folder(self, root: str) -> str:
        return f"{root}/{BATCH_KEY}={self.last}" if not self.tier else f"{root}/{MERGED}/tier={self.tier}/{BATCH_KEY}={self.last}"


def _parts(text: str) -> list[Part]:
    return [Part(*p) for p in json.loads(text)]


def _text(parts: list[Part]) -> str:
    return json.dumps([astuple(p) for p in parts])


def live_parts(spark: SparkSession, root: str, as_of: int | None = None) -> list[Part]:
    """The parts that hold the matrix, as it stood after batch ``as_of`` if given.

    A folder without a list of parts, as one that only ever got single batches, is listed.
    """
    root = root.rstrip("/")
    named = storage.read_text(spark, f"{root}/{LIVE}")
    pending = _parts(named) if named else [Part(i) for i in storage.complete_ids(spark, root, BATCH_KEY)]
    if as_of is None:
        return pending
    kept = []
    while pending:
        part = pending.pop(0)
        if part.last <= as_of:
            kept.append(part)
        else:
            # Later parts hold later batches only; this one may have earlier ones inside.
            pending = _parts(storage.read_text(spark, f"{part.folder(root)}/{MADE_OF}") or "[]") if part.tier else []
    return kept


def latest_visit_batch(spark: SparkSession, root: str, as_of: int | None = None) -> int | None:
    """The last finished batch of the saved visit matrix, up to ``as_of`` if given."""
    parts = live_parts(spark, root, as_of)
    return parts[-1].last if parts else None


def _read(spark: SparkSession, root: str, parts: list[Part]) -> DataFrame:
    """Cells of some parts as ``batch_id, vehicle_id, destination, visits``; merged ones have the last batch's id."""
    found = spark.createDataFrame([], schemas.VISIT_SNAPSHOTS)
    for base, own in ((root, [p for p in parts if not p.tier]), (f"{root}/{MERGED}", [p for p in parts if p.tier])):
        if own:
            cells = spark.read.schema(schemas.VISIT_SNAPSHOTS).option("basePath", base).parquet(*[p.folder(root) for p in own])
            cells = cells.select(*schemas.VISIT_SNAPSHOTS.names)
            found = cells if len(own) == len(parts) else found.unionByName(cells)
    return found


def read_visit_snapshots(spark: SparkSession, root: str, as_of: int | None = None) -> DataFrame:
    """Saved visit cells of all finished batches as ``batch_id, vehicle_id, destination, visits``.

    Where batches were merged, the merged cells are read in their place.
    """
    root = root.rstrip("/")
    return _read(spark, root, live_parts(spark, root, as_of))


def load_visits(spark: SparkSession, root: str, as_of: int | None = None) -> DataFrame:
    """The saved visit matrix R as it stood after batch ``as_of`` (default: the last)."""
    return latest_visits(read_visit_snapshots(spark, root, as_of))


def _by_cell(cells: DataFrame) -> DataFrame:
    """Cells dealt to one task, and so one file, for each core: a stream's many state partitions would each write one."""
    return cells.repartition(cells.sparkSession.sparkContext.defaultParallelism, "vehicle_id", "destination")


def _merge(spark: SparkSession, root: str, parts: list[Part]) -> Part:
    """Write the latest visits of the cells in ``parts``, replacing an attempt that was cut short."""
    merged = Part(parts[-1].last, parts[-1].tier + 1)
    visits = latest_visits(_by_cell(_read(spark, root, parts))).select(*schemas.VISITS.names)
    visits.write.mode("overwrite").parquet(merged.folder(root))
    storage.replace_text(spark, f"{merged.folder(root)}/{MADE_OF}", _text(parts))
    return merged


def with_batch(parts: list[Part], batch_id: int, merge: Callable[[list[Part]], Part]) -> list[Part]:
    """``parts`` with one more batch, after the merges that are due."""
    parts = [*parts, Part(batch_id)]
    while len(parts) >= FAN_OUT and len({p.tier for p in parts[-FAN_OUT:]}) == 1:
        parts[-FAN_OUT:] = [merge(parts[-FAN_OUT:])]
    return parts


def save_visit_cells(cells: DataFrame, root: str, batch_id: int) -> None:
    """Save the cells changed in one micro-batch with their new totals.

    A batch that comes again, as after a crash, replaces an attempt that no
    reader has seen; one that was finished is left as it is.  Its rows are computed in
    either case: a streaming aggregate commits its state only for a batch whose
    output was read.
    """
    root, spark = root.rstrip("/"), cells.sparkSession
    parts = live_parts(spark, root)
    if storage.exists(spark, f"{root}/{LIVE}") and parts[-1].last >= batch_id:
        cells.write.format("noop").mode("overwrite").save()
        return
    write_batch(_by_cell(cells.select(*schemas.VISITS.names)), root, batch_id)
    parts = with_batch([p for p in parts if p.last < batch_id], batch_id, lambda due: _merge(spark, root, due))
    storage.replace_text(spark, f"{root}/{LIVE}", _text(parts))


def save_merged(saved: DataFrame, root: str, last: int) -> None:
    """Start a matrix folder with all cells saved elsewhere through batch ``last``, merged into one part.

    A job can go on saving later batches there.
    """
    root, spark, part = root.rstrip("/"), saved.sparkSession, Part(last, 1)
    latest_visits(saved, as_of=last).select(*schemas.VISITS.names).write.mode("overwrite").parquet(part.folder(root))
    storage.replace_text(spark, f"{root}/{LIVE}", _text([part]))

"""Rank-1 alternating least squares over a sparse visit matrix.

With one factor per vehicle (u) and per destination (t), a regulariser
``reg`` added once per row, and sums over observed cells only, one
iteration is::

    t[d] = sum_v r[v,d] * u[v] / (sum_v u[v]^2 + reg)      (destination step)
    u[v] = sum_d r[v,d] * t[d] / (sum_d t[d]^2 + reg)      (vehicle step, new t)

Each step exactly minimises ``sum (r - u t)^2 + reg (sum u^2 + sum t^2)``
over one side, so the objective never rises.  This differs from MLlib's
``ALS``, which scales the regulariser by each row's number of ratings.

Execution plan.  R is written once as a table bucketed and sorted by
vehicle, and both steps reuse that layout:

* vehicle step: R joins T (broadcast when its measured size allows) and
  aggregates by vehicle on R's buckets, with no shuffle at all;
* destination step: U, one row per vehicle, is sent to R's buckets, each of
  which hashes its own part of U.  U is never broadcast, so it does not pass
  through the driver, and R needs no sorting.  R stays where it is and is
  aggregated by destination with a partial aggregate, so only one partial row
  per destination and task crosses the network.

T and U are checkpointed in every iteration.  This cuts the lineage of the
loop, keeps each step's plan small and survives the loss of executors.

Several matrices can be fitted in the same steps: ``within`` names the columns
that set them apart, and each gets factors of its own.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from contextlib import contextmanager

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from stopwise import schemas
from stopwise.functions import starting_factor
from stopwise.operators.joins import fits_broadcast, join_checked
from stopwise.sources.sinks import Model
from stopwise.sources.storage import ensure_spark_checkpoint_dir, new_run_dir
from stopwise.sources.tables import bucketed_table, read_table

REG = 3.14
ITERATIONS = 9
SEED = 42


def starting_vehicle_factors(visits: DataFrame, seed: int = SEED, within: Sequence[str] = ()) -> DataFrame:
    """``vehicle_id, factor``: one seeded whole-number factor from 1 to 5 per vehicle."""
    vehicles = visits.select(*within, "vehicle_id").distinct()
    return vehicles.select(*within, "vehicle_id", starting_factor(F.col("vehicle_id"), seed).alias("factor"))


def cells_per_vehicle(visits: DataFrame) -> DataFrame:
    """``vehicle_id, cells``: the number of cells each vehicle has in R."""
    return visits.groupBy("vehicle_id").agg(F.count(F.lit(1)).alias("cells"))


def duplicated_start(visits: DataFrame, seed: int = SEED) -> DataFrame:
    """The duplicated start: a vehicle's starting factor counts once per cell it has.

    Returned as one row per vehicle with a ``weight`` column (its number of
    cells) instead of that many copies, so the first step costs the same
    as any other.
    """
    start = starting_vehicle_factors(visits, seed)
    return start.join(cells_per_vehicle(visits), "vehicle_id").select(
        "vehicle_id", "factor", F.col("cells").cast("double").alias("weight")
    )


def als_sums(joined: DataFrame, *key: str) -> DataFrame:
    """Per ``key``: ``sum_sq`` = sum of w*factor^2 and ``sum_prod`` = sum of w*visits*factor.

    ``w`` is the optional ``weight`` column of the joined rows (1 when absent).
    """
    w = F.col("weight") if "weight" in joined.columns else F.lit(1.0)
    f = F.col("factor")
    return joined.groupBy(*key).agg(
        F.sum(w * f * f).alias("sum_sq"),
        F.sum(w * F.col("visits").cast("double") * f).alias("sum_prod"),
    )


def _solve(sums: DataFrame, key: Sequence[str], reg: float) -> DataFrame:
    return sums.select(*key, (F.col("sum_prod") / (F.col("sum_sq") + F.lit(float(reg)))).alias("factor"))


def join_vehicle_factors(visits: DataFrame, u: DataFrame, within: Sequence[str] = ()) -> DataFrame:
    """Cells of R with their vehicle's factor (and weight, when U has one)."""
    return visits.join(u, [*within, "vehicle_id"])


def join_destination_factors(
    visits: DataFrame, t: DataFrame, broadcast_t: bool | None = None, within: Sequence[str] = ()
) -> DataFrame:
    """Cells of R with their destination's factor; cells without one drop out.

    ``broadcast_t`` says whether T was measured small enough to broadcast;
    when unknown it is measured here.
    """
    if broadcast_t is None:
        return join_checked(visits, t, [*within, "destination"])
    return visits.join(F.broadcast(t) if broadcast_t else t, [*within, "destination"])


def destination_sums(visits: DataFrame, u: DataFrame, within: Sequence[str] = ()) -> DataFrame:
    """The two sums of a destination step, one term per cell of R."""
    return als_sums(join_vehicle_factors(visits, u, within), *within, "destination")


def destination_step(visits: DataFrame, u: DataFrame, reg: float = REG, within: Sequence[str] = ()) -> DataFrame:
    """Solve T for a fixed U: ``destination, factor``."""
    return _solve(destination_sums(visits, u, within), [*within, "destination"], reg)


def vehicle_step(
    visits: DataFrame, t: DataFrame, reg: float = REG, broadcast_t: bool | None = None, within: Sequence[str] = ()
) -> DataFrame:
    """Solve U for a fixed T: ``vehicle_id, factor``.

    Only cells whose destination has a factor take part.  ``broadcast_t``
    says whether T was measured small enough to broadcast; when unknown it
    is measured here.
    """
    key = [*within, "vehicle_id"]
    return _solve(als_sums(join_destination_factors(visits, t, broadcast_t, within), *key), key, reg)


def objective(
    visits: DataFrame, u: DataFrame, t: DataFrame, reg: float = REG, broadcast_t: bool | None = None
) -> DataFrame:
    """One row ``objective``: sum over cells of (r - u t)^2 + reg (sum u^2 + sum t^2)."""
    # Hashed in parts where the cells lie; a broadcast would pass all of U through the driver.
    with_u = join_vehicle_factors(visits, u.withColumnRenamed("factor", "u").hint("shuffle_hash"))
    cells = join_destination_factors(with_u, t.withColumnRenamed("factor", "t"), broadcast_t)
    reg_l = F.lit(float(reg))
    parts = [
        cells.select(((F.col("visits") - F.col("u") * F.col("t")) ** 2).alias("x")),
        u.select((reg_l * F.col("factor") ** 2).alias("x")),
        t.select((reg_l * F.col("factor") ** 2).alias("x")),
    ]
    return parts[0].unionByName(parts[1]).unionByName(parts[2]).agg(
        F.coalesce(F.sum("x"), F.lit(0.0)).alias("objective")
    )


# Cells of R per bucket when the bucket count is chosen from R's size.
CELLS_PER_BUCKET = 250_000


def bucket_count(cells: int, most: int) -> int:
    """Buckets for R: one per ``CELLS_PER_BUCKET`` cells, at least 1 and at most ``most``."""
    return max(1, min(most, -(-cells // CELLS_PER_BUCKET)))


@contextmanager
def visits_by_vehicle(
    visits: DataFrame, work_dir: str, buckets: int | None = None, stored: bool = False, within: Sequence[str] = ()
) -> Iterator[tuple[DataFrame, int]]:
    """R laid out for the loop: a table bucketed and sorted by vehicle under ``work_dir``.

    Without ``buckets``, R is counted and given one bucket per
    ``CELLS_PER_BUCKET`` cells, up to the number that Spark allows a table.
    R is checkpointed first, so that it is computed once, unless ``stored``
    says that it is read straight from files.  Gives the table and its bucket
    count; the files outlive the block.
    """
    spark = visits.sparkSession
    r = visits.select(*within, "vehicle_id", "destination", F.col("visits").cast("bigint").alias("visits"))
    if buckets is None:
        if not stored:
            ensure_spark_checkpoint_dir(spark)
            r = r.checkpoint(eager=True)
        buckets = bucket_count(r.count(), int(spark.conf.get("spark.sql.sources.bucketing.maxBuckets")))
    with bucketed_table(r, f"{work_dir}/R", [*within, "vehicle_id"], buckets) as table:
        yield table, buckets


def _dealt(u: DataFrame, buckets: int, within: Sequence[str] = ()) -> DataFrame:
    """U sent to the buckets of R, to be joined there by hashing."""
    return u.repartition(buckets, *within, "vehicle_id").hint("shuffle_hash")


class AlsFit:
    """The result of :func:`als_fit`: the final model and one objective per iteration."""

    def __init__(self, model: Model, objectives: list[float]):
        self.model = model
        self.objectives = objectives

    def objective_trace(self) -> DataFrame:
        """``iteration, objective`` after each iteration."""
        return self.model.visits.sparkSession.createDataFrame(
            list(enumerate(self.objectives, start=1)), "iteration int, objective double"
        )


def als_fit(
    visits: DataFrame,
    iterations: int = ITERATIONS,
    reg: float = REG,
    seed: int = SEED,
    init: DataFrame | None = None,
    trace: bool = False,
    buckets: int | None = None,
    work_dir: str | None = None,
    stored: bool = False,
    within: Sequence[str] = (),
) -> AlsFit:
    """Fit one factor per vehicle and destination to R by alternating steps.

    ``init`` gives starting vehicle factors (``vehicle_id, factor`` and an
    optional ``weight``); by default they come from
    :func:`starting_vehicle_factors`.  With ``trace`` the objective after
    each iteration is kept.  R is written below ``work_dir`` (a new folder
    under the session's checkpoint folder by default); ``stored`` says that
    ``visits`` is read straight from files and needs no copy before that.  With
    ``within`` all tables of the model have these columns too; ``trace`` knows one
    matrix only.
    """
    if iterations < 1:
        raise ValueError("iterations must be at least 1")
    if trace and within:
        raise ValueError("the objective is kept for a single matrix only")
    spark = visits.sparkSession
    ensure_spark_checkpoint_dir(spark)
    work = work_dir or new_run_dir(spark, "als")
    objectives: list[float] = []
    with visits_by_vehicle(visits, work, buckets, stored, within) as (r, n):
        u = init if init is not None else starting_vehicle_factors(r, seed, within)
        small_t = None
        for _ in range(iterations):
            t = destination_step(r, _dealt(u, n, within), reg, within).checkpoint(eager=True)
            if small_t is None:
                # T always has one row per destination of R, so it is measured once.
                small_t = fits_broadcast(t)
            u = vehicle_step(r, t, reg, small_t, within).checkpoint(eager=True)
            if trace:
                objectives.append(objective(r, u, t, reg, broadcast_t=small_t).first()["objective"])
    cells = T.StructType([visits.schema[c] for c in within] + schemas.VISITS.fields)
    return AlsFit(Model(vehicles=u, destinations=t, visits=read_table(spark, f"{work}/R", cells)), objectives)

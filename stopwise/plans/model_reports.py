"""Jobs over the saved visit matrix and models: ALS training and recommendation."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stopwise import schemas
from stopwise.functions import floor_div
from stopwise.operators import als, recommend as rec, snapshots as snap
from stopwise.operators.backtest import backtest
from stopwise.operators.counts import visit_matrix as count_visits
from stopwise.plans import inputs
from stopwise.plans.inputs import MAIN_FEED
from stopwise.sources import saved_visits, sinks, storage
from stopwise.sources.tables import as_schema, read_table, table_path

# The vehicle the single-vehicle jobs look at unless told otherwise.
DEFAULT_VEHICLE = "ID_V00000003"

# The micro-batch the as-of view stops at unless told otherwise.
DEFAULT_AS_OF = 86399

# Saved micro-batches between two trainings: those of one day, at one every 15 seconds.
BATCHES_PER_VERSION = 5760


def _latest(spark: SparkSession, tables_dir: str) -> DataFrame:
    return snap.latest_visits(inputs.snapshots(spark, tables_dir))


# ---------------------------------------------------------------- saved visit matrix

def latest_visit_matrix(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The saved visit matrix after the last saved micro-batch."""
    return _latest(spark, tables_dir)


def visits_as_of(spark: SparkSession, tables_dir: str, batch_id: int = DEFAULT_AS_OF) -> DataFrame:
    """The saved visit matrix as it stood after micro-batch ``batch_id``."""
    return snap.latest_visits(inputs.snapshots(spark, tables_dir), as_of=batch_id)


def distinct_snapshot_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Saved visit rows with replayed writes removed."""
    return snap.distinct_snapshot_rows(inputs.snapshots(spark, tables_dir))


def compact_saved_visits(spark: SparkSession, tables_dir: str, up_to: int = DEFAULT_AS_OF) -> DataFrame:
    """The saved visit matrix after merging its batches through ``up_to`` into one.

    The merged batch is written to a new folder and read back; later batches
    stay as they are, with replayed writes removed.
    """
    saved = inputs.snapshots(spark, tables_dir)
    last = saved.where(F.col("batch_id") <= up_to).agg(F.max("batch_id")).first()[0]
    rows = snap.distinct_snapshot_rows(saved)
    if last is None:
        return rows
    root = storage.new_run_dir(spark, "compact_saved_visits")
    saved_visits.save_merged(saved, root, last)
    return saved_visits.read_visit_snapshots(spark, root).unionByName(rows.where(F.col("batch_id") > last))


def audit_saved_visits(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Cells whose saved visits differ from a recount of the main feed."""
    return snap.visit_differences(_latest(spark, tables_dir), count_visits(inputs.pings(spark, tables_dir, MAIN_FEED)))


def visit_changes_per_batch(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Cells written and visits added by each saved micro-batch."""
    return snap.visit_changes_per_batch(inputs.snapshots(spark, tables_dir))


def vehicle_history(spark: SparkSession, tables_dir: str, vehicle_id: str = DEFAULT_VEHICLE) -> DataFrame:
    """The destinations one vehicle has visited, and how often."""
    return snap.vehicle_history(_latest(spark, tables_dir), vehicle_id)


# ---------------------------------------------------------------- saved model

def load_saved_model(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Saved vehicle and destination factors as one ``side, id, factor`` table."""
    return sinks.load_factor_tables(
        spark,
        table_path(tables_dir, inputs.VEHICLE_FACTORS),
        table_path(tables_dir, inputs.DESTINATION_FACTORS),
    )


def unvisited_destinations(spark: SparkSession, tables_dir: str, vehicle_id: str = DEFAULT_VEHICLE) -> DataFrame:
    """Destinations with saved factors that one vehicle has never visited."""
    return rec.unvisited_destinations(
        inputs.destination_factors(spark, tables_dir), inputs.snapshots(spark, tables_dir), vehicle_id
    )


def candidate_scores(spark: SparkSession, tables_dir: str, vehicle_id: str = DEFAULT_VEHICLE) -> DataFrame:
    """Every unvisited destination of one vehicle scored as u * t."""
    return (
        rec.candidate_scores(
            inputs.vehicle_factors(spark, tables_dir),
            inputs.destination_factors(spark, tables_dir),
            inputs.snapshots(spark, tables_dir),
            vehicle_id,
        )
    )


def visits_with_saved_factors(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each saved visit cell with its factors and predicted visits."""
    u = inputs.vehicle_factors(spark, tables_dir).withColumnRenamed("factor", "u")
    t = inputs.destination_factors(spark, tables_dir).withColumnRenamed("factor", "t")
    cells = _latest(spark, tables_dir).join(u, "vehicle_id").join(t, "destination")
    return (
        cells.select(
            "vehicle_id", "destination", "visits", "u", "t", (F.col("u") * F.col("t")).alias("predicted")
        )
    )


def recommend_from_saved_model(
    spark: SparkSession, tables_dir: str, vehicle_id: str = DEFAULT_VEHICLE
) -> DataFrame:
    """The best-scoring unvisited destination of one vehicle."""
    return (
        rec.recommend(
            inputs.vehicle_factors(spark, tables_dir),
            inputs.destination_factors(spark, tables_dir),
            inputs.snapshots(spark, tables_dir),
            vehicle_id,
        )
    )


def _fleet(spark: SparkSession, tables_dir: str, k: int) -> DataFrame:
    return rec.recommend_top_k(
        inputs.vehicle_factors(spark, tables_dir),
        inputs.destination_factors(spark, tables_dir),
        inputs.snapshots(spark, tables_dir),
        k,
    )


def recommend_fleet_from_saved_model(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every vehicle's best unvisited destination, written as a table and read back."""
    out = storage.new_run_dir(spark, "fleet_recommendations")
    _fleet(spark, tables_dir, 1).select("vehicle_id", "destination", "score").write.mode(
        "errorifexists"
    ).parquet(out)
    return read_table(spark, out, schemas.RECOMMENDATIONS)


def recommend_fleet_top3(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Up to three unvisited destinations per vehicle, ranked."""
    return _fleet(spark, tables_dir, 3)


def recommended_destination_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How many vehicles each destination is recommended to."""
    return _fleet(spark, tables_dir, 1).groupBy("destination").agg(F.count(F.lit(1)).alias("vehicles"))


# ---------------------------------------------------------------- ALS

def starting_vehicle_factors(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Seeded starting factor of every vehicle in the saved visit matrix."""
    return als.starting_vehicle_factors(_latest(spark, tables_dir))


def als_sums_per_destination(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The two sums of the first destination step, per destination."""
    r = _latest(spark, tables_dir)
    return als.destination_sums(r, als.starting_vehicle_factors(r))


def destination_factor_step(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Destination factors solved once from the starting vehicle factors."""
    r = _latest(spark, tables_dir)
    return als.destination_step(r, als.starting_vehicle_factors(r))


def vehicle_factor_step(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Vehicle factors solved once from the saved destination factors."""
    return als.vehicle_step(_latest(spark, tables_dir), inputs.destination_factors(spark, tables_dir))


def fit_visit_factors(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Nine ALS iterations on the visit matrix of the main feed."""
    r = count_visits(inputs.pings(spark, tables_dir, MAIN_FEED))
    return als.als_fit(r).model.factors()


def fit_factors_duplicated_start(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Nine ALS iterations from the duplicated start, where each vehicle's factor counts once per cell."""
    r = _latest(spark, tables_dir)
    return als.als_fit(r, init=als.duplicated_start(r)).model.factors()


def als_objective_trace(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The ALS objective after each of the nine iterations on the saved visit matrix."""
    return als.als_fit(_latest(spark, tables_dir), trace=True).objective_trace()


def als_training_error(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Cells, RMSE and mean visits of the nine-iteration model on the saved visit matrix."""
    model = als.als_fit(_latest(spark, tables_dir)).model
    cells = model.visits.join(model.vehicles.withColumnRenamed("factor", "u"), "vehicle_id").join(
        model.destinations.withColumnRenamed("factor", "t"), "destination"
    )
    return (
        cells.agg(
            F.count(F.lit(1)).alias("cells"),
            F.sqrt(F.avg((F.col("visits") - F.col("u") * F.col("t")) ** 2)).alias("rmse"),
            F.avg(F.col("visits").cast("double")).alias("mean_visits"),
        )
    )


def retrained_fleet_recommendations(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Train on the latest saved visit matrix, then recommend one destination per vehicle of R.

    Jobs 5b and 5c chained on the saved matrix: the nine-iteration model's
    U and T, with R as the visit history.
    """
    model = als.als_fit(_latest(spark, tables_dir)).model
    return rec.recommend_all(model.vehicles, model.destinations, model.visits)


def train_visit_model(spark: SparkSession, tables_dir: str, models_root: str | None = None) -> DataFrame:
    """Train on the latest saved visit matrix and save the model in a new folder.

    Returns the saved factors, read back.
    """
    model = als.als_fit(_latest(spark, tables_dir)).model
    root = models_root or storage.new_run_dir(spark, "models")
    path = sinks.save_model(model, sinks.new_model_dir(root))
    return sinks.load_model(spark, path).factors()


def refresh_recommendations(spark: SparkSession, tables_dir: str, work_dir: str | None = None) -> DataFrame:
    """Batch chain: visit matrix from the main feed, ALS fit, saved model, fleet recommendations.

    The visit matrix, the model and the recommendations are each written
    below ``work_dir`` (a new folder by default); the recommendations are
    returned as read back from their table.
    """
    work = work_dir or storage.new_run_dir(spark, "refresh_recommendations")
    matrix_dir = f"{work}/visit_matrix"
    count_visits(inputs.pings(spark, tables_dir, MAIN_FEED)).write.mode("errorifexists").parquet(matrix_dir)
    r = read_table(spark, matrix_dir, schemas.VISITS)
    model = als.als_fit(r, stored=True).model
    model_dir = sinks.save_model(model, sinks.new_model_dir(f"{work}/models"))
    saved = sinks.load_model(spark, model_dir)
    recs_dir = f"{work}/recommendations"
    rec.recommend_all(saved.vehicles, saved.destinations, saved.visits).write.mode("errorifexists").parquet(
        recs_dir
    )
    return read_table(spark, recs_dir, schemas.RECOMMENDATIONS)


def recommendation_backtest(
    spark: SparkSession, tables_dir: str, batch_id: int = DEFAULT_AS_OF, k: int = 3
) -> DataFrame:
    """How many of the destinations recommended after micro-batch ``batch_id`` were visited later.

    The model stands beside plain popularity, so its use shows in the difference.
    """
    model = als.als_fit(visits_as_of(spark, tables_dir, batch_id)).model
    return backtest(model, inputs.snapshots(spark, tables_dir), k)


def vehicle_recommendation_history(
    spark: SparkSession, tables_dir: str, period: int = BATCHES_PER_VERSION, work_dir: str | None = None
) -> DataFrame:
    """The fleet recommendations as published after each ``period`` of saved micro-batches.

    Every version is trained on the visit matrix as it stood after the last
    batch of its period.  All versions are trained in the same steps, so their number
    adds rows but no jobs.  Each has folders of its own for its model (see
    :func:`stopwise.sources.sinks.load_model`) and its recommendations below
    ``work_dir`` (a new folder by default), which are never written again.
    """
    work = work_dir or storage.new_run_dir(spark, "recommendation_history")
    saved = inputs.snapshots(spark, tables_dir).withColumn("period", floor_div(F.col("batch_id"), period))
    periods = saved.groupBy("period").agg(F.max("batch_id").alias("last")).orderBy("period").collect()
    columns = "version int, trained_batch bigint, vehicle_id string, destination string, score double"
    if not periods:
        return spark.createDataFrame([], columns)
    numbered = [(number, row["period"], row["last"]) for number, row in enumerate(periods, start=1)]
    versions = F.broadcast(spark.createDataFrame(numbered, "version int, period bigint, trained_batch bigint"))

    within = [sinks.VERSION_KEY]
    matrices = snap.visits_per_version(saved.join(versions, "period"), len(periods))
    visits = sinks.write_versions(matrices, f"{work}/models/R")
    fitted = als.als_fit(visits, stored=True, within=within).model
    vehicles = sinks.write_versions(fitted.vehicles, f"{work}/models/U")
    destinations = sinks.write_versions(fitted.destinations, f"{work}/models/T")
    best = rec.recommend_all(vehicles, destinations, visits, within).join(versions, "version")
    return sinks.write_versions(best.select(*as_schema(columns).names), f"{work}/recommendations")

"""Every ready-made job by name, with the DuckDB statement of its result where one exists.

Used by the command line (``python -m stopwise``) and by the tests that
cross-check each exact job against its statement.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from stopwise.plans import feed_reports as fr
from stopwise.plans import feed_reports_sql as frs
from stopwise.plans import fleet_reports as fl
from stopwise.plans import fleet_reports_sql as fls
from stopwise.plans import model_reports as mr
from stopwise.plans import model_reports_sql as mrs
from stopwise.plans import stream_jobs as sj
from stopwise.plans import stream_jobs_sql as sjs

Job = Callable[[SparkSession, str], DataFrame]

# name -> (job, DuckDB statement or None when the result is an estimate or not fixed)
JOBS: dict[str, tuple[Job, str | None]] = {
    "parse_feed_lines": (fr.parse_feed_lines, frs.PARSE_FEED_LINES_SQL),
    "malformed_lines": (fr.malformed_lines, frs.MALFORMED_LINES_SQL),
    "stop_pings": (fr.stop_pings, frs.STOP_PINGS_SQL),
    "stops_without_catch_all": (fr.stops_without_catch_all, frs.STOPS_WITHOUT_CATCH_ALL_SQL),
    "pings_with_slot": (fr.pings_with_slot, frs.PINGS_WITH_SLOT_SQL),
    "union_feed_pings": (fr.union_feed_pings, frs.UNION_FEED_PINGS_SQL),
    "stops_per_vehicle": (fr.stops_per_vehicle, frs.STOPS_PER_VEHICLE_SQL),
    "stops_per_destination": (fr.stops_per_destination, frs.STOPS_PER_DESTINATION_SQL),
    "stops_per_location": (fr.stops_per_location, frs.STOPS_PER_LOCATION_SQL),
    "pings_per_slot": (fr.pings_per_slot, frs.PINGS_PER_SLOT_SQL),
    "visit_matrix": (fr.visit_matrix, frs.VISIT_MATRIX_SQL),
    "top_destinations": (fr.top_destinations, frs.TOP_DESTINATIONS_SQL),
    "top_destinations_unfiltered": (fr.top_destinations_unfiltered, frs.TOP_DESTINATIONS_UNFILTERED_SQL),
    "top_locations": (fr.top_locations, frs.TOP_LOCATIONS_SQL),
    "top_locations_without_catch_all": (
        fr.top_locations_without_catch_all,
        frs.TOP_LOCATIONS_WITHOUT_CATCH_ALL_SQL,
    ),
    "two_feed_stops_per_destination": (
        fr.two_feed_stops_per_destination,
        frs.TWO_FEED_STOPS_PER_DESTINATION_SQL,
    ),
    "stops_per_destination_per_slot": (
        fr.stops_per_destination_per_slot,
        frs.STOPS_PER_DESTINATION_PER_SLOT_SQL,
    ),
    "busiest_slot_per_destination": (fr.busiest_slot_per_destination, frs.BUSIEST_SLOT_PER_DESTINATION_SQL),
    "top_destinations_per_slot": (fr.top_destinations_per_slot, frs.TOP_DESTINATIONS_PER_SLOT_SQL),
    "vehicle_activity_summary": (fr.vehicle_activity_summary, frs.VEHICLE_ACTIVITY_SUMMARY_SQL),
    "destination_reach": (fr.destination_reach, frs.DESTINATION_REACH_SQL),
    "location_destination_mix": (fr.location_destination_mix, frs.LOCATION_DESTINATION_MIX_SQL),
    "top_location_per_destination": (fr.top_location_per_destination, frs.TOP_LOCATION_PER_DESTINATION_SQL),
    "vehicles_per_slot": (fr.vehicles_per_slot, frs.VEHICLES_PER_SLOT_SQL),
    "feed_share_per_destination": (fr.feed_share_per_destination, frs.FEED_SHARE_PER_DESTINATION_SQL),
    "repeated_lines": (fr.repeated_lines, frs.REPEATED_LINES_SQL),
    "lines_per_arrival_batch": (fr.lines_per_arrival_batch, frs.LINES_PER_ARRIVAL_BATCH_SQL),
    "late_pings_per_batch": (fr.late_pings_per_batch, frs.LATE_PINGS_PER_BATCH_SQL),
    "malformed_reasons": (fr.malformed_reasons, frs.MALFORMED_REASONS_SQL),
    "destination_flows": (fr.destination_flows, frs.DESTINATION_FLOWS_SQL),
    "destination_name_repairs": (fr.destination_name_repairs, frs.DESTINATION_NAME_REPAIRS_SQL),
    "clean_pings": (fl.clean_pings, fls.CLEAN_PINGS_SQL),
    "vehicle_stays": (fl.vehicle_stays, fls.VEHICLE_STAYS_SQL),
    "distance_per_vehicle_per_day": (fl.distance_per_vehicle_per_day, fls.DISTANCE_PER_VEHICLE_PER_DAY_SQL),
    "restated_daily_stops": (fl.restated_daily_stops, fls.RESTATED_DAILY_STOPS_SQL),
    "recommend_by_shared_visits": (fl.recommend_by_shared_visits, fls.RECOMMEND_BY_SHARED_VISITS_SQL),
    "approx_destination_reach": (fr.approx_destination_reach, None),
    "approx_vehicles_per_slot": (fr.approx_vehicles_per_slot, None),
    "approx_top_destinations": (fr.approx_top_destinations, None),
    "latest_visit_matrix": (mr.latest_visit_matrix, mrs.LATEST_VISIT_MATRIX_SQL),
    "visits_as_of": (mr.visits_as_of, mrs.VISITS_AS_OF_SQL),
    "distinct_snapshot_rows": (mr.distinct_snapshot_rows, mrs.DISTINCT_SNAPSHOT_ROWS_SQL),
    "compact_saved_visits": (mr.compact_saved_visits, mrs.COMPACT_SAVED_VISITS_SQL),
    "audit_saved_visits": (mr.audit_saved_visits, mrs.AUDIT_SAVED_VISITS_SQL),
    "visit_changes_per_batch": (mr.visit_changes_per_batch, mrs.VISIT_CHANGES_PER_BATCH_SQL),
    "vehicle_history": (mr.vehicle_history, mrs.VEHICLE_HISTORY_SQL),
    "load_saved_model": (mr.load_saved_model, mrs.LOAD_SAVED_MODEL_SQL),
    "unvisited_destinations": (mr.unvisited_destinations, mrs.UNVISITED_DESTINATIONS_SQL),
    "candidate_scores": (mr.candidate_scores, mrs.CANDIDATE_SCORES_SQL),
    "visits_with_saved_factors": (mr.visits_with_saved_factors, mrs.VISITS_WITH_SAVED_FACTORS_SQL),
    "recommend_from_saved_model": (mr.recommend_from_saved_model, mrs.RECOMMEND_FROM_SAVED_MODEL_SQL),
    "recommend_fleet_from_saved_model": (
        mr.recommend_fleet_from_saved_model,
        mrs.RECOMMEND_FLEET_FROM_SAVED_MODEL_SQL,
    ),
    "recommend_fleet_top3": (mr.recommend_fleet_top3, mrs.RECOMMEND_FLEET_TOP3_SQL),
    "recommended_destination_counts": (
        mr.recommended_destination_counts,
        mrs.RECOMMENDED_DESTINATION_COUNTS_SQL,
    ),
    "starting_vehicle_factors": (mr.starting_vehicle_factors, mrs.STARTING_VEHICLE_FACTORS_SQL),
    "als_sums_per_destination": (mr.als_sums_per_destination, mrs.ALS_SUMS_PER_DESTINATION_SQL),
    "destination_factor_step": (mr.destination_factor_step, mrs.DESTINATION_FACTOR_STEP_SQL),
    "vehicle_factor_step": (mr.vehicle_factor_step, mrs.VEHICLE_FACTOR_STEP_SQL),
    "fit_visit_factors": (mr.fit_visit_factors, mrs.FIT_VISIT_FACTORS_SQL),
    "fit_factors_duplicated_start": (mr.fit_factors_duplicated_start, mrs.FIT_FACTORS_DUPLICATED_START_SQL),
    "als_objective_trace": (mr.als_objective_trace, mrs.ALS_OBJECTIVE_TRACE_SQL),
    "als_training_error": (mr.als_training_error, mrs.ALS_TRAINING_ERROR_SQL),
    "train_visit_model": (mr.train_visit_model, mrs.TRAIN_VISIT_MODEL_SQL),
    "retrained_fleet_recommendations": (
        mr.retrained_fleet_recommendations,
        mrs.RETRAINED_FLEET_RECOMMENDATIONS_SQL,
    ),
    "refresh_recommendations": (mr.refresh_recommendations, mrs.REFRESH_RECOMMENDATIONS_SQL),
    "recommendation_backtest": (mr.recommendation_backtest, mrs.RECOMMENDATION_BACKTEST_SQL),
    "vehicle_recommendation_history": (mr.vehicle_recommendation_history, None),
    "stream_stops_per_vehicle": (sj.stream_stops_per_vehicle, sjs.STREAM_STOPS_PER_VEHICLE_SQL),
    "stream_stops_per_destination": (sj.stream_stops_per_destination, sjs.STREAM_STOPS_PER_DESTINATION_SQL),
    "stream_pings_per_slot": (sj.stream_pings_per_slot, sjs.STREAM_PINGS_PER_SLOT_SQL),
    "stream_stops_per_location": (sj.stream_stops_per_location, sjs.STREAM_STOPS_PER_LOCATION_SQL),
    "stream_top_destinations": (sj.stream_top_destinations, sjs.STREAM_TOP_DESTINATIONS_SQL),
    "stream_top_destinations_per_slot": (
        sj.stream_top_destinations_per_slot,
        sjs.STREAM_TOP_DESTINATIONS_PER_SLOT_SQL,
    ),
    "stream_top_locations": (sj.stream_top_locations, sjs.STREAM_TOP_LOCATIONS_SQL),
    "stream_current_positions": (sj.stream_current_positions, sjs.STREAM_CURRENT_POSITIONS_SQL),
    "stream_malformed_counts": (sj.stream_malformed_counts, sjs.STREAM_MALFORMED_COUNTS_SQL),
    "stream_visit_matrix": (sj.stream_visit_matrix, sjs.STREAM_VISIT_MATRIX_SQL),
    "stream_compacted_visits": (sj.stream_compacted_visits, sjs.STREAM_COMPACTED_VISITS_SQL),
    "stream_refresh_recommendations": (
        sj.stream_refresh_recommendations,
        sjs.STREAM_REFRESH_RECOMMENDATIONS_SQL,
    ),
    "published_ranking_history": (sj.published_ranking_history, None),
    "ingest_feed_lines": (sj.ingest_feed_lines, sjs.INGEST_FEED_LINES_SQL),
}

STREAMING = {name for name in JOBS if name.startswith("stream_")} | {
    "published_ranking_history",
    "ingest_feed_lines",
}

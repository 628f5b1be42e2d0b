"""DuckDB statements of the final results of the streaming jobs.

A streaming job's final result over a whole stored feed equals a batch
query over that feed, whatever the micro-batch boundaries or restarts.
"""

from stopwise.plans.feed_reports_sql import (
    ARRIVAL_UTC,
    BATCH_START,
    BOTH,
    MAIN,
    SLOT,
    PINGS_PER_SLOT_SQL,
    STOPS_PER_DESTINATION_SQL,
    STOPS_PER_LOCATION_SQL,
    STOPS_PER_VEHICLE_SQL,
    TOP_LOCATIONS_SQL,
    VISIT_MATRIX_SQL,
)
from stopwise.plans.model_reports_sql import REFRESH_RECOMMENDATIONS_SQL

STREAM_STOPS_PER_VEHICLE_SQL = STOPS_PER_VEHICLE_SQL

STREAM_STOPS_PER_DESTINATION_SQL = STOPS_PER_DESTINATION_SQL

STREAM_PINGS_PER_SLOT_SQL = PINGS_PER_SLOT_SQL

STREAM_STOPS_PER_LOCATION_SQL = STOPS_PER_LOCATION_SQL

STREAM_TOP_LOCATIONS_SQL = TOP_LOCATIONS_SQL

STREAM_VISIT_MATRIX_SQL = VISIT_MATRIX_SQL

STREAM_REFRESH_RECOMMENDATIONS_SQL = REFRESH_RECOMMENDATIONS_SQL

STREAM_CURRENT_POSITIONS_SQL = f"""{BOTH}
SELECT vehicle_id, coord_a, coord_b, tick, destination
FROM (SELECT * FROM pings UNION ALL SELECT * FROM second)
WHERE vehicle_id IS NOT NULL AND tick IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY vehicle_id
    ORDER BY tick DESC, arrival_ts DESC NULLS LAST, line_id DESC NULLS LAST) = 1"""

STREAM_TOP_DESTINATIONS_SQL = f"""{BOTH}
, counted AS (
    SELECT destination, count(*) AS stops FROM (
        SELECT destination FROM pings_stops UNION ALL SELECT destination FROM second_stops
    ) WHERE destination <> 'Otro' GROUP BY destination
)
SELECT CAST(row_number() OVER (ORDER BY stops DESC, destination) AS INTEGER) AS rank, destination, stops
FROM counted ORDER BY stops DESC, destination LIMIT 3"""

STREAM_TOP_DESTINATIONS_PER_SLOT_SQL = f"""{BOTH}
, stops AS (
    SELECT tick, destination FROM pings_stops UNION ALL SELECT tick, destination FROM second_stops
), counted AS (
    SELECT {SLOT} AS slot, destination, count(*) AS stops FROM stops
    WHERE tick IS NOT NULL AND destination <> 'Otro' GROUP BY 1, 2
), ranked AS (
    SELECT *, row_number() OVER (PARTITION BY slot ORDER BY stops DESC, destination) AS rn FROM counted
)
SELECT slot, CAST(rn AS INTEGER) AS rank, destination, stops FROM ranked WHERE rn <= 3"""

STREAM_MALFORMED_COUNTS_SQL = f"""{BOTH}
SELECT 'main' AS feed, count(*) AS lines, count(*) FILTER (WHERE is_malformed) AS malformed FROM pings_flagged
UNION ALL
SELECT 'second' AS feed, count(*) AS lines, count(*) FILTER (WHERE is_malformed) AS malformed FROM second_flagged"""

INGEST_FEED_LINES_SQL = f"""{MAIN}
SELECT line_id, {ARRIVAL_UTC} AS arrival_ts, vehicle_id, coord_a, coord_b, tick, destination, is_malformed
FROM pings_flagged"""

# Windows up to seven days before the day of the last stop are merged under the last of them.
STREAM_COMPACTED_VISITS_SQL = f"""{MAIN}
, counted AS (
    SELECT {BATCH_START} AS batch_start, vehicle_id, destination, count(*) AS stops FROM pings_stops GROUP BY ALL
), running AS (
    SELECT *, CAST(sum(stops) OVER (PARTITION BY vehicle_id, destination ORDER BY batch_start) AS BIGINT) AS visits,
           date_trunc('day', batch_start) + INTERVAL 7 DAY > date_trunc('day', max(batch_start) OVER ()) AS is_late
    FROM counted
)
SELECT batch_start, vehicle_id, destination, visits FROM running WHERE is_late
UNION ALL
SELECT (SELECT max(batch_start) FROM running WHERE NOT is_late), vehicle_id, destination, max(visits)
FROM running WHERE NOT is_late GROUP BY vehicle_id, destination"""

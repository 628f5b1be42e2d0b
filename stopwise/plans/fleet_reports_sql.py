"""DuckDB statements of what the jobs in :mod:`stopwise.plans.fleet_reports` return.

Each vehicle's rows are sorted as a whole here, and destinations are compared
pair by pair, so the statements check the distributed plans by a plainer route.
"""

from stopwise.plans.feed_reports_sql import BOTH


def _place(column: str, limit: int) -> str:
    """The coordinate as a number, NULL unless it is a plain decimal within the limit."""
    text = f"trim({column}, ' ')"
    number = f"TRY_CAST({text} AS DECIMAL(38, 20))"
    return f"CASE WHEN regexp_full_match({text}, '[+-]?[0-9]+(\\.[0-9]+)?') AND {number} BETWEEN -{limit} AND {limit} THEN round({number}, 6) END"


CLEAN = f"""{BOTH}
, reports AS (
    SELECT * FROM pings_flagged UNION ALL SELECT * FROM second_flagged
), names AS (
    SELECT lower(trim(nfc_normalize(destination), ' ')) AS name, min(destination) AS known_name
    FROM destination_factors GROUP BY 1
), usable AS (
    SELECT vehicle_id, tick, {_place('coord_a', 90)} AS latitude, {_place('coord_b', 180)} AS longitude, arrival_ts,
           CASE WHEN length(trim(destination, 'u')) > 0 THEN destination END AS received
    FROM reports WHERE NOT is_malformed AND vehicle_id <> ''
), clean AS (
    SELECT vehicle_id, tick, CAST(latitude AS DECIMAL(9, 6)) AS latitude, CAST(longitude AS DECIMAL(9, 6)) AS longitude,
           CASE WHEN received IN (SELECT destination FROM destination_factors) THEN received
                ELSE coalesce(known_name, received) END AS destination,
           count(*) AS lines, min(arrival_ts) AS first_arrival
    FROM usable LEFT JOIN names ON name = lower(trim(nfc_normalize(received), ' '))
    WHERE latitude IS NOT NULL AND longitude IS NOT NULL GROUP BY ALL
)"""

CLEAN_PINGS_SQL = f"""{CLEAN}
SELECT * REPLACE (first_arrival AT TIME ZONE 'UTC' AS first_arrival) FROM clean"""

VEHICLE_STAYS_SQL = f"""{CLEAN}
, marked AS (
    SELECT vehicle_id, tick, destination, latitude, longitude,
           destination IS DISTINCT FROM lag(destination) OVER w AS starts
    FROM clean WINDOW w AS (PARTITION BY vehicle_id ORDER BY tick, destination NULLS FIRST, latitude, longitude)
), numbered AS (
    SELECT vehicle_id, tick, destination, count(*) FILTER (starts) OVER w AS run
    FROM marked WINDOW w AS (PARTITION BY vehicle_id ORDER BY tick, destination NULLS FIRST, latitude, longitude
                             ROWS UNBOUNDED PRECEDING)
)
SELECT vehicle_id, destination, min(tick) AS first_tick, max(tick) AS last_tick, count(*) AS pings
FROM numbered WHERE destination IS NOT NULL GROUP BY vehicle_id, run, destination"""

DISTANCE_PER_VEHICLE_PER_DAY_SQL = f"""{CLEAN}
, positions AS (
    SELECT DISTINCT vehicle_id, tick, radians(CAST(latitude AS DOUBLE)) AS lat, radians(CAST(longitude AS DOUBLE)) AS lon FROM clean
), legs AS (
    SELECT vehicle_id, tick, lat, lon, lag(lat) OVER w AS lat0, lag(lon) OVER w AS lon0
    FROM positions WINDOW w AS (PARTITION BY vehicle_id ORDER BY tick, lat, lon)
)
SELECT vehicle_id, (tick - ((tick % 86400) + 86400) % 86400) // 86400 AS day,
       sum(2 * 6371 * asin(sqrt(least(1, pow(sin((lat - lat0) / 2), 2) + cos(lat) * cos(lat0) * pow(sin((lon - lon0) / 2), 2))))) AS km,
       count(*) AS legs
FROM legs WHERE lat0 IS NOT NULL GROUP BY 1, 2"""

RESTATED_DAILY_STOPS_SQL = f"""{BOTH}
, stops AS (
    SELECT CAST(arrival_ts AT TIME ZONE 'UTC' AS DATE) AS published_on,
           (tick - ((tick % 86400) + 86400) % 86400) // 86400 AS service_day, destination
    FROM (SELECT * FROM pings_stops UNION ALL SELECT * FROM second_stops) WHERE tick IS NOT NULL
), added AS (
    SELECT published_on, service_day, destination, count(*) AS added FROM stops GROUP BY ALL
)
SELECT published_on, service_day, destination, added,
       CAST(sum(added) OVER (PARTITION BY service_day, destination ORDER BY published_on) AS BIGINT) AS stops
FROM added"""

RECOMMEND_BY_SHARED_VISITS_SQL = """WITH cells AS (
    SELECT DISTINCT vehicle_id, destination FROM visit_snapshots
), visited AS (
    SELECT destination, count(*) AS vehicles FROM cells GROUP BY 1
), alike AS (
    SELECT a.destination, b.destination AS other, count(*) / sqrt(any_value(va.vehicles) * any_value(vb.vehicles)) AS likeness
    FROM cells a JOIN cells b USING (vehicle_id)
    JOIN visited va ON va.destination = a.destination JOIN visited vb ON vb.destination = b.destination
    WHERE a.destination <> b.destination GROUP BY 1, 2
), scores AS (
    SELECT vehicle_id, other AS destination, sum(likeness) AS score FROM cells JOIN alike USING (destination) GROUP BY 1, 2
)
SELECT vehicle_id, destination, score FROM scores ANTI JOIN cells USING (vehicle_id, destination)
QUALIFY row_number() OVER (PARTITION BY vehicle_id ORDER BY round(score, 9) DESC, destination) = 1"""

"""DuckDB statements of what the exact feed jobs return.

Each constant is one self-contained query over the tables registered as
views under their own names (``feed_lines``, ``feed2_lines``).  They state
the jobs' semantics independently of Spark and are used to cross-check
the jobs in the tests.
"""


def _pings(table: str, name: str) -> str:
    """CTE ``name``: the typed pings of ``table``."""
    return f"""{name}_parts AS (
    SELECT line_id, arrival_ts, value, string_split(value, ';') AS p FROM {table}
), {name} AS (
    SELECT line_id, arrival_ts, value,
           p[1] AS vehicle_id, p[2] AS coord_a, p[3] AS coord_b,
           CASE WHEN regexp_full_match(p[4], ' *[+-]?[0-9]+ *')
                THEN TRY_CAST(trim(p[4], ' ') AS BIGINT) END AS tick,
           p[5] AS destination
    FROM {name}_parts
), {name}_flagged AS (
    SELECT *, (tick IS NULL OR destination IS NULL) AS is_malformed FROM {name}
), {name}_stops AS (
    SELECT * FROM {name}_flagged WHERE destination IS NOT NULL AND length(trim(destination, 'u')) > 0
)"""


MAIN = "WITH " + _pings("feed_lines", "pings")
BOTH = "WITH " + _pings("feed_lines", "pings") + ", " + _pings("feed2_lines", "second")

# floor(tick / 500) in integer arithmetic.
SLOT = "((tick - ((tick % 500) + 500) % 500) // 500)"

PING_COLUMNS = "line_id, vehicle_id, coord_a, coord_b, tick, destination, is_malformed"

PARSE_FEED_LINES_SQL = f"""{MAIN}
SELECT {PING_COLUMNS} FROM pings_flagged"""

# Arrival times as UTC wall-clock timestamps, the way Spark shows them in a UTC session.
ARRIVAL_UTC = "arrival_ts AT TIME ZONE 'UTC'"

MALFORMED_LINES_SQL = f"""{MAIN}
SELECT line_id, {ARRIVAL_UTC} AS arrival_ts, value, tick IS NOT NULL AS tick_ok, destination IS NOT NULL AS destination_ok
FROM pings_flagged WHERE is_malformed"""

STOP_PINGS_SQL = f"""{MAIN}
SELECT {PING_COLUMNS} FROM pings_stops"""

STOPS_WITHOUT_CATCH_ALL_SQL = f"""{MAIN}
SELECT {PING_COLUMNS} FROM pings_stops WHERE destination <> 'Otro'"""

PINGS_WITH_SLOT_SQL = f"""{MAIN}
SELECT line_id, vehicle_id, tick, destination, {SLOT} AS slot FROM pings_flagged WHERE tick IS NOT NULL"""

UNION_FEED_PINGS_SQL = f"""{BOTH}
SELECT 'main' AS feed, {PING_COLUMNS} FROM pings_flagged
UNION ALL
SELECT 'second' AS feed, {PING_COLUMNS} FROM second_flagged"""

STOPS_PER_VEHICLE_SQL = f"""{MAIN}
SELECT vehicle_id, count(*) AS stops FROM pings_stops GROUP BY vehicle_id"""

STOPS_PER_DESTINATION_SQL = f"""{MAIN}
SELECT destination, count(*) AS stops FROM pings_stops GROUP BY destination"""

STOPS_PER_LOCATION_SQL = f"""{MAIN}
SELECT coord_a, coord_b, count(*) AS stops FROM pings_stops GROUP BY coord_a, coord_b"""

PINGS_PER_SLOT_SQL = f"""{MAIN}
SELECT {SLOT} AS slot, count(*) AS pings FROM pings_flagged WHERE tick IS NOT NULL GROUP BY 1"""

VISIT_MATRIX_SQL = f"""{MAIN}
SELECT vehicle_id, destination, count(*) AS visits FROM pings_stops GROUP BY vehicle_id, destination"""


def _top_destinations(where: str) -> str:
    return f"""{MAIN}
, counted AS (SELECT destination, count(*) AS stops FROM pings_stops {where} GROUP BY destination)
SELECT CAST(row_number() OVER (ORDER BY stops DESC, destination) AS INTEGER) AS rank, destination, stops
FROM counted ORDER BY stops DESC, destination LIMIT 3"""


TOP_DESTINATIONS_SQL = _top_destinations("WHERE destination <> 'Otro'")

TOP_DESTINATIONS_UNFILTERED_SQL = _top_destinations("")


def _top_locations(where: str) -> str:
    return f"""{MAIN}
, counted AS (SELECT coord_a, coord_b, count(*) AS stops FROM pings_stops {where} GROUP BY coord_a, coord_b)
SELECT CAST(row_number() OVER (ORDER BY stops DESC, coord_a, coord_b) AS INTEGER) AS rank, coord_a, coord_b, stops
FROM counted ORDER BY stops DESC, coord_a, coord_b LIMIT 10"""


TOP_LOCATIONS_SQL = _top_locations("")

TOP_LOCATIONS_WITHOUT_CATCH_ALL_SQL = _top_locations("WHERE destination <> 'Otro'")

TWO_FEED_STOPS_PER_DESTINATION_SQL = f"""{BOTH}
SELECT destination, count(*) AS stops FROM (
    SELECT destination FROM pings_stops UNION ALL SELECT destination FROM second_stops
) GROUP BY destination"""

STOPS_PER_DESTINATION_PER_SLOT_SQL = f"""{MAIN}
SELECT {SLOT} AS slot, destination, count(*) AS stops FROM pings_stops WHERE tick IS NOT NULL GROUP BY 1, 2"""

BUSIEST_SLOT_PER_DESTINATION_SQL = f"""{MAIN}
, counted AS (
    SELECT {SLOT} AS slot, destination, count(*) AS stops FROM pings_stops WHERE tick IS NOT NULL GROUP BY 1, 2
), ranked AS (
    SELECT *, row_number() OVER (PARTITION BY destination ORDER BY stops DESC, slot) AS rn FROM counted
)
SELECT destination, slot, stops FROM ranked WHERE rn = 1"""

TOP_DESTINATIONS_PER_SLOT_SQL = f"""{MAIN}
, counted AS (
    SELECT {SLOT} AS slot, destination, count(*) AS stops FROM pings_stops
    WHERE tick IS NOT NULL AND destination <> 'Otro' GROUP BY 1, 2
), ranked AS (
    SELECT *, row_number() OVER (PARTITION BY slot ORDER BY stops DESC, destination) AS rn FROM counted
)
SELECT slot, CAST(rn AS INTEGER) AS rank, destination, stops FROM ranked WHERE rn <= 3"""

VEHICLE_ACTIVITY_SUMMARY_SQL = f"""{MAIN}
SELECT vehicle_id,
       count(*) AS pings,
       count(*) FILTER (WHERE destination IS NOT NULL AND length(trim(destination, 'u')) > 0) AS stops,
       count(*) FILTER (WHERE is_malformed) AS malformed,
       count(DISTINCT destination) FILTER (WHERE destination IS NOT NULL AND length(trim(destination, 'u')) > 0)
           AS destinations,
       min(tick) AS first_tick,
       max(tick) AS last_tick
FROM pings_flagged WHERE vehicle_id IS NOT NULL GROUP BY vehicle_id"""

DESTINATION_REACH_SQL = f"""{MAIN}
SELECT destination, count(DISTINCT vehicle_id) AS vehicles, count(*) AS stops FROM pings_stops GROUP BY destination"""

LOCATION_DESTINATION_MIX_SQL = f"""{MAIN}
SELECT coord_a, coord_b, destination, count(*) AS stops FROM pings_stops GROUP BY coord_a, coord_b, destination"""

TOP_LOCATION_PER_DESTINATION_SQL = f"""{MAIN}
, counted AS (
    SELECT coord_a, coord_b, destination, count(*) AS stops FROM pings_stops GROUP BY coord_a, coord_b, destination
), ranked AS (
    SELECT *, row_number() OVER (PARTITION BY destination ORDER BY stops DESC, coord_a, coord_b) AS rn FROM counted
)
SELECT destination, coord_a, coord_b, stops FROM ranked WHERE rn = 1"""

VEHICLES_PER_SLOT_SQL = f"""{MAIN}
SELECT {SLOT} AS slot, count(DISTINCT vehicle_id) AS vehicles, count(*) AS pings
FROM pings_flagged WHERE tick IS NOT NULL AND vehicle_id IS NOT NULL GROUP BY 1"""

FEED_SHARE_PER_DESTINATION_SQL = f"""{BOTH}
SELECT destination, CAST(sum(m) AS BIGINT) AS main_stops, CAST(sum(s) AS BIGINT) AS second_stops FROM (
    SELECT destination, 1 AS m, 0 AS s FROM pings_stops
    UNION ALL
    SELECT destination, 0 AS m, 1 AS s FROM second_stops
) GROUP BY destination"""

REPEATED_LINES_SQL = """SELECT value, count(*) AS copies, count(DISTINCT line_id) AS ids
FROM feed_lines WHERE value IS NOT NULL GROUP BY value HAVING count(*) >= 2"""

# Start of the 15-second arrival window, from exact microseconds, as a UTC wall-clock timestamp.
BATCH_START = "make_timestamp(epoch_us(arrival_ts) - ((epoch_us(arrival_ts) % 15000000) + 15000000) % 15000000)"

LINES_PER_ARRIVAL_BATCH_SQL = f"""{MAIN}
SELECT {BATCH_START} AS batch_start,
       count(*) AS lines,
       count(*) FILTER (WHERE destination IS NOT NULL AND length(trim(destination, 'u')) > 0) AS stops,
       count(*) FILTER (WHERE is_malformed) AS malformed
FROM pings_flagged GROUP BY 1"""

LATE_PINGS_PER_BATCH_SQL = f"""{MAIN}
, timed AS (SELECT {BATCH_START} AS batch_start, tick FROM pings_flagged WHERE tick IS NOT NULL),
per_batch AS (SELECT batch_start, max(tick) AS batch_max FROM timed GROUP BY batch_start),
prior AS (
    SELECT batch_start,
           max(batch_max) OVER (ORDER BY batch_start ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS prior_max
    FROM per_batch
)
SELECT t.batch_start, count(*) AS late_pings, min(t.tick) AS oldest_tick
FROM timed t JOIN prior p ON t.batch_start = p.batch_start
WHERE p.prior_max IS NOT NULL AND CAST(t.tick AS HUGEINT) < CAST(p.prior_max AS HUGEINT) - 3600
GROUP BY t.batch_start"""

MALFORMED_REASONS_SQL = f"""{BOTH}
, labelled AS (
    SELECT 'main' AS feed, value, tick, destination, is_malformed FROM pings_flagged
    UNION ALL
    SELECT 'second' AS feed, value, tick, destination, is_malformed FROM second_flagged
)
SELECT feed,
       CASE WHEN value IS NULL THEN 'no line'
            WHEN destination IS NULL AND tick IS NULL THEN 'bad tick, short line'
            WHEN destination IS NULL THEN 'short line'
            ELSE 'bad tick' END AS reason,
       count(*) AS lines
FROM labelled WHERE is_malformed GROUP BY 1, 2"""

DESTINATION_FLOWS_SQL = f"""{BOTH}
, stops AS (
    SELECT vehicle_id, tick, destination FROM pings_stops UNION SELECT vehicle_id, tick, destination FROM second_stops
), steps AS (
    SELECT vehicle_id, destination, lag(destination) OVER w AS origin,
           CAST(tick AS HUGEINT) - lag(tick) OVER w AS ticks
    FROM stops WHERE tick IS NOT NULL WINDOW w AS (PARTITION BY vehicle_id ORDER BY tick, destination)
)
SELECT origin, destination, count(*) AS trips, count(DISTINCT vehicle_id) AS vehicles,
       CAST(sum(ticks) AS DOUBLE) / count(*) AS mean_ticks
FROM steps WHERE origin <> destination GROUP BY origin, destination"""

DESTINATION_NAME_REPAIRS_SQL = f"""{BOTH}
, received AS (
    SELECT destination AS received, count(*) AS stops
    FROM (SELECT destination FROM pings_stops UNION ALL SELECT destination FROM second_stops) GROUP BY 1
), names AS (
    SELECT lower(trim(nfc_normalize(destination), ' ')) AS name, min(destination) AS known_name
    FROM destination_factors GROUP BY 1
)
SELECT received, known_name, stops
FROM received LEFT JOIN names ON name = lower(trim(nfc_normalize(received), ' '))
WHERE received NOT IN (SELECT destination FROM destination_factors)"""

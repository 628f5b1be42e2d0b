"""DuckDB statements of what the exact model jobs return.

Self-contained queries over the tables registered as views under their
own names.  The ALS statements unroll the nine iterations into chained
materialised CTEs, and the recommendation statements score every vehicle
against every destination by brute force, so they check the distributed
plans by a different route.
"""

from stopwise.plans.feed_reports_sql import MAIN

V = "'ID_V00000003'"
AS_OF = 86399
REG = "3.14"

LATEST = "SELECT vehicle_id, destination, max(visits) AS visits FROM visit_snapshots GROUP BY vehicle_id, destination"

# Seeded starting factor: 1 + (first 8 hex digits of md5('42:' || id)) mod 5.
START = "CAST(1 + CAST(concat('0x', substr(md5(concat('42:', vehicle_id)), 1, 8)) AS BIGINT) % 5 AS DOUBLE)"

LATEST_VISIT_MATRIX_SQL = LATEST

VISITS_AS_OF_SQL = f"""SELECT vehicle_id, destination, max(visits) AS visits FROM visit_snapshots
WHERE batch_id <= {AS_OF} GROUP BY vehicle_id, destination"""

DISTINCT_SNAPSHOT_ROWS_SQL = "SELECT DISTINCT batch_id, vehicle_id, destination, visits FROM visit_snapshots"

COMPACT_SAVED_VISITS_SQL = f"""WITH merged AS (SELECT max(batch_id) AS last FROM visit_snapshots WHERE batch_id <= {AS_OF})
SELECT last AS batch_id, vehicle_id, destination, max(visits) AS visits
FROM visit_snapshots, merged WHERE batch_id <= last GROUP BY last, vehicle_id, destination
UNION ALL
SELECT DISTINCT batch_id, vehicle_id, destination, visits
FROM visit_snapshots, merged WHERE last IS NULL OR batch_id > last"""

AUDIT_SAVED_VISITS_SQL = f"""{MAIN}
, saved AS ({LATEST}),
counted AS (SELECT vehicle_id, destination, count(*) AS visits FROM pings_stops GROUP BY vehicle_id, destination)
SELECT coalesce(s.vehicle_id, c.vehicle_id) AS vehicle_id, coalesce(s.destination, c.destination) AS destination,
       coalesce(s.visits, 0) AS saved_visits, coalesce(c.visits, 0) AS counted_visits,
       coalesce(s.visits, 0) - coalesce(c.visits, 0) AS difference
FROM saved s FULL JOIN counted c ON s.vehicle_id = c.vehicle_id AND s.destination = c.destination
WHERE coalesce(s.visits, 0) <> coalesce(c.visits, 0)"""

VISIT_CHANGES_PER_BATCH_SQL = """WITH rows AS (SELECT DISTINCT batch_id, vehicle_id, destination, visits FROM visit_snapshots),
changes AS (
    SELECT batch_id, visits - coalesce(max(visits) OVER (
        PARTITION BY vehicle_id, destination ORDER BY batch_id
        ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING), 0) AS added
    FROM rows
)
SELECT batch_id, count(*) AS cells, CAST(sum(added) AS BIGINT) AS added_visits FROM changes GROUP BY batch_id"""

VEHICLE_HISTORY_SQL = f"""SELECT destination, max(visits) AS visits FROM visit_snapshots
WHERE vehicle_id = {V} GROUP BY destination"""

LOAD_SAVED_MODEL_SQL = """SELECT 'vehicle' AS side, vehicle_id AS id, factor FROM vehicle_factors
UNION ALL
SELECT 'destination' AS side, destination AS id, factor FROM destination_factors"""

UNVISITED_DESTINATIONS_SQL = f"""SELECT destination, factor FROM destination_factors
WHERE destination NOT IN (SELECT destination FROM visit_snapshots WHERE vehicle_id = {V})"""

CANDIDATE_SCORES_SQL = f"""SELECT u.vehicle_id, d.destination, u.factor AS u, d.factor AS t,
       u.factor * d.factor AS score
FROM vehicle_factors u
JOIN destination_factors d ON d.destination NOT IN (SELECT destination FROM visit_snapshots WHERE vehicle_id = {V})
WHERE u.vehicle_id = {V}"""

VISITS_WITH_SAVED_FACTORS_SQL = f"""WITH r AS ({LATEST})
SELECT r.vehicle_id, r.destination, r.visits, u.factor AS u, d.factor AS t,
       u.factor * d.factor AS predicted
FROM r JOIN vehicle_factors u ON u.vehicle_id = r.vehicle_id JOIN destination_factors d ON d.destination = r.destination"""


def _ranked_candidates(u: str, t: str, visited: str, name: str = "ranked") -> str:
    """CTE ``name``: every unvisited (vehicle row, destination) pair, numbered per vehicle."""
    return f"""{name}_candidates AS (
    SELECT u.vehicle_id, t.destination, u.factor * round(t.factor, 9) AS key, u.factor * t.factor AS score
    FROM {u} u CROSS JOIN {t} t
    WHERE NOT EXISTS (SELECT 1 FROM {visited} s WHERE s.vehicle_id = u.vehicle_id AND s.destination = t.destination)
), {name} AS (
    SELECT *, row_number() OVER (PARTITION BY vehicle_id ORDER BY key DESC, destination, score DESC) AS rn
    FROM {name}_candidates
)"""


SAVED_RANKED = "WITH " + _ranked_candidates("vehicle_factors", "destination_factors", "visit_snapshots")

RECOMMEND_FROM_SAVED_MODEL_SQL = f"""{SAVED_RANKED}
SELECT vehicle_id, destination, score AS score FROM ranked WHERE rn = 1 AND vehicle_id = {V}"""

RECOMMEND_FLEET_FROM_SAVED_MODEL_SQL = f"""{SAVED_RANKED}
SELECT vehicle_id, destination, score AS score FROM ranked WHERE rn = 1"""

RECOMMEND_FLEET_TOP3_SQL = f"""{SAVED_RANKED}
SELECT vehicle_id, CAST(rn AS INTEGER) AS rank, destination, score AS score FROM ranked WHERE rn <= 3"""

RECOMMENDED_DESTINATION_COUNTS_SQL = f"""{SAVED_RANKED}
SELECT destination, count(*) AS vehicles FROM ranked WHERE rn = 1 GROUP BY destination"""

STARTING_VEHICLE_FACTORS_SQL = f"""SELECT vehicle_id, {START} AS factor
FROM (SELECT DISTINCT vehicle_id FROM visit_snapshots)"""

ALS_SUMS_PER_DESTINATION_SQL = f"""WITH r AS ({LATEST}),
u AS (SELECT vehicle_id, {START} AS factor FROM (SELECT DISTINCT vehicle_id FROM r))
SELECT r.destination, sum(u.factor * u.factor) AS sum_sq, sum(r.visits * u.factor) AS sum_prod
FROM r JOIN u USING (vehicle_id) GROUP BY r.destination"""

DESTINATION_FACTOR_STEP_SQL = f"""WITH r AS ({LATEST}),
u AS (SELECT vehicle_id, {START} AS factor FROM (SELECT DISTINCT vehicle_id FROM r))
SELECT r.destination, sum(r.visits * u.factor) / (sum(u.factor * u.factor) + {REG}) AS factor
FROM r JOIN u USING (vehicle_id) GROUP BY r.destination"""

VEHICLE_FACTOR_STEP_SQL = f"""WITH r AS ({LATEST})
SELECT r.vehicle_id, sum(r.visits * t.factor) / (sum(t.factor * t.factor) + {REG}) AS factor
FROM r JOIN destination_factors t USING (destination) GROUP BY r.vehicle_id"""


def als_ctes(r: str, iterations: int = 9, duplicated_start: bool = False) -> str:
    """CTEs ``u0`` .. ``u{n}`` and ``t1`` .. ``t{n}`` of ALS over the CTE named ``r``."""
    parts = [f"u0 AS (SELECT vehicle_id, {START} AS factor FROM (SELECT DISTINCT vehicle_id FROM {r}))"]
    if duplicated_start:
        parts.append(f"w0 AS (SELECT vehicle_id, CAST(count(*) AS DOUBLE) AS n FROM {r} GROUP BY vehicle_id)")
    for i in range(1, iterations + 1):
        if duplicated_start and i == 1:
            t_sql = f"""SELECT x.destination, sum(w.n * x.visits * u.factor) / (sum(w.n * u.factor * u.factor) + {REG}) AS factor
    FROM {r} x JOIN u0 u USING (vehicle_id) JOIN w0 w USING (vehicle_id) GROUP BY x.destination"""
        else:
            t_sql = f"""SELECT x.destination, sum(x.visits * u.factor) / (sum(u.factor * u.factor) + {REG}) AS factor
    FROM {r} x JOIN u{i - 1} u USING (vehicle_id) GROUP BY x.destination"""
        parts.append(f"t{i} AS MATERIALIZED ({t_sql})")
        parts.append(
            f"""u{i} AS MATERIALIZED (SELECT x.vehicle_id, sum(x.visits * t.factor) / (sum(t.factor * t.factor) + {REG}) AS factor
    FROM {r} x JOIN t{i} t USING (destination) GROUP BY x.vehicle_id)"""
        )
    return ",\n".join(parts)


def _factors(i: int) -> str:
    return f"""SELECT 'vehicle' AS side, vehicle_id AS id, factor AS factor FROM u{i}
UNION ALL
SELECT 'destination' AS side, destination AS id, factor AS factor FROM t{i}"""


def _objective(r: str, i: int) -> str:
    return f"""SELECT CAST({i} AS INTEGER) AS iteration, 
    (SELECT sum(power(x.visits - u.factor * t.factor, 2)) FROM {r} x
        JOIN u{i} u USING (vehicle_id) JOIN t{i} t USING (destination))
    + {REG} * ((SELECT sum(factor * factor) FROM u{i}) + (SELECT sum(factor * factor) FROM t{i})) AS objective"""


FEED_R = f"""{MAIN}, r AS (
    SELECT vehicle_id, destination, count(*) AS visits FROM pings_stops GROUP BY vehicle_id, destination
)"""

SNAPSHOT_R = f"WITH r AS ({LATEST})"

FIT_VISIT_FACTORS_SQL = f"""{FEED_R},
{als_ctes("r")}
{_factors(9)}"""

TRAIN_VISIT_MODEL_SQL = f"""{SNAPSHOT_R},
{als_ctes("r")}
{_factors(9)}"""

FIT_FACTORS_DUPLICATED_START_SQL = f"""{SNAPSHOT_R},
{als_ctes("r", duplicated_start=True)}
{_factors(9)}"""

ALS_OBJECTIVE_TRACE_SQL = f"""{SNAPSHOT_R},
{als_ctes("r")}
""" + "\nUNION ALL\n".join(_objective("r", i) for i in range(1, 10))

ALS_TRAINING_ERROR_SQL = f"""{SNAPSHOT_R},
{als_ctes("r")}
SELECT count(*) AS cells, sqrt(avg(power(x.visits - u.factor * t.factor, 2))) AS rmse,
       avg(x.visits) AS mean_visits
FROM r x JOIN u9 u USING (vehicle_id) JOIN t9 t USING (destination)"""

REFRESH_RECOMMENDATIONS_SQL = f"""{FEED_R},
{als_ctes("r")},
{_ranked_candidates("u9", "t9", "r")}
SELECT vehicle_id, destination, score AS score FROM ranked WHERE rn = 1"""

RETRAINED_FLEET_RECOMMENDATIONS_SQL = f"""{SNAPSHOT_R},
{als_ctes("r")},
{_ranked_candidates("u9", "t9", "r")}
SELECT vehicle_id, destination, score AS score FROM ranked WHERE rn = 1"""


def fleet_recommendations_as_of(batch_id: int) -> str:
    """Statement of the fleet recommendations of a model trained after one saved batch."""
    return f"""WITH r AS (
    SELECT vehicle_id, destination, max(visits) AS visits FROM visit_snapshots
    WHERE batch_id <= {batch_id} GROUP BY vehicle_id, destination
),
{als_ctes("r")},
{_ranked_candidates("u9", "t9", "r")}
SELECT vehicle_id, destination, score FROM ranked WHERE rn = 1"""


RECOMMENDATION_BACKTEST_SQL = f"""WITH r AS ({VISITS_AS_OF_SQL}),
{als_ctes("r")},
{_ranked_candidates("u9", "t9", "r")},
everyone AS (SELECT DISTINCT vehicle_id, 1 AS factor FROM r),
popularity AS (SELECT destination, CAST(sum(visits) AS DOUBLE) AS factor FROM r GROUP BY destination),
{_ranked_candidates("everyone", "popularity", "r", "popular")},
recommended AS (
    SELECT 'model' AS method, vehicle_id, destination, rn FROM ranked WHERE rn <= 3
    UNION ALL
    SELECT 'popular' AS method, vehicle_id, destination, rn FROM popular WHERE rn <= 3
), visited AS (SELECT DISTINCT vehicle_id, destination, 1 AS hit FROM visit_snapshots)
SELECT method, CAST(rn AS INTEGER) AS rank, count(*) AS recommended, count(hit) AS hits
FROM recommended LEFT JOIN visited USING (vehicle_id, destination) GROUP BY method, rn"""

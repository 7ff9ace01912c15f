"""SQL building blocks for the DuckDB reference SQL that tests compare queries with.

The reference queries run over the raw tables registered as views under
their dataset names; these CTEs state "current version" rules once.
"""

# Current result per (raceId, driverId): latest drop, then lowest resultId.
CURRENT_RESULTS_CTE = """
cur AS (
  SELECT * EXCLUDE (rn) FROM (
    SELECT *, row_number() OVER (PARTITION BY raceId, driverId
                                 ORDER BY file_date DESC, resultId) AS rn
    FROM results WHERE raceId IS NOT NULL AND driverId IS NOT NULL) WHERE rn = 1
)"""

# Current results whose race exists, with its year, date and circuit.
CURRENT_RACED_CTE = CURRENT_RESULTS_CTE + """,
raced AS (
  SELECT cur.*, ra.year, ra.date, ra.circuitId FROM cur JOIN races ra ON cur.raceId = ra.raceId
)"""

# Current timed laps per (raceId, driverId, lap): latest drop.
CURRENT_LAPS_CTE = """
laps AS (
  SELECT * EXCLUDE (rn) FROM (
    SELECT *, row_number() OVER (PARTITION BY raceId, driverId, lap ORDER BY file_date DESC) AS rn
    FROM lap_times
    WHERE driverId IS NOT NULL AND lap IS NOT NULL AND milliseconds IS NOT NULL) WHERE rn = 1
)"""

# Current pit stops per (raceId, driverId, stop): latest drop.
CURRENT_STOPS_CTE = """
stops AS (
  SELECT * EXCLUDE (rn) FROM (
    SELECT *, row_number() OVER (PARTITION BY raceId, driverId, stop ORDER BY file_date DESC) AS rn
    FROM pit_stops WHERE driverId IS NOT NULL AND milliseconds IS NOT NULL) WHERE rn = 1
)"""

# Current qualifying row per qualifyId: latest drop.
CURRENT_QUALIFYING_CTE = """
quali AS (
  SELECT * EXCLUDE (rn) FROM (
    SELECT *, row_number() OVER (PARTITION BY qualifyId ORDER BY file_date DESC) AS rn
    FROM qualifying) WHERE rn = 1
)"""

# The scored table after every drop: each drop's results (one per race and
# driver, lowest resultId), top ten, joined to driver, race and team; per key
# the descriptive columns of the first drop and the measures of the last.
SCORED_CTE = """
drop_rows AS (
  SELECT * EXCLUDE (rn) FROM (
    SELECT *, row_number() OVER (PARTITION BY file_date, raceId, driverId ORDER BY resultId) AS rn
    FROM results) WHERE rn = 1
),
scored_src AS (
  SELECT ra.year AS race_year, c.name AS team_name, d.driverId AS driver_id,
         d.name.forename || ' ' || d.name.surname AS driver_name, dr.raceId AS race_id,
         dr.position, CAST(trunc(dr.points) AS INTEGER) AS points,
         11 - dr.position AS calculated_points, dr.file_date
  FROM drop_rows dr
  JOIN drivers d ON dr.driverId = d.driverId
  JOIN races ra ON dr.raceId = ra.raceId
  JOIN constructors c ON dr.constructorId = c.constructorId
  WHERE dr.position <= 10
),
scored AS (
  SELECT race_id, driver_id,
         arg_min({'y': race_year, 't': team_name, 'n': driver_name}, file_date) AS f,
         arg_max({'p': position, 'pts': points, 'c': calculated_points}, file_date) AS l
  FROM scored_src GROUP BY race_id, driver_id
),
scored_table AS (
  SELECT f.y AS race_year, f.t AS team_name, driver_id, f.n AS driver_name, race_id,
         l.p AS position, l.pts AS points, l.c AS calculated_points FROM scored
)"""

# Each drop's results (one per race and driver) joined to race, circuit, driver and team.
RACE_RESULTS_SOURCE_CTE = """
drop_rows AS (
  SELECT * EXCLUDE (rn) FROM (
    SELECT *, row_number() OVER (PARTITION BY file_date, raceId, driverId ORDER BY resultId) AS rn
    FROM results) WHERE rn = 1
),
rr_src AS (
  SELECT dr.raceId AS race_id, ra.year AS race_year, d.name.forename || ' ' || d.name.surname
           AS driver_name, d.nationality AS driver_nationality, c.name AS team, dr.points,
         dr.position, dr.file_date
  FROM drop_rows dr
  JOIN races ra ON dr.raceId = ra.raceId
  JOIN circuits ci ON ra.circuitId = ci.circuitId
  JOIN drivers d ON dr.driverId = d.driverId
  JOIN constructors c ON dr.constructorId = c.constructorId
)"""

# race_results as left by every drop in date order (audit time left out):
# each drop's results (one per race and driver) joined to race, circuit,
# driver and team; per (race, driver name) the first drop's row count holds
# copies of the last drop's row; NULL names are inserted by every drop.
RACE_RESULTS_CTE = RACE_RESULTS_SOURCE_CTE + """,
rr_span AS (
  SELECT race_id, driver_name, min(file_date) AS f, max(file_date) AS l
  FROM rr_src WHERE driver_name IS NOT NULL GROUP BY race_id, driver_name
),
rr_first_n AS (
  SELECT s.race_id, s.driver_name, count(*) AS n
  FROM rr_src s JOIN rr_span p ON s.race_id = p.race_id AND s.driver_name = p.driver_name
  WHERE s.file_date = p.f GROUP BY s.race_id, s.driver_name
),
race_results_table AS (
  SELECT s.* FROM rr_src s JOIN rr_span p ON s.race_id = p.race_id AND s.driver_name = p.driver_name
  WHERE p.f = p.l
  UNION ALL
  SELECT s.* FROM rr_src s JOIN rr_span p ON s.race_id = p.race_id AND s.driver_name = p.driver_name
  JOIN rr_first_n n ON s.race_id = n.race_id AND s.driver_name = n.driver_name
  CROSS JOIN range(0, 1000) AS copies(i)
  WHERE p.f < p.l AND s.file_date = p.l AND copies.i < n.n
  UNION ALL
  SELECT * FROM rr_src WHERE driver_name IS NULL
)"""

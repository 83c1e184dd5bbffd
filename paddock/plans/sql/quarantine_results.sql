WITH t AS (
  SELECT r.*,
         r.raceId IS NULL OR r.raceId NOT IN (SELECT raceId FROM races WHERE raceId IS NOT NULL) AS missing_race,
         r.driverId IS NULL OR r.driverId NOT IN (SELECT driverId FROM drivers WHERE driverId IS NOT NULL) AS missing_driver,
         r.constructorId IS NULL OR r.constructorId NOT IN (SELECT constructorId FROM constructors WHERE constructorId IS NOT NULL) AS missing_team,
         NOT coalesce(regexp_full_match(r.points, '-?[0-9]+'), false) AS points_not_integer,
         row_number() OVER (PARTITION BY r.resultId, r.raceId, r.driverId, r.constructorId, r.number, r.grid, r.position, r.positionText, r.positionOrder, r.points, r.laps, r.time, r.milliseconds, r.fastestLap, r.rank, r.fastestLapTime, r.fastestLapSpeed, r.statusId) > 1 AS repeat
  FROM results r),
g AS (
  SELECT resultId, raceId, driverId, constructorId, points,
         concat_ws(',', CASE WHEN missing_race THEN 'missing_race' END, CASE WHEN missing_driver THEN 'missing_driver' END,
                   CASE WHEN missing_team THEN 'missing_team' END, CASE WHEN points_not_integer THEN 'points_not_integer' END,
                   CASE WHEN repeat THEN 'repeat' END) AS reasons
  FROM t)
SELECT * FROM g WHERE reasons <> ''

WITH t AS (SELECT DISTINCT raceId, driverId, position, milliseconds FROM results WHERE position IN (1, 2)),
g AS (
  SELECT raceId,
         count(DISTINCT driverId) FILTER (WHERE position = 1) AS n1,
         count(DISTINCT driverId) FILTER (WHERE position = 2) AS n2,
         count(*) FILTER (WHERE milliseconds IS NULL) AS untimed,
         min(driverId) FILTER (WHERE position = 1) AS winner_id,
         min(driverId) FILTER (WHERE position = 2) AS runner_up_id,
         min(milliseconds) FILTER (WHERE position = 1) AS ms1,
         min(milliseconds) FILTER (WHERE position = 2) AS ms2
  FROM t GROUP BY raceId)
SELECT g.raceId AS race_id, ra.year AS race_year, winner_id, runner_up_id, ms2 - ms1 AS margin_ms
FROM g JOIN races ra ON g.raceId = ra.raceId
WHERE n1 = 1 AND n2 = 1 AND untimed = 0

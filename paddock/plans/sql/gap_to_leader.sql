WITH l AS (SELECT DISTINCT ON (raceId, driverId, lap) * FROM lap_times WHERE lap >= 1),
c AS (
  SELECT raceId, driverId, lap,
         sum(milliseconds) OVER w AS elapsed_ms, count(*) OVER w AS laps_so_far
  FROM l
  WINDOW w AS (PARTITION BY raceId, driverId ORDER BY lap ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW)),
d AS (SELECT * FROM c WHERE laps_so_far = lap)
SELECT raceId AS race_id, driverId AS driver_id, lap, CAST(elapsed_ms AS BIGINT) AS elapsed_ms,
       CAST(elapsed_ms - min(elapsed_ms) OVER (PARTITION BY raceId, lap) AS BIGINT) AS gap_ms
FROM d

WITH p AS (
  SELECT r.raceId, r.driverId, ra.year AS race_year, ra.date AS race_date, sum(coalesce(try_cast(points AS DOUBLE), 0)) AS race_points
  FROM (SELECT DISTINCT ON (resultId) * FROM results) r JOIN races ra ON r.raceId = ra.raceId GROUP BY 1, 2, 3, 4)
SELECT raceId AS race_id, driverId AS driver_id, race_year, race_date, race_points,
       sum(race_points) OVER (PARTITION BY race_year, driverId ORDER BY race_date, raceId
                              ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS cumulative_points
FROM p

WITH a AS (
  SELECT ra.year AS race_year, r.driverId, coalesce(try_cast(points AS DOUBLE), 0) AS rp, 0.0 AS sp
  FROM (SELECT DISTINCT ON (resultId) * FROM results) r JOIN races ra ON r.raceId = ra.raceId
  UNION ALL
  SELECT ra.year, s.driverId, 0.0, coalesce(CAST(s.points AS DOUBLE), 0)
  FROM (SELECT DISTINCT ON (resultId) * FROM sprint_results) s JOIN races ra ON s.raceId = ra.raceId)
SELECT race_year, driverId AS driver_id, sum(rp) AS race_points, sum(sp) AS sprint_points,
       sum(rp) + sum(sp) AS total_points
FROM a GROUP BY 1, 2

WITH t AS (
WITH t AS (
  SELECT ra.year AS race_year, r.driverId AS driver_id, sum(coalesce(try_cast(points AS DOUBLE), 0)) AS total_points,
         count(*) FILTER (WHERE r.position = 1) AS wins
  FROM (SELECT DISTINCT ON (resultId) * FROM results) r JOIN races ra ON r.raceId = ra.raceId GROUP BY 1, 2)
SELECT *, CAST(rank() OVER (PARTITION BY race_year ORDER BY total_points DESC, wins DESC) AS INT)
          AS championship_position
FROM t
),
c AS (SELECT * FROM t WHERE championship_position = 1),
n AS (SELECT driverId, min(forename || ' ' || surname) AS driver_name FROM drivers GROUP BY 1),
tp AS (
  SELECT ra.year AS race_year, r.driverId, r.constructorId, sum(coalesce(try_cast(points AS DOUBLE), 0)) AS pts
  FROM (SELECT DISTINCT ON (resultId) * FROM results) r JOIN races ra ON r.raceId = ra.raceId GROUP BY 1, 2, 3),
bt AS (SELECT race_year, driverId, arg_min(constructorId, (-pts, constructorId)) AS team_id FROM tp GROUP BY 1, 2)
SELECT c.race_year, c.driver_id, n.driver_name, bt.team_id, c.total_points, c.wins
FROM c LEFT JOIN n ON n.driverId = c.driver_id
LEFT JOIN bt ON bt.race_year = c.race_year AND bt.driverId = c.driver_id

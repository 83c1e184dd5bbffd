WITH t AS (
  SELECT ra.year AS race_year, r.constructorId AS constructor_id, sum(coalesce(try_cast(points AS DOUBLE), 0)) AS total_points,
         count(*) FILTER (WHERE r.position = 1) AS wins
  FROM (SELECT DISTINCT ON (resultId) * FROM results) r JOIN races ra ON r.raceId = ra.raceId GROUP BY 1, 2)
SELECT *, CAST(rank() OVER (PARTITION BY race_year ORDER BY total_points DESC, wins DESC) AS INT)
          AS championship_position
FROM t

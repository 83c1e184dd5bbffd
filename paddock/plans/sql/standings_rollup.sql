WITH j AS (SELECT ra.year AS race_year, r.constructorId, r.driverId, coalesce(try_cast(points AS DOUBLE), 0) AS p
           FROM (SELECT DISTINCT ON (resultId) * FROM results) r JOIN races ra ON r.raceId = ra.raceId)
SELECT 'season' AS level, race_year, CAST(NULL AS BIGINT) AS constructor_id, CAST(NULL AS BIGINT) AS driver_id,
       sum(p) AS total_points, count(*) AS results FROM j GROUP BY race_year
UNION ALL
SELECT 'team', race_year, constructorId, NULL, sum(p), count(*) FROM j GROUP BY race_year, constructorId
UNION ALL
SELECT 'driver', race_year, constructorId, driverId, sum(p), count(*) FROM j GROUP BY race_year, constructorId, driverId

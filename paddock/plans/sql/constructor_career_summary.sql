WITH j AS (SELECT r.*, ra.year FROM (SELECT DISTINCT ON (resultId) * FROM results) r JOIN races ra ON r.raceId = ra.raceId)
SELECT constructorId AS constructor_id, count(DISTINCT year) AS seasons, count(*) AS entries,
       count(DISTINCT driverId) AS drivers, count(*) FILTER (WHERE position = 1) AS wins,
       sum(coalesce(try_cast(points AS DOUBLE), 0)) AS total_points
FROM j GROUP BY constructorId

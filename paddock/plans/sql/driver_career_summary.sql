WITH j AS (SELECT r.*, ra.year FROM (SELECT DISTINCT ON (resultId) * FROM results) r JOIN races ra ON r.raceId = ra.raceId)
SELECT driverId AS driver_id, min(year) AS first_year, max(year) AS last_year,
       count(*) AS entries, count(DISTINCT raceId) AS races,
       count(*) FILTER (WHERE position = 1) AS wins,
       count(*) FILTER (WHERE position BETWEEN 1 AND 3) AS podiums,
       count(*) FILTER (WHERE position IS NULL) AS not_classified,
       sum(coalesce(try_cast(points AS DOUBLE), 0)) AS total_points
FROM j GROUP BY driverId

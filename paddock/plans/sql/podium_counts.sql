SELECT ra.year AS race_year, r.driverId AS driver_id,
       count(*) FILTER (WHERE position = 1) AS firsts, count(*) FILTER (WHERE position = 2) AS seconds,
       count(*) FILTER (WHERE position = 3) AS thirds, count(*) AS podiums
FROM (SELECT DISTINCT ON (resultId) * FROM results) r JOIN races ra ON r.raceId = ra.raceId WHERE position BETWEEN 1 AND 3 GROUP BY 1, 2

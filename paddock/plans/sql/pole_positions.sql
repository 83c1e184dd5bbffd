SELECT ra.year AS race_year, q.driverId AS driver_id, count(*) AS poles, count(DISTINCT q.raceId) AS pole_races
FROM (SELECT DISTINCT ON (qualifyId) * FROM qualifying) q JOIN races ra ON q.raceId = ra.raceId
WHERE q.position = 1 GROUP BY 1, 2

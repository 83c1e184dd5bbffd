WITH l AS (SELECT DISTINCT ON (raceId, driverId, lap) * FROM lap_times),
m AS (SELECT raceId, driverId, count(*) AS laps, max(lap) AS last FROM l GROUP BY 1, 2),
g AS (SELECT m.raceId, m.driverId, m.laps, t.k FROM m, range(1, m.last + 1) t(k))
SELECT g.raceId AS race_id, g.driverId AS driver_id, g.laps,
       list(l.position ORDER BY g.k) AS positions
FROM g LEFT JOIN l ON l.raceId = g.raceId AND l.driverId = g.driverId AND l.lap = g.k
GROUP BY 1, 2, 3

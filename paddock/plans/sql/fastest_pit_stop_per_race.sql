WITH s AS (SELECT * FROM (SELECT DISTINCT ON (raceId, driverId, stop) * FROM pit_stops) x),
b AS (SELECT raceId, min(milliseconds) AS best_ms FROM s GROUP BY 1)
SELECT s.raceId AS race_id, s.driverId AS driver_id, s.stop, s.lap, b.best_ms
FROM s JOIN b ON s.raceId = b.raceId AND s.milliseconds = b.best_ms

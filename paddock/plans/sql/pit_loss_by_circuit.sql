WITH laps AS (SELECT DISTINCT raceId, driverId, lap, milliseconds AS ms FROM lap_times),
pits AS (SELECT DISTINCT raceId, driverId, lap FROM pit_stops),
normal AS (
  SELECT raceId, driverId, median(ms) AS ms FROM laps l
  WHERE lap > 1 AND NOT EXISTS (SELECT 1 FROM pits p WHERE p.raceId = l.raceId AND p.driverId = l.driverId
                                AND p.lap IN (l.lap, l.lap - 1))
  GROUP BY ALL)
SELECT r.circuitId AS circuit_id, count(*) AS stops, median(a.ms + b.ms - 2 * n.ms) AS median_loss_ms
FROM pits p
JOIN laps a ON a.raceId = p.raceId AND a.driverId = p.driverId AND a.lap = p.lap
JOIN laps b ON b.raceId = p.raceId AND b.driverId = p.driverId AND b.lap = p.lap + 1
JOIN normal n ON n.raceId = p.raceId AND n.driverId = p.driverId
JOIN races r ON r.raceId = p.raceId
WHERE NOT EXISTS (SELECT 1 FROM pits q WHERE q.raceId = p.raceId AND q.driverId = p.driverId AND q.lap = p.lap + 1)
GROUP BY ALL

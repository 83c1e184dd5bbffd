WITH laps AS (
    SELECT DISTINCT raceId, driverId, lap, position FROM lap_times
    WHERE raceId IN (SELECT raceId FROM pit_stops)
), moves AS (
    SELECT n.raceId, n.driverId, n.lap, p.position AS was, n.position AS is_now
    FROM laps n JOIN laps p ON p.raceId = n.raceId AND p.driverId = n.driverId AND p.lap = n.lap - 1
    WHERE NOT EXISTS (SELECT 1 FROM pit_stops s
                      WHERE s.raceId = n.raceId AND s.driverId = n.driverId AND s.lap IN (n.lap - 1, n.lap))
)
SELECT a.raceId AS race_id, a.driverId AS driver_id, b.driverId AS passed_driver_id,
       count(*) AS passes, min(a.lap) AS first_lap
FROM moves a JOIN moves b ON a.raceId = b.raceId AND a.lap = b.lap AND a.was > b.was AND a.is_now < b.is_now
GROUP BY a.raceId, a.driverId, b.driverId

WITH b AS (SELECT raceId, min(milliseconds) AS best_ms FROM lap_times GROUP BY raceId),
h AS (
  SELECT l.raceId, l.driverId, b.best_ms, min(l.lap) AS lap
  FROM lap_times l JOIN b ON l.raceId = b.raceId AND l.milliseconds = b.best_ms
  GROUP BY 1, 2, 3)
SELECT h.raceId AS race_id, h.driverId AS driver_id, ra.year AS race_year, h.lap, h.best_ms,
       (SELECT min(time) FROM lap_times l WHERE l.raceId = h.raceId AND l.driverId = h.driverId
          AND l.lap = h.lap AND l.milliseconds = h.best_ms) AS lap_time
FROM h LEFT JOIN races ra ON h.raceId = ra.raceId

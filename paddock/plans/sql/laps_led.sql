SELECT raceId AS race_id, driverId AS driver_id, count(*) AS laps_led,
       min(lap) AS first_lap_led, max(lap) AS last_lap_led
FROM (SELECT DISTINCT ON (raceId, driverId, lap) * FROM lap_times) l WHERE position = 1 GROUP BY 1, 2

SELECT raceId AS race_id, driverId AS driver_id, count(*) AS stops,
       sum(milliseconds)::BIGINT AS total_ms, min(milliseconds) AS fastest_ms,
       list_sort(list(lap)) AS laps
FROM (SELECT DISTINCT ON (raceId, driverId, stop) * FROM pit_stops) s GROUP BY 1, 2

SELECT raceId AS race_id, driverId AS driver_id, count(*) AS laps, min(milliseconds) AS best_ms,
       max(milliseconds) AS worst_ms, avg(milliseconds) AS mean_ms,
       coalesce(stddev_pop(milliseconds), 0) AS stddev_ms, sum(milliseconds)::BIGINT AS total_ms
FROM (SELECT DISTINCT ON (raceId, driverId, lap) * FROM lap_times) l GROUP BY 1, 2

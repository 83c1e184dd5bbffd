WITH laps AS (
    SELECT DISTINCT r.circuitId, r.date, l.raceId, l.driverId, l.lap, l.milliseconds
    FROM lap_times l JOIN races r ON l.raceId = r.raceId
    WHERE l.milliseconds IS NOT NULL
), best AS (
    SELECT * FROM laps
    QUALIFY row_number() OVER (PARTITION BY raceId ORDER BY milliseconds, lap, driverId) = 1
), records AS (
    SELECT b.*, (SELECT min(e.milliseconds) FROM best e
                 WHERE e.circuitId IS NOT DISTINCT FROM b.circuitId
                   AND (e.date < b.date OR e.date = b.date AND e.raceId < b.raceId)) AS old_ms
    FROM best b
)
SELECT circuitId AS circuit_id, raceId AS race_id, driverId AS driver_id, lap, milliseconds,
       old_ms - milliseconds AS gain_ms,
       lead(raceId) OVER (PARTITION BY circuitId ORDER BY date, raceId) AS broken_by_race_id
FROM records
WHERE old_ms IS NULL OR milliseconds < old_ms

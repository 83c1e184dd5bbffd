WITH l AS (SELECT * FROM (SELECT DISTINCT ON (raceId, driverId, lap) * FROM lap_times) x),
o AS (SELECT *, row_number() OVER (PARTITION BY raceId ORDER BY milliseconds) AS k,
             count(*) OVER (PARTITION BY raceId) AS n FROM l),
m AS (SELECT raceId, milliseconds AS median_ms FROM o WHERE k = CAST(ceil(n / 2.0) AS BIGINT))
SELECT l.raceId AS race_id, l.driverId AS driver_id, l.lap, l.milliseconds, m.median_ms,
       l.milliseconds / m.median_ms AS ratio
FROM l JOIN m ON l.raceId = m.raceId WHERE l.milliseconds > 1.2 * m.median_ms

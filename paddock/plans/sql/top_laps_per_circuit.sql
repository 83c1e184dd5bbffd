WITH l AS (
  SELECT ra.circuitId AS circuit_id, x.raceId, x.driverId, x.lap, x.milliseconds, ra.year
  FROM (SELECT DISTINCT ON (raceId, driverId, lap) * FROM lap_times) x JOIN races ra ON x.raceId = ra.raceId WHERE ra.circuitId IS NOT NULL),
k AS (SELECT *, CAST(rank() OVER (PARTITION BY circuit_id ORDER BY milliseconds) AS INT) AS rank FROM l)
SELECT circuit_id, raceId AS race_id, driverId AS driver_id, lap, milliseconds, year AS race_year, rank
FROM k WHERE rank <= 10

WITH p AS (
  SELECT ra.year AS race_year, r.raceId, r.constructorId, r.driverId, min(r.positionOrder) AS po
  FROM (SELECT DISTINCT raceId, driverId, constructorId, positionOrder FROM results) r
  JOIN races ra ON r.raceId = ra.raceId
  WHERE r.constructorId IS NOT NULL
  GROUP BY 1, 2, 3, 4)
SELECT a.race_year, a.constructorId AS constructor_id, a.driverId AS driver_a, b.driverId AS driver_b,
       count(*) AS races, count(*) FILTER (WHERE a.po < b.po) AS a_ahead,
       count(*) FILTER (WHERE b.po < a.po) AS b_ahead
FROM p a JOIN p b ON a.raceId = b.raceId AND a.constructorId = b.constructorId AND a.driverId < b.driverId
GROUP BY 1, 2, 3, 4

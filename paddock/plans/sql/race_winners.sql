SELECT r.raceId AS race_id, r.driverId AS driver_id, r.constructorId AS constructor_id,
       ra.year AS race_year, ra.date AS race_date, min(r.grid) AS grid, min(r.milliseconds) AS winning_ms
FROM results r JOIN races ra ON r.raceId = ra.raceId WHERE r.position = 1
GROUP BY 1, 2, 3, 4, 5

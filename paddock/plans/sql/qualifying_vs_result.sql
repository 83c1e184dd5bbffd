WITH q AS (SELECT raceId, driverId, min(position) AS quali_position FROM qualifying GROUP BY 1, 2),
r AS (SELECT raceId, driverId, min(grid) AS grid, min(positionOrder) AS position_order FROM results GROUP BY 1, 2)
SELECT q.raceId AS race_id, q.driverId AS driver_id, quali_position, grid, position_order,
       quali_position - position_order AS finish_vs_quali
FROM q JOIN r ON q.raceId = r.raceId AND q.driverId = r.driverId

SELECT 'race' AS session, resultId AS result_id, raceId AS race_id, driverId AS driver_id,
       constructorId AS constructor_id, grid, position, positionOrder AS position_order, laps,
       try_cast(points AS DOUBLE) AS points
FROM (SELECT DISTINCT ON (resultId) * FROM results) r
UNION ALL
SELECT 'sprint', resultId, raceId, driverId, constructorId, grid, position, positionOrder, laps,
       CAST(points AS DOUBLE)
FROM (SELECT DISTINCT ON (resultId) * FROM sprint_results) s

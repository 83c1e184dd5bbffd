SELECT resultId AS result_id, raceId AS race_id, driverId AS driver_id, grid, position,
       grid - position AS gain
FROM (SELECT DISTINCT ON (resultId) * FROM results) r WHERE position IS NOT NULL AND grid > 0

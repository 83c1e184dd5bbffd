SELECT 'circuits' AS table_name, 'circuitId' AS key_columns,
       (SELECT count(*) FROM circuits) AS total_rows,
       (SELECT count(*) FROM (SELECT DISTINCT * FROM circuits)) AS distinct_rows,
       (SELECT count(*) FROM (SELECT DISTINCT circuitId FROM circuits)) AS distinct_keys,
       (SELECT count(*) FROM circuits) - (SELECT count(*) FROM (SELECT DISTINCT * FROM circuits)) AS repeated_rows,
       (SELECT count(*) FROM (SELECT circuitId FROM (SELECT DISTINCT * FROM circuits) GROUP BY ALL HAVING count(*) >= 2)) AS conflicting_keys
UNION ALL
SELECT 'constructors' AS table_name, 'constructorId' AS key_columns,
       (SELECT count(*) FROM constructors) AS total_rows,
       (SELECT count(*) FROM (SELECT DISTINCT * FROM constructors)) AS distinct_rows,
       (SELECT count(*) FROM (SELECT DISTINCT constructorId FROM constructors)) AS distinct_keys,
       (SELECT count(*) FROM constructors) - (SELECT count(*) FROM (SELECT DISTINCT * FROM constructors)) AS repeated_rows,
       (SELECT count(*) FROM (SELECT constructorId FROM (SELECT DISTINCT * FROM constructors) GROUP BY ALL HAVING count(*) >= 2)) AS conflicting_keys
UNION ALL
SELECT 'drivers' AS table_name, 'driverId' AS key_columns,
       (SELECT count(*) FROM drivers) AS total_rows,
       (SELECT count(*) FROM (SELECT DISTINCT * FROM drivers)) AS distinct_rows,
       (SELECT count(*) FROM (SELECT DISTINCT driverId FROM drivers)) AS distinct_keys,
       (SELECT count(*) FROM drivers) - (SELECT count(*) FROM (SELECT DISTINCT * FROM drivers)) AS repeated_rows,
       (SELECT count(*) FROM (SELECT driverId FROM (SELECT DISTINCT * FROM drivers) GROUP BY ALL HAVING count(*) >= 2)) AS conflicting_keys
UNION ALL
SELECT 'races' AS table_name, 'raceId' AS key_columns,
       (SELECT count(*) FROM races) AS total_rows,
       (SELECT count(*) FROM (SELECT DISTINCT * FROM races)) AS distinct_rows,
       (SELECT count(*) FROM (SELECT DISTINCT raceId FROM races)) AS distinct_keys,
       (SELECT count(*) FROM races) - (SELECT count(*) FROM (SELECT DISTINCT * FROM races)) AS repeated_rows,
       (SELECT count(*) FROM (SELECT raceId FROM (SELECT DISTINCT * FROM races) GROUP BY ALL HAVING count(*) >= 2)) AS conflicting_keys
UNION ALL
SELECT 'results' AS table_name, 'resultId' AS key_columns,
       (SELECT count(*) FROM results) AS total_rows,
       (SELECT count(*) FROM (SELECT DISTINCT * FROM results)) AS distinct_rows,
       (SELECT count(*) FROM (SELECT DISTINCT resultId FROM results)) AS distinct_keys,
       (SELECT count(*) FROM results) - (SELECT count(*) FROM (SELECT DISTINCT * FROM results)) AS repeated_rows,
       (SELECT count(*) FROM (SELECT resultId FROM (SELECT DISTINCT * FROM results) GROUP BY ALL HAVING count(*) >= 2)) AS conflicting_keys
UNION ALL
SELECT 'sprint_results' AS table_name, 'resultId' AS key_columns,
       (SELECT count(*) FROM sprint_results) AS total_rows,
       (SELECT count(*) FROM (SELECT DISTINCT * FROM sprint_results)) AS distinct_rows,
       (SELECT count(*) FROM (SELECT DISTINCT resultId FROM sprint_results)) AS distinct_keys,
       (SELECT count(*) FROM sprint_results) - (SELECT count(*) FROM (SELECT DISTINCT * FROM sprint_results)) AS repeated_rows,
       (SELECT count(*) FROM (SELECT resultId FROM (SELECT DISTINCT * FROM sprint_results) GROUP BY ALL HAVING count(*) >= 2)) AS conflicting_keys
UNION ALL
SELECT 'qualifying' AS table_name, 'qualifyId' AS key_columns,
       (SELECT count(*) FROM qualifying) AS total_rows,
       (SELECT count(*) FROM (SELECT DISTINCT * FROM qualifying)) AS distinct_rows,
       (SELECT count(*) FROM (SELECT DISTINCT qualifyId FROM qualifying)) AS distinct_keys,
       (SELECT count(*) FROM qualifying) - (SELECT count(*) FROM (SELECT DISTINCT * FROM qualifying)) AS repeated_rows,
       (SELECT count(*) FROM (SELECT qualifyId FROM (SELECT DISTINCT * FROM qualifying) GROUP BY ALL HAVING count(*) >= 2)) AS conflicting_keys
UNION ALL
SELECT 'lap_times' AS table_name, 'raceId,driverId,lap' AS key_columns,
       (SELECT count(*) FROM lap_times) AS total_rows,
       (SELECT count(*) FROM (SELECT DISTINCT * FROM lap_times)) AS distinct_rows,
       (SELECT count(*) FROM (SELECT DISTINCT raceId, driverId, lap FROM lap_times)) AS distinct_keys,
       (SELECT count(*) FROM lap_times) - (SELECT count(*) FROM (SELECT DISTINCT * FROM lap_times)) AS repeated_rows,
       (SELECT count(*) FROM (SELECT raceId, driverId, lap FROM (SELECT DISTINCT * FROM lap_times) GROUP BY ALL HAVING count(*) >= 2)) AS conflicting_keys
UNION ALL
SELECT 'pit_stops' AS table_name, 'raceId,driverId,stop' AS key_columns,
       (SELECT count(*) FROM pit_stops) AS total_rows,
       (SELECT count(*) FROM (SELECT DISTINCT * FROM pit_stops)) AS distinct_rows,
       (SELECT count(*) FROM (SELECT DISTINCT raceId, driverId, stop FROM pit_stops)) AS distinct_keys,
       (SELECT count(*) FROM pit_stops) - (SELECT count(*) FROM (SELECT DISTINCT * FROM pit_stops)) AS repeated_rows,
       (SELECT count(*) FROM (SELECT raceId, driverId, stop FROM (SELECT DISTINCT * FROM pit_stops) GROUP BY ALL HAVING count(*) >= 2)) AS conflicting_keys
UNION ALL
SELECT 'statuses' AS table_name, 'statusId' AS key_columns,
       (SELECT count(*) FROM statuses) AS total_rows,
       (SELECT count(*) FROM (SELECT DISTINCT * FROM statuses)) AS distinct_rows,
       (SELECT count(*) FROM (SELECT DISTINCT statusId FROM statuses)) AS distinct_keys,
       (SELECT count(*) FROM statuses) - (SELECT count(*) FROM (SELECT DISTINCT * FROM statuses)) AS repeated_rows,
       (SELECT count(*) FROM (SELECT statusId FROM (SELECT DISTINCT * FROM statuses) GROUP BY ALL HAVING count(*) >= 2)) AS conflicting_keys
UNION ALL
SELECT 'seasons' AS table_name, 'year' AS key_columns,
       (SELECT count(*) FROM seasons) AS total_rows,
       (SELECT count(*) FROM (SELECT DISTINCT * FROM seasons)) AS distinct_rows,
       (SELECT count(*) FROM (SELECT DISTINCT year FROM seasons)) AS distinct_keys,
       (SELECT count(*) FROM seasons) - (SELECT count(*) FROM (SELECT DISTINCT * FROM seasons)) AS repeated_rows,
       (SELECT count(*) FROM (SELECT year FROM (SELECT DISTINCT * FROM seasons) GROUP BY ALL HAVING count(*) >= 2)) AS conflicting_keys

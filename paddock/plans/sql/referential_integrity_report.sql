SELECT 'races' AS child_table, 'circuitId' AS child_column, 'circuits' AS parent_table, 'circuitId' AS parent_column,
       count(*) FILTER (WHERE x.circuitId IS NULL) AS null_rows,
       count(*) FILTER (WHERE x.circuitId IS NOT NULL AND x.circuitId NOT IN (SELECT circuitId FROM circuits WHERE circuitId IS NOT NULL)) AS orphan_rows,
       count(DISTINCT x.circuitId) FILTER (WHERE x.circuitId IS NOT NULL AND x.circuitId NOT IN (SELECT circuitId FROM circuits WHERE circuitId IS NOT NULL)) AS orphan_values
FROM races x
UNION ALL
SELECT 'races' AS child_table, 'year' AS child_column, 'seasons' AS parent_table, 'year' AS parent_column,
       count(*) FILTER (WHERE x.year IS NULL) AS null_rows,
       count(*) FILTER (WHERE x.year IS NOT NULL AND x.year NOT IN (SELECT year FROM seasons WHERE year IS NOT NULL)) AS orphan_rows,
       count(DISTINCT x.year) FILTER (WHERE x.year IS NOT NULL AND x.year NOT IN (SELECT year FROM seasons WHERE year IS NOT NULL)) AS orphan_values
FROM races x
UNION ALL
SELECT 'results' AS child_table, 'raceId' AS child_column, 'races' AS parent_table, 'raceId' AS parent_column,
       count(*) FILTER (WHERE x.raceId IS NULL) AS null_rows,
       count(*) FILTER (WHERE x.raceId IS NOT NULL AND x.raceId NOT IN (SELECT raceId FROM races WHERE raceId IS NOT NULL)) AS orphan_rows,
       count(DISTINCT x.raceId) FILTER (WHERE x.raceId IS NOT NULL AND x.raceId NOT IN (SELECT raceId FROM races WHERE raceId IS NOT NULL)) AS orphan_values
FROM results x
UNION ALL
SELECT 'results' AS child_table, 'driverId' AS child_column, 'drivers' AS parent_table, 'driverId' AS parent_column,
       count(*) FILTER (WHERE x.driverId IS NULL) AS null_rows,
       count(*) FILTER (WHERE x.driverId IS NOT NULL AND x.driverId NOT IN (SELECT driverId FROM drivers WHERE driverId IS NOT NULL)) AS orphan_rows,
       count(DISTINCT x.driverId) FILTER (WHERE x.driverId IS NOT NULL AND x.driverId NOT IN (SELECT driverId FROM drivers WHERE driverId IS NOT NULL)) AS orphan_values
FROM results x
UNION ALL
SELECT 'results' AS child_table, 'constructorId' AS child_column, 'constructors' AS parent_table, 'constructorId' AS parent_column,
       count(*) FILTER (WHERE x.constructorId IS NULL) AS null_rows,
       count(*) FILTER (WHERE x.constructorId IS NOT NULL AND x.constructorId NOT IN (SELECT constructorId FROM constructors WHERE constructorId IS NOT NULL)) AS orphan_rows,
       count(DISTINCT x.constructorId) FILTER (WHERE x.constructorId IS NOT NULL AND x.constructorId NOT IN (SELECT constructorId FROM constructors WHERE constructorId IS NOT NULL)) AS orphan_values
FROM results x
UNION ALL
SELECT 'sprint_results' AS child_table, 'raceId' AS child_column, 'races' AS parent_table, 'raceId' AS parent_column,
       count(*) FILTER (WHERE x.raceId IS NULL) AS null_rows,
       count(*) FILTER (WHERE x.raceId IS NOT NULL AND x.raceId NOT IN (SELECT raceId FROM races WHERE raceId IS NOT NULL)) AS orphan_rows,
       count(DISTINCT x.raceId) FILTER (WHERE x.raceId IS NOT NULL AND x.raceId NOT IN (SELECT raceId FROM races WHERE raceId IS NOT NULL)) AS orphan_values
FROM sprint_results x
UNION ALL
SELECT 'sprint_results' AS child_table, 'driverId' AS child_column, 'drivers' AS parent_table, 'driverId' AS parent_column,
       count(*) FILTER (WHERE x.driverId IS NULL) AS null_rows,
       count(*) FILTER (WHERE x.driverId IS NOT NULL AND x.driverId NOT IN (SELECT driverId FROM drivers WHERE driverId IS NOT NULL)) AS orphan_rows,
       count(DISTINCT x.driverId) FILTER (WHERE x.driverId IS NOT NULL AND x.driverId NOT IN (SELECT driverId FROM drivers WHERE driverId IS NOT NULL)) AS orphan_values
FROM sprint_results x
UNION ALL
SELECT 'sprint_results' AS child_table, 'constructorId' AS child_column, 'constructors' AS parent_table, 'constructorId' AS parent_column,
       count(*) FILTER (WHERE x.constructorId IS NULL) AS null_rows,
       count(*) FILTER (WHERE x.constructorId IS NOT NULL AND x.constructorId NOT IN (SELECT constructorId FROM constructors WHERE constructorId IS NOT NULL)) AS orphan_rows,
       count(DISTINCT x.constructorId) FILTER (WHERE x.constructorId IS NOT NULL AND x.constructorId NOT IN (SELECT constructorId FROM constructors WHERE constructorId IS NOT NULL)) AS orphan_values
FROM sprint_results x
UNION ALL
SELECT 'qualifying' AS child_table, 'raceId' AS child_column, 'races' AS parent_table, 'raceId' AS parent_column,
       count(*) FILTER (WHERE x.raceId IS NULL) AS null_rows,
       count(*) FILTER (WHERE x.raceId IS NOT NULL AND x.raceId NOT IN (SELECT raceId FROM races WHERE raceId IS NOT NULL)) AS orphan_rows,
       count(DISTINCT x.raceId) FILTER (WHERE x.raceId IS NOT NULL AND x.raceId NOT IN (SELECT raceId FROM races WHERE raceId IS NOT NULL)) AS orphan_values
FROM qualifying x
UNION ALL
SELECT 'qualifying' AS child_table, 'driverId' AS child_column, 'drivers' AS parent_table, 'driverId' AS parent_column,
       count(*) FILTER (WHERE x.driverId IS NULL) AS null_rows,
       count(*) FILTER (WHERE x.driverId IS NOT NULL AND x.driverId NOT IN (SELECT driverId FROM drivers WHERE driverId IS NOT NULL)) AS orphan_rows,
       count(DISTINCT x.driverId) FILTER (WHERE x.driverId IS NOT NULL AND x.driverId NOT IN (SELECT driverId FROM drivers WHERE driverId IS NOT NULL)) AS orphan_values
FROM qualifying x
UNION ALL
SELECT 'qualifying' AS child_table, 'constructorId' AS child_column, 'constructors' AS parent_table, 'constructorId' AS parent_column,
       count(*) FILTER (WHERE x.constructorId IS NULL) AS null_rows,
       count(*) FILTER (WHERE x.constructorId IS NOT NULL AND x.constructorId NOT IN (SELECT constructorId FROM constructors WHERE constructorId IS NOT NULL)) AS orphan_rows,
       count(DISTINCT x.constructorId) FILTER (WHERE x.constructorId IS NOT NULL AND x.constructorId NOT IN (SELECT constructorId FROM constructors WHERE constructorId IS NOT NULL)) AS orphan_values
FROM qualifying x
UNION ALL
SELECT 'results' AS child_table, 'statusId' AS child_column, 'statuses' AS parent_table, 'statusId' AS parent_column,
       count(*) FILTER (WHERE x.statusId IS NULL) AS null_rows,
       count(*) FILTER (WHERE x.statusId IS NOT NULL AND x.statusId NOT IN (SELECT statusId FROM statuses WHERE statusId IS NOT NULL)) AS orphan_rows,
       count(DISTINCT x.statusId) FILTER (WHERE x.statusId IS NOT NULL AND x.statusId NOT IN (SELECT statusId FROM statuses WHERE statusId IS NOT NULL)) AS orphan_values
FROM results x
UNION ALL
SELECT 'sprint_results' AS child_table, 'statusId' AS child_column, 'statuses' AS parent_table, 'statusId' AS parent_column,
       count(*) FILTER (WHERE x.statusId IS NULL) AS null_rows,
       count(*) FILTER (WHERE x.statusId IS NOT NULL AND x.statusId NOT IN (SELECT statusId FROM statuses WHERE statusId IS NOT NULL)) AS orphan_rows,
       count(DISTINCT x.statusId) FILTER (WHERE x.statusId IS NOT NULL AND x.statusId NOT IN (SELECT statusId FROM statuses WHERE statusId IS NOT NULL)) AS orphan_values
FROM sprint_results x
UNION ALL
SELECT 'lap_times' AS child_table, 'raceId' AS child_column, 'races' AS parent_table, 'raceId' AS parent_column,
       count(*) FILTER (WHERE x.raceId IS NULL) AS null_rows,
       count(*) FILTER (WHERE x.raceId IS NOT NULL AND x.raceId NOT IN (SELECT raceId FROM races WHERE raceId IS NOT NULL)) AS orphan_rows,
       count(DISTINCT x.raceId) FILTER (WHERE x.raceId IS NOT NULL AND x.raceId NOT IN (SELECT raceId FROM races WHERE raceId IS NOT NULL)) AS orphan_values
FROM lap_times x
UNION ALL
SELECT 'lap_times' AS child_table, 'driverId' AS child_column, 'drivers' AS parent_table, 'driverId' AS parent_column,
       count(*) FILTER (WHERE x.driverId IS NULL) AS null_rows,
       count(*) FILTER (WHERE x.driverId IS NOT NULL AND x.driverId NOT IN (SELECT driverId FROM drivers WHERE driverId IS NOT NULL)) AS orphan_rows,
       count(DISTINCT x.driverId) FILTER (WHERE x.driverId IS NOT NULL AND x.driverId NOT IN (SELECT driverId FROM drivers WHERE driverId IS NOT NULL)) AS orphan_values
FROM lap_times x
UNION ALL
SELECT 'pit_stops' AS child_table, 'raceId' AS child_column, 'races' AS parent_table, 'raceId' AS parent_column,
       count(*) FILTER (WHERE x.raceId IS NULL) AS null_rows,
       count(*) FILTER (WHERE x.raceId IS NOT NULL AND x.raceId NOT IN (SELECT raceId FROM races WHERE raceId IS NOT NULL)) AS orphan_rows,
       count(DISTINCT x.raceId) FILTER (WHERE x.raceId IS NOT NULL AND x.raceId NOT IN (SELECT raceId FROM races WHERE raceId IS NOT NULL)) AS orphan_values
FROM pit_stops x
UNION ALL
SELECT 'pit_stops' AS child_table, 'driverId' AS child_column, 'drivers' AS parent_table, 'driverId' AS parent_column,
       count(*) FILTER (WHERE x.driverId IS NULL) AS null_rows,
       count(*) FILTER (WHERE x.driverId IS NOT NULL AND x.driverId NOT IN (SELECT driverId FROM drivers WHERE driverId IS NOT NULL)) AS orphan_rows,
       count(DISTINCT x.driverId) FILTER (WHERE x.driverId IS NOT NULL AND x.driverId NOT IN (SELECT driverId FROM drivers WHERE driverId IS NOT NULL)) AS orphan_values
FROM pit_stops x

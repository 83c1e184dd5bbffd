SELECT 'results' AS table_name, 'positionText' AS column_name, 'int' AS declared_type,
       count(*) FILTER (WHERE positionText IS NOT NULL AND positionText <> '\N' AND NOT coalesce((regexp_full_match(positionText, '-?[0-9]+') AND try_cast(positionText AS BIGINT) BETWEEN -2147483648 AND 2147483647), false)) AS bad_cells,
       count(*) FILTER (WHERE positionText IS NULL OR positionText = '\N') AS null_cells
FROM results
UNION ALL
SELECT 'results' AS table_name, 'points' AS column_name, 'int' AS declared_type,
       count(*) FILTER (WHERE points IS NOT NULL AND points <> '\N' AND NOT coalesce((regexp_full_match(points, '-?[0-9]+') AND try_cast(points AS BIGINT) BETWEEN -2147483648 AND 2147483647), false)) AS bad_cells,
       count(*) FILTER (WHERE points IS NULL OR points = '\N') AS null_cells
FROM results
UNION ALL
SELECT 'results' AS table_name, 'fastestLapSpeed' AS column_name, 'float' AS declared_type,
       count(*) FILTER (WHERE fastestLapSpeed IS NOT NULL AND fastestLapSpeed <> '\N' AND NOT coalesce(regexp_full_match(fastestLapSpeed, '-?[0-9]+(\.[0-9]+)?'), false)) AS bad_cells,
       count(*) FILTER (WHERE fastestLapSpeed IS NULL OR fastestLapSpeed = '\N') AS null_cells
FROM results
UNION ALL
SELECT 'drivers' AS table_name, 'code' AS column_name, 'int' AS declared_type,
       count(*) FILTER (WHERE code IS NOT NULL AND code <> '\N' AND NOT coalesce((regexp_full_match(code, '-?[0-9]+') AND try_cast(code AS BIGINT) BETWEEN -2147483648 AND 2147483647), false)) AS bad_cells,
       count(*) FILTER (WHERE code IS NULL OR code = '\N') AS null_cells
FROM drivers
UNION ALL
SELECT 'pit_stops' AS table_name, 'duration' AS column_name, 'float' AS declared_type,
       count(*) FILTER (WHERE duration IS NOT NULL AND duration <> '\N' AND NOT coalesce(regexp_full_match(duration, '-?[0-9]+(\.[0-9]+)?'), false)) AS bad_cells,
       count(*) FILTER (WHERE duration IS NULL OR duration = '\N') AS null_cells
FROM pit_stops
UNION ALL
SELECT 'races' AS table_name, 'fp1_date' AS column_name, 'date' AS declared_type,
       count(*) FILTER (WHERE fp1_date IS NOT NULL AND fp1_date <> '\N' AND NOT coalesce((regexp_full_match(fp1_date, '[0-9]{4}-[0-9]{2}-[0-9]{2}') AND try_strptime(fp1_date, '%Y-%m-%d') IS NOT NULL), false)) AS bad_cells,
       count(*) FILTER (WHERE fp1_date IS NULL OR fp1_date = '\N') AS null_cells
FROM races
UNION ALL
SELECT 'races' AS table_name, 'fp2_date' AS column_name, 'date' AS declared_type,
       count(*) FILTER (WHERE fp2_date IS NOT NULL AND fp2_date <> '\N' AND NOT coalesce((regexp_full_match(fp2_date, '[0-9]{4}-[0-9]{2}-[0-9]{2}') AND try_strptime(fp2_date, '%Y-%m-%d') IS NOT NULL), false)) AS bad_cells,
       count(*) FILTER (WHERE fp2_date IS NULL OR fp2_date = '\N') AS null_cells
FROM races
UNION ALL
SELECT 'races' AS table_name, 'fp3_date' AS column_name, 'date' AS declared_type,
       count(*) FILTER (WHERE fp3_date IS NOT NULL AND fp3_date <> '\N' AND NOT coalesce((regexp_full_match(fp3_date, '[0-9]{4}-[0-9]{2}-[0-9]{2}') AND try_strptime(fp3_date, '%Y-%m-%d') IS NOT NULL), false)) AS bad_cells,
       count(*) FILTER (WHERE fp3_date IS NULL OR fp3_date = '\N') AS null_cells
FROM races
UNION ALL
SELECT 'races' AS table_name, 'quali_date' AS column_name, 'date' AS declared_type,
       count(*) FILTER (WHERE quali_date IS NOT NULL AND quali_date <> '\N' AND NOT coalesce((regexp_full_match(quali_date, '[0-9]{4}-[0-9]{2}-[0-9]{2}') AND try_strptime(quali_date, '%Y-%m-%d') IS NOT NULL), false)) AS bad_cells,
       count(*) FILTER (WHERE quali_date IS NULL OR quali_date = '\N') AS null_cells
FROM races
UNION ALL
SELECT 'races' AS table_name, 'sprint_date' AS column_name, 'date' AS declared_type,
       count(*) FILTER (WHERE sprint_date IS NOT NULL AND sprint_date <> '\N' AND NOT coalesce((regexp_full_match(sprint_date, '[0-9]{4}-[0-9]{2}-[0-9]{2}') AND try_strptime(sprint_date, '%Y-%m-%d') IS NOT NULL), false)) AS bad_cells,
       count(*) FILTER (WHERE sprint_date IS NULL OR sprint_date = '\N') AS null_cells
FROM races

SELECT year AS race_year, count(*) AS races,
       count(*) FILTER (WHERE raceId IN (SELECT raceId FROM results)) AS races_run,
       min(CASE WHEN regexp_full_match(date, '\d{4}-\d{2}-\d{2}') THEN CAST(try_strptime(date, '%Y-%m-%d') AS DATE) END) AS first_date, max(CASE WHEN regexp_full_match(date, '\d{4}-\d{2}-\d{2}') THEN CAST(try_strptime(date, '%Y-%m-%d') AS DATE) END) AS last_date,
       count(DISTINCT circuitId) AS circuits
FROM races GROUP BY year

WITH d AS (
  SELECT driverId,
         min(CASE WHEN nationality IS NULL OR regexp_replace(nationality, '^\s+|\s+$', '', 'g') IN ('', '\N') THEN 'unknown'
                  ELSE lower(regexp_replace(nationality, '^\s+|\s+$', '', 'g')) END) AS nat
  FROM drivers GROUP BY 1)
SELECT ra.year AS race_year, coalesce(d.nat, 'unknown') AS nationality, count(DISTINCT r.driverId) AS drivers,
       sum(coalesce(try_cast(points AS DOUBLE), 0)) AS total_points, count(*) FILTER (WHERE r.position = 1) AS wins
FROM (SELECT DISTINCT ON (resultId) * FROM results) r JOIN races ra ON r.raceId = ra.raceId LEFT JOIN d ON d.driverId = r.driverId
GROUP BY 1, 2

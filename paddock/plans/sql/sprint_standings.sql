SELECT ra.year AS race_year, s.driverId AS driver_id, count(*) AS sprints,
       sum(coalesce(CAST(s.points AS DOUBLE), 0)) AS sprint_points,
       count(*) FILTER (WHERE s.position = 1) AS sprint_wins,
       count(*) FILTER (WHERE s.position IS NULL) AS not_classified
FROM (SELECT DISTINCT ON (resultId) * FROM sprint_results) s JOIN races ra ON s.raceId = ra.raceId
GROUP BY 1, 2

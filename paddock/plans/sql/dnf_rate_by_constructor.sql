SELECT ra.year AS race_year, r.constructorId AS constructor_id, count(*) AS entries,
       count(*) FILTER (WHERE r.position IS NULL) AS not_classified,
       count(*) FILTER (WHERE r.position IS NULL) / count(*) AS rate
FROM (SELECT DISTINCT ON (resultId) * FROM results) r JOIN races ra ON r.raceId = ra.raceId GROUP BY 1, 2

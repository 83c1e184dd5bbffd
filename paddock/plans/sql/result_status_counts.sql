WITH c AS (SELECT ra.year AS race_year, s.status, count(*) AS results
           FROM (SELECT DISTINCT ON (resultId) * FROM results) r JOIN races ra ON r.raceId = ra.raceId LEFT JOIN statuses s ON s.statusId = r.statusId
           GROUP BY 1, 2)
SELECT *, results / sum(results) OVER (PARTITION BY race_year) AS share FROM c

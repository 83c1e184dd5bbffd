WITH t AS (SELECT ra.year AS race_year, r.constructorId AS constructor_id, sum(coalesce(try_cast(points AS DOUBLE), 0)) AS team_points
           FROM (SELECT DISTINCT ON (resultId) * FROM results) r JOIN races ra ON r.raceId = ra.raceId GROUP BY 1, 2)
SELECT *, sum(team_points) OVER (PARTITION BY race_year) AS season_points,
       CASE WHEN sum(team_points) OVER (PARTITION BY race_year) <> 0
            THEN team_points / sum(team_points) OVER (PARTITION BY race_year) END AS share
FROM t

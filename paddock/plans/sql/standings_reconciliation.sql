WITH wide AS (
    SELECT r.resultId, count(*) AS times
    FROM results r JOIN races USING (raceId) JOIN circuits USING (circuitId) JOIN drivers d ON d.driverId = r.driverId
         JOIN constructors t ON t.constructorId = r.constructorId
    GROUP BY r.resultId
), entries AS (
    SELECT c.year, r.driverId, coalesce(try_cast(r.points AS DOUBLE), 0) AS scored, coalesce(w.times, 0) AS times,
           regexp_full_match(r.points, '-?[0-9]+') AS readable, FALSE AS sprint
    FROM (SELECT DISTINCT resultId, raceId, driverId, constructorId, points FROM results) r
         JOIN races c USING (raceId) LEFT JOIN wide w USING (resultId)
    UNION ALL
    SELECT c.year, s.driverId, coalesce(s.points, 0), 0, FALSE, TRUE
    FROM (SELECT DISTINCT resultId, raceId, driverId, points FROM sprint_results) s JOIN races c USING (raceId)
)
SELECT year AS race_year, driverId AS driver_id, sum(scored) AS scored_points,
       CAST(coalesce(sum(scored * times) FILTER (readable), 0) AS BIGINT) AS published_points,
       coalesce(sum(scored) FILTER (sprint), 0) AS sprint_points,
       coalesce(sum(scored) FILTER (NOT sprint AND readable IS NOT TRUE), 0) AS unread_points,
       coalesce(sum(scored) FILTER (readable AND times = 0), 0) AS unmatched_points,
       coalesce(sum(scored * (times - 1)) FILTER (readable AND times > 1), 0) AS repeated_points
FROM entries GROUP BY ALL

WITH calendar AS (
    SELECT raceId, year, row_number() OVER (PARTITION BY year ORDER BY date, raceId) AS place, count(*) OVER (PARTITION BY year) AS races
    FROM races
), entries AS (
    SELECT DISTINCT resultId, raceId, driverId,
           CASE WHEN regexp_full_match(points, '-?[0-9]+(\.[0-9]+)?') THEN CAST(points AS DOUBLE) ELSE 0 END AS points
    FROM results
), scores AS (
    SELECT year, raceId, place, races, driverId, sum(points) AS points FROM entries JOIN calendar USING (raceId) GROUP BY ALL
), held AS (
    SELECT DISTINCT year, raceId, place, races FROM scores
), people AS (
    SELECT DISTINCT year, driverId FROM scores
), totals AS (
    SELECT h.year, h.raceId, h.place, h.races - h.place AS later, p.driverId, coalesce(sum(s.points), 0) AS total
    FROM held h JOIN people p ON p.year = h.year
    LEFT JOIN scores s ON s.year = h.year AND s.driverId = p.driverId AND s.place <= h.place GROUP BY ALL
), standings AS (
    SELECT *, row_number() OVER by_total AS rank, lead(total) OVER by_total AS next FROM totals
    WINDOW by_total AS (PARTITION BY year, place ORDER BY total DESC)
), settled AS (
    SELECT s.year, min_by(s, s.place) AS first FROM standings s
    JOIN (SELECT year, max(points) AS most FROM scores GROUP BY year) m ON m.year = s.year
    WHERE rank = 1 AND (next IS NULL OR total - next > most * later) GROUP BY s.year
)
SELECT y.year AS race_year, first.raceId AS race_id, first.driverId AS driver_id, first.total - coalesce(first.next, 0) AS lead,
       first.later AS races_left
FROM (SELECT DISTINCT year FROM held) y LEFT JOIN settled USING (year)

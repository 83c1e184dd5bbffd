WITH entries AS (
    SELECT DISTINCT r.resultId, r.raceId, r.driverId, r.constructorId, r.position, r.positionOrder, c.date, c.circuitId
    FROM results r JOIN races c USING (raceId)
), earlier AS (
    SELECT e.resultId AS own, p.*,
           row_number() OVER (PARTITION BY e.resultId ORDER BY p.date DESC, p.raceId DESC, p.resultId DESC) AS back,
           p.circuitId = e.circuitId AS same_circuit
    FROM entries e JOIN entries p ON p.driverId = e.driverId AND p.date < e.date
), drivers AS (
    SELECT own, count(*) AS n, count(*) FILTER (position = 1) AS wins, count(*) FILTER (position IS NULL) AS dropped,
           avg(positionOrder) FILTER (back <= 5) AS recent, count(*) FILTER (same_circuit) AS here
    FROM earlier GROUP BY own
), teams AS (
    SELECT e.resultId AS own, count(*) AS n, count(*) FILTER (p.position IS NULL) AS dropped
    FROM entries e JOIN entries p ON p.constructorId = e.constructorId AND p.date < e.date GROUP BY e.resultId
)
SELECT e.resultId AS result_id, e.raceId AS race_id, coalesce(d.n, 0) AS driver_entries, coalesce(d.wins, 0) AS driver_wins,
       coalesce(d.dropped, 0) AS driver_not_classified, d.recent AS recent_order, coalesce(d.here, 0) AS circuit_entries,
       coalesce(t.n, 0) AS team_entries, coalesce(t.dropped, 0) AS team_not_classified
FROM entries e LEFT JOIN drivers d ON d.own = e.resultId LEFT JOIN teams t ON t.own = e.resultId

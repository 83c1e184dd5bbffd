WITH run AS (SELECT * FROM races WHERE raceId IN (SELECT raceId FROM results))
SELECT c.circuitId AS circuit_id, c.name,
       (SELECT count(*) FROM run WHERE run.circuitId = c.circuitId) AS races_hosted,
       (SELECT min(year) FROM run WHERE run.circuitId = c.circuitId) AS first_year,
       (SELECT max(year) FROM run WHERE run.circuitId = c.circuitId) AS last_year,
       (SELECT count(DISTINCT r.driverId) FROM run JOIN results r ON r.raceId = run.raceId
         WHERE run.circuitId = c.circuitId AND r.position = 1) AS distinct_winners
FROM circuits c

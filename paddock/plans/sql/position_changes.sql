WITH l AS (SELECT * FROM (SELECT DISTINCT ON (raceId, driverId, lap) * FROM lap_times) x),
p AS (
  SELECT a.raceId, a.driverId, b.position - a.position AS delta
  FROM l a JOIN l b ON a.raceId = b.raceId AND a.driverId = b.driverId AND b.lap = a.lap - 1)
SELECT l.raceId AS race_id, l.driverId AS driver_id,
       (SELECT count(*) FROM p WHERE p.raceId = l.raceId AND p.driverId = l.driverId AND delta <> 0) AS changes,
       coalesce((SELECT sum(delta) FROM p WHERE p.raceId = l.raceId AND p.driverId = l.driverId AND delta > 0), 0)::BIGINT AS places_gained,
       coalesce((SELECT sum(-delta) FROM p WHERE p.raceId = l.raceId AND p.driverId = l.driverId AND delta < 0), 0)::BIGINT AS places_lost,
       arg_min(l.position, l.lap) AS start_position, arg_max(l.position, l.lap) AS end_position
FROM l GROUP BY l.raceId, l.driverId

WITH l AS (SELECT * FROM (SELECT DISTINCT ON (raceId, driverId, lap) * FROM lap_times) x),
last AS (SELECT raceId, driverId, max(lap) AS last_lap FROM l GROUP BY 1, 2),
ends AS (
  SELECT DISTINCT s.raceId, s.driverId, s.lap AS e FROM (SELECT DISTINCT ON (raceId, driverId, stop) * FROM pit_stops) s
  JOIN last ON s.raceId = last.raceId AND s.driverId = last.driverId WHERE s.lap <= last.last_lap
  UNION SELECT raceId, driverId, last_lap FROM last),
st AS (
  SELECT raceId, driverId, CAST(row_number() OVER (PARTITION BY raceId, driverId ORDER BY e) AS INT) AS stint,
         coalesce(lag(e) OVER (PARTITION BY raceId, driverId ORDER BY e), 0) + 1 AS first_lap, e AS last_lap
  FROM ends)
SELECT st.raceId AS race_id, st.driverId AS driver_id, stint, first_lap, last_lap,
       last_lap - first_lap + 1 AS laps,
       (SELECT avg(milliseconds) FROM l WHERE l.raceId = st.raceId AND l.driverId = st.driverId
          AND l.lap BETWEEN st.first_lap AND st.last_lap) AS mean_ms
FROM st WHERE first_lap <= last_lap

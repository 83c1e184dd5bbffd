WITH e AS (
  SELECT r.driverId, r.raceId, ra.date, max(CASE WHEN r.position = 1 THEN 1 ELSE 0 END) AS won
  FROM results r JOIN races ra ON r.raceId = ra.raceId GROUP BY 1, 2, 3),
n AS (SELECT *, row_number() OVER (PARTITION BY driverId ORDER BY date, raceId) AS k FROM e),
runs AS (
  SELECT driverId, k, raceId,
         k - row_number() OVER (PARTITION BY driverId ORDER BY k) AS grp
  FROM n WHERE won = 1),
s AS (SELECT driverId, grp, count(*) AS len, min(k) AS first_k, arg_min(raceId, k) AS start_race
      FROM runs GROUP BY 1, 2),
b AS (SELECT *, row_number() OVER (PARTITION BY driverId ORDER BY len DESC, first_k) AS o FROM s)
SELECT b.driverId AS driver_id, CAST(b.len AS INT) AS longest_streak,
       b.start_race AS streak_start_race,
       (SELECT sum(len) FROM s WHERE s.driverId = b.driverId)::BIGINT AS total_wins
FROM b WHERE o = 1

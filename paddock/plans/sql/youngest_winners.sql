WITH w AS (
  SELECT r.driverId, min(CAST(ra.date AS DATE)) AS first_win_date
  FROM results r JOIN races ra ON r.raceId = ra.raceId
  WHERE r.position = 1 AND regexp_full_match(ra.date, '\d{4}-\d{2}-\d{2}')
    AND try_strptime(ra.date, '%Y-%m-%d') IS NOT NULL
  GROUP BY 1),
d AS (
  SELECT driverId, min(dob) AS dob_text FROM drivers GROUP BY driverId
  HAVING min(dob) = max(dob)
     AND count(*) FILTER (WHERE NOT coalesce(regexp_full_match(dob, '\d{4}-\d{2}-\d{2}')
                                             AND try_strptime(dob, '%Y-%m-%d') IS NOT NULL, false)) = 0),
a AS (
  SELECT w.driverId, w.first_win_date, CAST(d.dob_text AS DATE) AS dob,
         CAST(w.first_win_date - CAST(d.dob_text AS DATE) AS INT) AS age_days
  FROM w JOIN d ON w.driverId = d.driverId),
k AS (SELECT *, CAST(rank() OVER (ORDER BY age_days) AS INT) AS rank FROM a)
SELECT driverId AS driver_id, first_win_date, dob, age_days, rank FROM k WHERE rank <= 10

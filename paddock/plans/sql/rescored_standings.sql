WITH t AS (
  SELECT ra.year AS race_year, r.driverId AS driver_id,
         sum(CASE WHEN r.position BETWEEN 1 AND 10 THEN [25, 18, 15, 12, 10, 8, 6, 4, 2, 1][r.position] ELSE 0 END)::BIGINT AS points,
         count(*) FILTER (WHERE r.position = 1) AS wins
  FROM (SELECT DISTINCT ON (resultId) * FROM results) r JOIN races ra ON r.raceId = ra.raceId GROUP BY 1, 2)
SELECT *, CAST(rank() OVER (PARTITION BY race_year ORDER BY points DESC, wins DESC) AS INT) AS rank FROM t

WITH p AS (
  SELECT raceId, max(CASE WHEN position = 1 THEN 1 ELSE 0 END) AS won
  FROM results WHERE grid = 1 GROUP BY raceId)
SELECT ra.year AS race_year, count(*) AS pole_races, sum(won)::BIGINT AS pole_wins,
       sum(won) / count(*) AS conversion
FROM p JOIN races ra ON p.raceId = ra.raceId GROUP BY 1

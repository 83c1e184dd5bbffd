WITH q AS (
  SELECT qualifyId, raceId, driverId, CASE WHEN regexp_full_match(q1, '[0-9]+:[0-5][0-9]\.[0-9]{3}')
  THEN CAST(CAST(split_part(q1, ':', 1) AS BIGINT) * 60000 + CAST(split_part(split_part(q1, ':', 2), '.', 1) AS INT) * 1000
            + CAST(split_part(q1, '.', 2) AS INT) AS INT) END AS q1_ms, CASE WHEN regexp_full_match(q2, '[0-9]+:[0-5][0-9]\.[0-9]{3}')
  THEN CAST(CAST(split_part(q2, ':', 1) AS BIGINT) * 60000 + CAST(split_part(split_part(q2, ':', 2), '.', 1) AS INT) * 1000
            + CAST(split_part(q2, '.', 2) AS INT) AS INT) END AS q2_ms, CASE WHEN regexp_full_match(q3, '[0-9]+:[0-5][0-9]\.[0-9]{3}')
  THEN CAST(CAST(split_part(q3, ':', 1) AS BIGINT) * 60000 + CAST(split_part(split_part(q3, ':', 2), '.', 1) AS INT) * 1000
            + CAST(split_part(q3, '.', 2) AS INT) AS INT) END AS q3_ms
  FROM (SELECT DISTINCT ON (qualifyId) * FROM qualifying) x)
SELECT qualifyId AS qualify_id, raceId AS race_id, driverId AS driver_id, q1_ms, q2_ms, q3_ms,
       least(q1_ms, q2_ms, q3_ms) AS best_ms,
       CASE WHEN q1_ms = least(q1_ms, q2_ms, q3_ms) THEN 1
            WHEN q2_ms = least(q1_ms, q2_ms, q3_ms) THEN 2
            WHEN q3_ms = least(q1_ms, q2_ms, q3_ms) THEN 3 END AS best_session
FROM q

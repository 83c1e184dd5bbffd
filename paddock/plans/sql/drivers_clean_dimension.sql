WITH c AS (
  SELECT driverId, CASE WHEN regexp_replace(driverRef, '^\s+|\s+$', '', 'g') IN ('', '\N') THEN NULL ELSE regexp_replace(driverRef, '^\s+|\s+$', '', 'g') END AS driver_ref, number, CASE WHEN regexp_replace(code, '^\s+|\s+$', '', 'g') IN ('', '\N') THEN NULL ELSE regexp_replace(code, '^\s+|\s+$', '', 'g') END AS code,
         CASE WHEN regexp_replace(forename, '^\s+|\s+$', '', 'g') IN ('', '\N') THEN NULL ELSE regexp_replace(forename, '^\s+|\s+$', '', 'g') END AS forename, CASE WHEN regexp_replace(surname, '^\s+|\s+$', '', 'g') IN ('', '\N') THEN NULL ELSE regexp_replace(surname, '^\s+|\s+$', '', 'g') END AS surname, CASE WHEN regexp_replace(dob, '^\s+|\s+$', '', 'g') IN ('', '\N') THEN NULL ELSE regexp_replace(dob, '^\s+|\s+$', '', 'g') END AS dob,
         lower(CASE WHEN regexp_replace(nationality, '^\s+|\s+$', '', 'g') IN ('', '\N') THEN NULL ELSE regexp_replace(nationality, '^\s+|\s+$', '', 'g') END) AS nationality
  FROM drivers),
m AS (
  SELECT driverId,
    (SELECT v FROM (SELECT driver_ref AS v, count(*) AS n FROM c c2 WHERE c2.driverId = c.driverId AND driver_ref IS NOT NULL GROUP BY 1) ORDER BY n DESC, v LIMIT 1) AS driver_ref,
    (SELECT v FROM (SELECT number AS v, count(*) AS n FROM c c2 WHERE c2.driverId = c.driverId AND number IS NOT NULL GROUP BY 1) ORDER BY n DESC, v LIMIT 1) AS number,
    (SELECT v FROM (SELECT code AS v, count(*) AS n FROM c c2 WHERE c2.driverId = c.driverId AND code IS NOT NULL GROUP BY 1) ORDER BY n DESC, v LIMIT 1) AS code,
    (SELECT v FROM (SELECT forename AS v, count(*) AS n FROM c c2 WHERE c2.driverId = c.driverId AND forename IS NOT NULL GROUP BY 1) ORDER BY n DESC, v LIMIT 1) AS forename,
    (SELECT v FROM (SELECT surname AS v, count(*) AS n FROM c c2 WHERE c2.driverId = c.driverId AND surname IS NOT NULL GROUP BY 1) ORDER BY n DESC, v LIMIT 1) AS surname,
    (SELECT v FROM (SELECT dob AS v, count(*) AS n FROM c c2 WHERE c2.driverId = c.driverId AND dob IS NOT NULL GROUP BY 1) ORDER BY n DESC, v LIMIT 1) AS dob,
    (SELECT v FROM (SELECT nationality AS v, count(*) AS n FROM c c2 WHERE c2.driverId = c.driverId AND nationality IS NOT NULL GROUP BY 1) ORDER BY n DESC, v LIMIT 1) AS nationality,
    count(*) AS rows_merged
  FROM c GROUP BY driverId)
SELECT driverId AS driver_id, driver_ref, number, code,
       coalesce(forename || ' ' || surname, forename, surname) AS full_name,
       CASE WHEN regexp_full_match(dob, '\d{4}-\d{2}-\d{2}') THEN CAST(try_strptime(dob, '%Y-%m-%d') AS DATE) END AS dob,
       nationality, rows_merged
FROM m

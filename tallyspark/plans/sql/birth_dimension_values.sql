-- Birth-year digit and age as of the snapshot date for each distinct (birth, work_date).
WITH d AS (SELECT DISTINCT birth, work_date FROM cust_snap),
v AS (SELECT birth, work_date,
             CASE WHEN regexp_matches(substring(birth, 1, 8), '^[0-9]{8}$') THEN substring(birth, 1, 8) END AS b
      FROM d)
SELECT birth, work_date,
       CASE WHEN b IS NULL THEN '' ELSE substring(b, 4, 1) END AS years,
       CASE WHEN b IS NULL THEN '' ELSE CAST(
            CAST(substring(work_date, 1, 4) AS INT) - CAST(substring(b, 1, 4) AS INT)
            - CASE WHEN substring(work_date, 5, 4) > substring(b, 5, 4) THEN 0 ELSE 1 END AS VARCHAR) END AS ages
FROM v

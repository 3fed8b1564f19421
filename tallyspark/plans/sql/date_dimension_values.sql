-- Date attributes of each distinct last-activity text; '' when not a valid yyyyMMdd prefix.
WITH d AS (SELECT DISTINCT dttm FROM acct_snap),
v AS (
  SELECT dttm,
         CASE WHEN regexp_matches(substring(dttm, 1, 8), '^[0-9]{8}$')
               AND CAST(substring(dttm, 5, 2) AS INT) BETWEEN 1 AND 12
               AND CAST(substring(dttm, 7, 2) AS INT) BETWEEN 1 AND 31
              THEN substring(dttm, 1, 8) END AS t
  FROM d)
SELECT dttm,
       CASE WHEN t IS NULL THEN '' ELSE substring(t, 1, 4) END AS year,
       CASE WHEN t IS NULL THEN '' WHEN CAST(substring(t, 5, 2) AS INT) > 6 THEN '2' ELSE '1' END AS halfYear,
       CASE WHEN t IS NULL THEN '' ELSE CAST((CAST(substring(t, 5, 2) AS INT) - 1) // 3 + 1 AS VARCHAR) END AS quarter,
       CASE WHEN t IS NULL THEN '' ELSE CAST(CAST(substring(t, 5, 2) AS INT) AS VARCHAR) END AS month,
       CASE WHEN t IS NULL THEN '' ELSE CAST(CAST(substring(t, 7, 2) AS INT) AS VARCHAR) END AS day
FROM v

-- Decade and born-before-1970 flag of each distinct birth date.
WITH d AS (SELECT DISTINCT birth FROM cust_snap),
v AS (SELECT birth, CASE WHEN regexp_matches(substring(birth, 1, 8), '^[0-9]{8}$') THEN substring(birth, 1, 8) END AS b FROM d)
SELECT birth,
       CASE WHEN b IS NULL THEN '' ELSE substring(b, 1, 3) || '0' END AS decade,
       CASE WHEN b IS NULL THEN '' WHEN CAST(substring(b, 1, 4) AS INT) < 1970 THEN '1' ELSE '0' END AS pre1970
FROM v

-- Province, city and county of each distinct area code; '' unless exactly six digits.
WITH d AS (SELECT DISTINCT org FROM cust_snap)
SELECT org,
       CASE WHEN regexp_matches(org, '^[0-9]{6}$') THEN substring(org, 1, 2) ELSE '' END AS province,
       CASE WHEN regexp_matches(org, '^[0-9]{6}$') THEN substring(org, 3, 2) ELSE '' END AS city,
       CASE WHEN regexp_matches(org, '^[0-9]{6}$') THEN substring(org, 5, 2) ELSE '' END AS county
FROM d

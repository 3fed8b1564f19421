-- Code attribute of each distinct sex and marriage code: the text, '' for null.
WITH d AS (SELECT DISTINCT 'sex' AS field, sex AS raw FROM cust_snap
           UNION SELECT DISTINCT 'marriage', marriage FROM cust_snap)
SELECT field, raw, coalesce(raw, '') AS value FROM d

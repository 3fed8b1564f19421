-- Every customer extract row with code, area, birth and date attributes; marriage passes through.
WITH c AS (SELECT * FROM cust_snap)
SELECT tenant, work_date, cust_no, {'value': coalesce(sex, '')} AS sex, {'province': CASE WHEN regexp_matches(org, '^[0-9]{6}$') THEN substring(org, 1, 2) ELSE '' END, 'city': CASE WHEN regexp_matches(org, '^[0-9]{6}$') THEN substring(org, 3, 2) ELSE '' END, 'county': CASE WHEN regexp_matches(org, '^[0-9]{6}$') THEN substring(org, 5, 2) ELSE '' END} AS org, {'years': coalesce(substring(CASE WHEN regexp_matches(substring(birth, 1, 8), '^[0-9]{8}$') THEN substring(birth, 1, 8) END, 4, 1), ''), 'ages': CASE WHEN CASE WHEN regexp_matches(substring(birth, 1, 8), '^[0-9]{8}$') THEN substring(birth, 1, 8) END IS NULL THEN '' ELSE CAST(TRY_CAST(substring(work_date, 1, 4) AS INT) - TRY_CAST(substring(birth, 1, 4) AS INT) - CASE WHEN substring(work_date, 5, 4) > substring(birth, 5, 4) THEN 0 ELSE 1 END AS VARCHAR) END} AS birth, marriage, {'year': coalesce(substring(CASE WHEN regexp_matches(substring(dttm, 1, 8), '^[0-9]{8}$') AND TRY_CAST(substring(dttm, 5, 2) AS INT) BETWEEN 1 AND 12 AND TRY_CAST(substring(dttm, 7, 2) AS INT) BETWEEN 1 AND 31 THEN substring(dttm, 1, 8) END, 1, 4), ''), 'halfYear': CASE WHEN CASE WHEN regexp_matches(substring(dttm, 1, 8), '^[0-9]{8}$') AND TRY_CAST(substring(dttm, 5, 2) AS INT) BETWEEN 1 AND 12 AND TRY_CAST(substring(dttm, 7, 2) AS INT) BETWEEN 1 AND 31 THEN substring(dttm, 1, 8) END IS NULL THEN '' WHEN TRY_CAST(substring(dttm, 5, 2) AS INT) > 6 THEN '2' ELSE '1' END, 'quarter': CASE WHEN CASE WHEN regexp_matches(substring(dttm, 1, 8), '^[0-9]{8}$') AND TRY_CAST(substring(dttm, 5, 2) AS INT) BETWEEN 1 AND 12 AND TRY_CAST(substring(dttm, 7, 2) AS INT) BETWEEN 1 AND 31 THEN substring(dttm, 1, 8) END IS NULL THEN '' ELSE CAST((TRY_CAST(substring(dttm, 5, 2) AS INT) - 1) // 3 + 1 AS VARCHAR) END, 'month': CASE WHEN CASE WHEN regexp_matches(substring(dttm, 1, 8), '^[0-9]{8}$') AND TRY_CAST(substring(dttm, 5, 2) AS INT) BETWEEN 1 AND 12 AND TRY_CAST(substring(dttm, 7, 2) AS INT) BETWEEN 1 AND 31 THEN substring(dttm, 1, 8) END IS NULL THEN '' ELSE CAST(TRY_CAST(substring(dttm, 5, 2) AS INT) AS VARCHAR) END, 'day': CASE WHEN CASE WHEN regexp_matches(substring(dttm, 1, 8), '^[0-9]{8}$') AND TRY_CAST(substring(dttm, 5, 2) AS INT) BETWEEN 1 AND 12 AND TRY_CAST(substring(dttm, 7, 2) AS INT) BETWEEN 1 AND 31 THEN substring(dttm, 1, 8) END IS NULL THEN '' ELSE CAST(TRY_CAST(substring(dttm, 7, 2) AS INT) AS VARCHAR) END} AS data_dttm FROM c

-- Rows per stored snapshot of the three facts.
WITH cur_acct AS (
  SELECT * EXCLUDE (rn) FROM (
    SELECT *, row_number() OVER (PARTITION BY tenant, work_date, acc_no ORDER BY loaded_at DESC) AS rn FROM acct_snap)
  WHERE rn = 1),
acct AS (
  SELECT tenant, CAST(strptime(work_date, '%Y%m%d') AS DATE) AS work_date, acc_no, bal, cust_no AS cust, prd_no,
         {'year': coalesce(substring(CASE WHEN regexp_matches(substring(dttm, 1, 8), '^[0-9]{8}$') AND TRY_CAST(substring(dttm, 5, 2) AS INT) BETWEEN 1 AND 12 AND TRY_CAST(substring(dttm, 7, 2) AS INT) BETWEEN 1 AND 31 THEN substring(dttm, 1, 8) END, 1, 4), ''), 'halfYear': CASE WHEN CASE WHEN regexp_matches(substring(dttm, 1, 8), '^[0-9]{8}$') AND TRY_CAST(substring(dttm, 5, 2) AS INT) BETWEEN 1 AND 12 AND TRY_CAST(substring(dttm, 7, 2) AS INT) BETWEEN 1 AND 31 THEN substring(dttm, 1, 8) END IS NULL THEN '' WHEN TRY_CAST(substring(dttm, 5, 2) AS INT) > 6 THEN '2' ELSE '1' END, 'quarter': CASE WHEN CASE WHEN regexp_matches(substring(dttm, 1, 8), '^[0-9]{8}$') AND TRY_CAST(substring(dttm, 5, 2) AS INT) BETWEEN 1 AND 12 AND TRY_CAST(substring(dttm, 7, 2) AS INT) BETWEEN 1 AND 31 THEN substring(dttm, 1, 8) END IS NULL THEN '' ELSE CAST((TRY_CAST(substring(dttm, 5, 2) AS INT) - 1) // 3 + 1 AS VARCHAR) END, 'month': CASE WHEN CASE WHEN regexp_matches(substring(dttm, 1, 8), '^[0-9]{8}$') AND TRY_CAST(substring(dttm, 5, 2) AS INT) BETWEEN 1 AND 12 AND TRY_CAST(substring(dttm, 7, 2) AS INT) BETWEEN 1 AND 31 THEN substring(dttm, 1, 8) END IS NULL THEN '' ELSE CAST(TRY_CAST(substring(dttm, 5, 2) AS INT) AS VARCHAR) END, 'day': CASE WHEN CASE WHEN regexp_matches(substring(dttm, 1, 8), '^[0-9]{8}$') AND TRY_CAST(substring(dttm, 5, 2) AS INT) BETWEEN 1 AND 12 AND TRY_CAST(substring(dttm, 7, 2) AS INT) BETWEEN 1 AND 31 THEN substring(dttm, 1, 8) END IS NULL THEN '' ELSE CAST(TRY_CAST(substring(dttm, 7, 2) AS INT) AS VARCHAR) END} AS data_dttm
  FROM cur_acct),
cur_prd AS (
  SELECT * EXCLUDE (rn) FROM (
    SELECT *, row_number() OVER (PARTITION BY tenant, work_date, prd_no ORDER BY loaded_at DESC) AS rn FROM prd_snap)
  WHERE rn = 1),
prd AS (
  SELECT tenant, CAST(strptime(work_date, '%Y%m%d') AS DATE) AS work_date, prd_no,
         {'value': coalesce(prd_type, '')} AS prd_type, {'value': coalesce(dh_flag, '')} AS dh_flag,
         {'value': coalesce(duration, '')} AS duration, {'year': coalesce(substring(CASE WHEN regexp_matches(substring(dttm, 1, 8), '^[0-9]{8}$') AND TRY_CAST(substring(dttm, 5, 2) AS INT) BETWEEN 1 AND 12 AND TRY_CAST(substring(dttm, 7, 2) AS INT) BETWEEN 1 AND 31 THEN substring(dttm, 1, 8) END, 1, 4), ''), 'halfYear': CASE WHEN CASE WHEN regexp_matches(substring(dttm, 1, 8), '^[0-9]{8}$') AND TRY_CAST(substring(dttm, 5, 2) AS INT) BETWEEN 1 AND 12 AND TRY_CAST(substring(dttm, 7, 2) AS INT) BETWEEN 1 AND 31 THEN substring(dttm, 1, 8) END IS NULL THEN '' WHEN TRY_CAST(substring(dttm, 5, 2) AS INT) > 6 THEN '2' ELSE '1' END, 'quarter': CASE WHEN CASE WHEN regexp_matches(substring(dttm, 1, 8), '^[0-9]{8}$') AND TRY_CAST(substring(dttm, 5, 2) AS INT) BETWEEN 1 AND 12 AND TRY_CAST(substring(dttm, 7, 2) AS INT) BETWEEN 1 AND 31 THEN substring(dttm, 1, 8) END IS NULL THEN '' ELSE CAST((TRY_CAST(substring(dttm, 5, 2) AS INT) - 1) // 3 + 1 AS VARCHAR) END, 'month': CASE WHEN CASE WHEN regexp_matches(substring(dttm, 1, 8), '^[0-9]{8}$') AND TRY_CAST(substring(dttm, 5, 2) AS INT) BETWEEN 1 AND 12 AND TRY_CAST(substring(dttm, 7, 2) AS INT) BETWEEN 1 AND 31 THEN substring(dttm, 1, 8) END IS NULL THEN '' ELSE CAST(TRY_CAST(substring(dttm, 5, 2) AS INT) AS VARCHAR) END, 'day': CASE WHEN CASE WHEN regexp_matches(substring(dttm, 1, 8), '^[0-9]{8}$') AND TRY_CAST(substring(dttm, 5, 2) AS INT) BETWEEN 1 AND 12 AND TRY_CAST(substring(dttm, 7, 2) AS INT) BETWEEN 1 AND 31 THEN substring(dttm, 1, 8) END IS NULL THEN '' ELSE CAST(TRY_CAST(substring(dttm, 7, 2) AS INT) AS VARCHAR) END} AS data_dttm
  FROM cur_prd),
cur_cust AS (
  SELECT * EXCLUDE (rn) FROM (
    SELECT *, row_number() OVER (PARTITION BY tenant, work_date, cust_no ORDER BY loaded_at DESC) AS rn FROM cust_snap)
  WHERE rn = 1),
cust AS (
  SELECT tenant, CAST(strptime(work_date, '%Y%m%d') AS DATE) AS work_date, cust_no,
         {'value': coalesce(sex, '')} AS sex, {'value': coalesce(org, '')} AS org,
         {'years': coalesce(substring(CASE WHEN regexp_matches(substring(birth, 1, 8), '^[0-9]{8}$') THEN substring(birth, 1, 8) END, 4, 1), ''), 'ages': CASE WHEN CASE WHEN regexp_matches(substring(birth, 1, 8), '^[0-9]{8}$') THEN substring(birth, 1, 8) END IS NULL THEN '' ELSE CAST(TRY_CAST(substring(work_date, 1, 4) AS INT) - TRY_CAST(substring(birth, 1, 4) AS INT) - CASE WHEN substring(work_date, 5, 4) > substring(birth, 5, 4) THEN 0 ELSE 1 END AS VARCHAR) END} AS birth,
         {'value': coalesce(marriage, '')} AS marriage, {'year': coalesce(substring(CASE WHEN regexp_matches(substring(dttm, 1, 8), '^[0-9]{8}$') AND TRY_CAST(substring(dttm, 5, 2) AS INT) BETWEEN 1 AND 12 AND TRY_CAST(substring(dttm, 7, 2) AS INT) BETWEEN 1 AND 31 THEN substring(dttm, 1, 8) END, 1, 4), ''), 'halfYear': CASE WHEN CASE WHEN regexp_matches(substring(dttm, 1, 8), '^[0-9]{8}$') AND TRY_CAST(substring(dttm, 5, 2) AS INT) BETWEEN 1 AND 12 AND TRY_CAST(substring(dttm, 7, 2) AS INT) BETWEEN 1 AND 31 THEN substring(dttm, 1, 8) END IS NULL THEN '' WHEN TRY_CAST(substring(dttm, 5, 2) AS INT) > 6 THEN '2' ELSE '1' END, 'quarter': CASE WHEN CASE WHEN regexp_matches(substring(dttm, 1, 8), '^[0-9]{8}$') AND TRY_CAST(substring(dttm, 5, 2) AS INT) BETWEEN 1 AND 12 AND TRY_CAST(substring(dttm, 7, 2) AS INT) BETWEEN 1 AND 31 THEN substring(dttm, 1, 8) END IS NULL THEN '' ELSE CAST((TRY_CAST(substring(dttm, 5, 2) AS INT) - 1) // 3 + 1 AS VARCHAR) END, 'month': CASE WHEN CASE WHEN regexp_matches(substring(dttm, 1, 8), '^[0-9]{8}$') AND TRY_CAST(substring(dttm, 5, 2) AS INT) BETWEEN 1 AND 12 AND TRY_CAST(substring(dttm, 7, 2) AS INT) BETWEEN 1 AND 31 THEN substring(dttm, 1, 8) END IS NULL THEN '' ELSE CAST(TRY_CAST(substring(dttm, 5, 2) AS INT) AS VARCHAR) END, 'day': CASE WHEN CASE WHEN regexp_matches(substring(dttm, 1, 8), '^[0-9]{8}$') AND TRY_CAST(substring(dttm, 5, 2) AS INT) BETWEEN 1 AND 12 AND TRY_CAST(substring(dttm, 7, 2) AS INT) BETWEEN 1 AND 31 THEN substring(dttm, 1, 8) END IS NULL THEN '' ELSE CAST(TRY_CAST(substring(dttm, 7, 2) AS INT) AS VARCHAR) END} AS data_dttm
  FROM cur_cust)
SELECT 'f_dept_acc' AS fact, tenant, work_date, count(*) AS rows FROM acct GROUP BY ALL
UNION ALL SELECT 'f_cust_info', tenant, work_date, count(*) FROM cust GROUP BY ALL
UNION ALL SELECT 'f_dept_prd', tenant, work_date, count(*) FROM prd GROUP BY ALL

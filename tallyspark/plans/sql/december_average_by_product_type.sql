-- Tenant 0101: December 2024 average of daily positive totals by product type.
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
wide AS (
  SELECT a.*, p.prd_type, p.dh_flag, p.duration FROM acct a
  LEFT JOIN prd p ON a.tenant = p.tenant AND a.work_date = p.work_date AND a.prd_no = p.prd_no),
daily AS (
  SELECT tenant, work_date, prd_type.value AS prd_type_value, sum(bal) AS bal FROM wide WHERE bal > 0 AND tenant = '0101' GROUP BY ALL)
SELECT tenant, 'x-x-month=12-x-year=2024' AS period, prd_type_value, avg(bal) AS bal FROM daily WHERE month(work_date) = 12 AND year(work_date) = 2024 GROUP BY ALL

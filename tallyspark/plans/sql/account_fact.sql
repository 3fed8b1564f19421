-- Account fact: current rows with date attributes of the last activity.
WITH cur_acct AS (
  SELECT * EXCLUDE (rn) FROM (
    SELECT *, row_number() OVER (PARTITION BY tenant, work_date, acc_no ORDER BY loaded_at DESC) AS rn FROM acct_snap)
  WHERE rn = 1),
acct AS (
  SELECT tenant, CAST(strptime(work_date, '%Y%m%d') AS DATE) AS work_date, acc_no, bal, cust_no AS cust, prd_no,
         {'year': coalesce(substring(CASE WHEN regexp_matches(substring(dttm, 1, 8), '^[0-9]{8}$') AND TRY_CAST(substring(dttm, 5, 2) AS INT) BETWEEN 1 AND 12 AND TRY_CAST(substring(dttm, 7, 2) AS INT) BETWEEN 1 AND 31 THEN substring(dttm, 1, 8) END, 1, 4), ''), 'halfYear': CASE WHEN CASE WHEN regexp_matches(substring(dttm, 1, 8), '^[0-9]{8}$') AND TRY_CAST(substring(dttm, 5, 2) AS INT) BETWEEN 1 AND 12 AND TRY_CAST(substring(dttm, 7, 2) AS INT) BETWEEN 1 AND 31 THEN substring(dttm, 1, 8) END IS NULL THEN '' WHEN TRY_CAST(substring(dttm, 5, 2) AS INT) > 6 THEN '2' ELSE '1' END, 'quarter': CASE WHEN CASE WHEN regexp_matches(substring(dttm, 1, 8), '^[0-9]{8}$') AND TRY_CAST(substring(dttm, 5, 2) AS INT) BETWEEN 1 AND 12 AND TRY_CAST(substring(dttm, 7, 2) AS INT) BETWEEN 1 AND 31 THEN substring(dttm, 1, 8) END IS NULL THEN '' ELSE CAST((TRY_CAST(substring(dttm, 5, 2) AS INT) - 1) // 3 + 1 AS VARCHAR) END, 'month': CASE WHEN CASE WHEN regexp_matches(substring(dttm, 1, 8), '^[0-9]{8}$') AND TRY_CAST(substring(dttm, 5, 2) AS INT) BETWEEN 1 AND 12 AND TRY_CAST(substring(dttm, 7, 2) AS INT) BETWEEN 1 AND 31 THEN substring(dttm, 1, 8) END IS NULL THEN '' ELSE CAST(TRY_CAST(substring(dttm, 5, 2) AS INT) AS VARCHAR) END, 'day': CASE WHEN CASE WHEN regexp_matches(substring(dttm, 1, 8), '^[0-9]{8}$') AND TRY_CAST(substring(dttm, 5, 2) AS INT) BETWEEN 1 AND 12 AND TRY_CAST(substring(dttm, 7, 2) AS INT) BETWEEN 1 AND 31 THEN substring(dttm, 1, 8) END IS NULL THEN '' ELSE CAST(TRY_CAST(substring(dttm, 7, 2) AS INT) AS VARCHAR) END} AS data_dttm
  FROM cur_acct)
SELECT * FROM acct

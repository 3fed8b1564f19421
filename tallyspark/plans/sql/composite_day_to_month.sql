-- Each sex group's 2024-12-31 balance over its December 2024 average daily balance.
WITH cur_acct AS (
  SELECT * EXCLUDE (rn) FROM (
    SELECT *, row_number() OVER (PARTITION BY tenant, work_date, acc_no ORDER BY loaded_at DESC) AS rn FROM acct_snap)
  WHERE rn = 1),
acct AS (
  SELECT tenant, CAST(strptime(work_date, '%Y%m%d') AS DATE) AS work_date, acc_no, bal, cust_no AS cust, prd_no,
         {'year': coalesce(substring(CASE WHEN regexp_matches(substring(dttm, 1, 8), '^[0-9]{8}$') AND TRY_CAST(substring(dttm, 5, 2) AS INT) BETWEEN 1 AND 12 AND TRY_CAST(substring(dttm, 7, 2) AS INT) BETWEEN 1 AND 31 THEN substring(dttm, 1, 8) END, 1, 4), ''), 'halfYear': CASE WHEN CASE WHEN regexp_matches(substring(dttm, 1, 8), '^[0-9]{8}$') AND TRY_CAST(substring(dttm, 5, 2) AS INT) BETWEEN 1 AND 12 AND TRY_CAST(substring(dttm, 7, 2) AS INT) BETWEEN 1 AND 31 THEN substring(dttm, 1, 8) END IS NULL THEN '' WHEN TRY_CAST(substring(dttm, 5, 2) AS INT) > 6 THEN '2' ELSE '1' END, 'quarter': CASE WHEN CASE WHEN regexp_matches(substring(dttm, 1, 8), '^[0-9]{8}$') AND TRY_CAST(substring(dttm, 5, 2) AS INT) BETWEEN 1 AND 12 AND TRY_CAST(substring(dttm, 7, 2) AS INT) BETWEEN 1 AND 31 THEN substring(dttm, 1, 8) END IS NULL THEN '' ELSE CAST((TRY_CAST(substring(dttm, 5, 2) AS INT) - 1) // 3 + 1 AS VARCHAR) END, 'month': CASE WHEN CASE WHEN regexp_matches(substring(dttm, 1, 8), '^[0-9]{8}$') AND TRY_CAST(substring(dttm, 5, 2) AS INT) BETWEEN 1 AND 12 AND TRY_CAST(substring(dttm, 7, 2) AS INT) BETWEEN 1 AND 31 THEN substring(dttm, 1, 8) END IS NULL THEN '' ELSE CAST(TRY_CAST(substring(dttm, 5, 2) AS INT) AS VARCHAR) END, 'day': CASE WHEN CASE WHEN regexp_matches(substring(dttm, 1, 8), '^[0-9]{8}$') AND TRY_CAST(substring(dttm, 5, 2) AS INT) BETWEEN 1 AND 12 AND TRY_CAST(substring(dttm, 7, 2) AS INT) BETWEEN 1 AND 31 THEN substring(dttm, 1, 8) END IS NULL THEN '' ELSE CAST(TRY_CAST(substring(dttm, 7, 2) AS INT) AS VARCHAR) END} AS data_dttm
  FROM cur_acct),
cur_cust AS (
  SELECT * EXCLUDE (rn) FROM (
    SELECT *, row_number() OVER (PARTITION BY tenant, work_date, cust_no ORDER BY loaded_at DESC) AS rn FROM cust_snap)
  WHERE rn = 1),
cust AS (
  SELECT tenant, CAST(strptime(work_date, '%Y%m%d') AS DATE) AS work_date, cust_no,
         {'value': coalesce(sex, '')} AS sex, {'value': coalesce(org, '')} AS org,
         {'years': coalesce(substring(CASE WHEN regexp_matches(substring(birth, 1, 8), '^[0-9]{8}$') THEN substring(birth, 1, 8) END, 4, 1), ''), 'ages': CASE WHEN CASE WHEN regexp_matches(substring(birth, 1, 8), '^[0-9]{8}$') THEN substring(birth, 1, 8) END IS NULL THEN '' ELSE CAST(TRY_CAST(substring(work_date, 1, 4) AS INT) - TRY_CAST(substring(birth, 1, 4) AS INT) - CASE WHEN substring(work_date, 5, 4) > substring(birth, 5, 4) THEN 0 ELSE 1 END AS VARCHAR) END} AS birth,
         {'value': coalesce(marriage, '')} AS marriage, {'year': coalesce(substring(CASE WHEN regexp_matches(substring(dttm, 1, 8), '^[0-9]{8}$') AND TRY_CAST(substring(dttm, 5, 2) AS INT) BETWEEN 1 AND 12 AND TRY_CAST(substring(dttm, 7, 2) AS INT) BETWEEN 1 AND 31 THEN substring(dttm, 1, 8) END, 1, 4), ''), 'halfYear': CASE WHEN CASE WHEN regexp_matches(substring(dttm, 1, 8), '^[0-9]{8}$') AND TRY_CAST(substring(dttm, 5, 2) AS INT) BETWEEN 1 AND 12 AND TRY_CAST(substring(dttm, 7, 2) AS INT) BETWEEN 1 AND 31 THEN substring(dttm, 1, 8) END IS NULL THEN '' WHEN TRY_CAST(substring(dttm, 5, 2) AS INT) > 6 THEN '2' ELSE '1' END, 'quarter': CASE WHEN CASE WHEN regexp_matches(substring(dttm, 1, 8), '^[0-9]{8}$') AND TRY_CAST(substring(dttm, 5, 2) AS INT) BETWEEN 1 AND 12 AND TRY_CAST(substring(dttm, 7, 2) AS INT) BETWEEN 1 AND 31 THEN substring(dttm, 1, 8) END IS NULL THEN '' ELSE CAST((TRY_CAST(substring(dttm, 5, 2) AS INT) - 1) // 3 + 1 AS VARCHAR) END, 'month': CASE WHEN CASE WHEN regexp_matches(substring(dttm, 1, 8), '^[0-9]{8}$') AND TRY_CAST(substring(dttm, 5, 2) AS INT) BETWEEN 1 AND 12 AND TRY_CAST(substring(dttm, 7, 2) AS INT) BETWEEN 1 AND 31 THEN substring(dttm, 1, 8) END IS NULL THEN '' ELSE CAST(TRY_CAST(substring(dttm, 5, 2) AS INT) AS VARCHAR) END, 'day': CASE WHEN CASE WHEN regexp_matches(substring(dttm, 1, 8), '^[0-9]{8}$') AND TRY_CAST(substring(dttm, 5, 2) AS INT) BETWEEN 1 AND 12 AND TRY_CAST(substring(dttm, 7, 2) AS INT) BETWEEN 1 AND 31 THEN substring(dttm, 1, 8) END IS NULL THEN '' ELSE CAST(TRY_CAST(substring(dttm, 7, 2) AS INT) AS VARCHAR) END} AS data_dttm
  FROM cur_cust),
wide AS (
  SELECT a.*, c.sex, c.org, c.birth, c.marriage FROM acct a
  LEFT JOIN cust c ON a.tenant = c.tenant AND a.work_date = c.work_date AND a.cust = c.cust_no),
daily AS (
  SELECT tenant, work_date, sex.value AS sex_value, sum(bal) AS bal FROM wide GROUP BY ALL),
m_day AS (SELECT tenant, sex_value, bal FROM daily WHERE work_date = DATE '2024-12-31'),
m_month AS (SELECT tenant, sex_value, avg(bal) AS bal FROM daily WHERE year(work_date) = 2024 AND month(work_date) = 12 GROUP BY ALL)
SELECT d.tenant, d.sex_value, d.bal AS day_bal, m.bal AS month_avg_bal, CASE WHEN m.bal = 0 THEN NULL ELSE d.bal / m.bal END AS ratio
FROM m_day d JOIN m_month m ON d.tenant = m.tenant AND d.sex_value = m.sex_value

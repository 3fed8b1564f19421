-- Accounts, dormant accounts (no activity for more than 180 days) and their balance per tenant and date.
WITH cur AS (
  SELECT * EXCLUDE (rn) FROM (
    SELECT *, row_number() OVER (PARTITION BY tenant, work_date, acc_no ORDER BY loaded_at DESC) AS rn FROM acct_snap)
  WHERE rn = 1),
a AS (
  SELECT tenant, CAST(strptime(work_date, '%Y%m%d') AS DATE) AS work_date, bal,
         CASE WHEN regexp_matches(substring(dttm, 1, 8), '^[0-9]{8}$')
               AND TRY_CAST(substring(dttm, 5, 2) AS INT) BETWEEN 1 AND 12
               AND TRY_CAST(substring(dttm, 7, 2) AS INT) BETWEEN 1 AND 31
              THEN TRY_CAST(try_strptime(substring(dttm, 1, 8), '%Y%m%d') AS DATE) END AS activity
  FROM cur)
SELECT tenant, work_date, count(*) AS accounts,
       count(*) FILTER (WHERE date_diff('day', activity, work_date) > 180) AS dormant,
       sum(bal) FILTER (WHERE date_diff('day', activity, work_date) > 180) AS dormant_bal,
       count(*) FILTER (WHERE activity IS NULL) AS unknown_activity
FROM a GROUP BY ALL

WITH landed AS (
  SELECT tenant, work_date, CAST(loaded_at AS DATE) AS run_date FROM acct_snap
  UNION
  SELECT tenant, work_date, CAST(loaded_at AS DATE) FROM prd_snap
),
accounts AS (
  SELECT l.run_date, a.*
  FROM landed l JOIN acct_snap a ON a.tenant = l.tenant AND a.work_date = l.work_date AND CAST(a.loaded_at AS DATE) <= l.run_date
  QUALIFY row_number() OVER (PARTITION BY l.run_date, a.tenant, a.work_date, a.acc_no ORDER BY a.loaded_at DESC) = 1
),
products AS (
  SELECT l.run_date, p.*
  FROM landed l JOIN prd_snap p ON p.tenant = l.tenant AND p.work_date = l.work_date AND CAST(p.loaded_at AS DATE) <= l.run_date
  QUALIFY row_number() OVER (PARTITION BY l.run_date, p.tenant, p.work_date, p.prd_no ORDER BY p.loaded_at DESC) = 1
)
SELECT
  a.run_date,
  a.tenant,
  CAST(strptime(a.work_date, '%Y%m%d') AS DATE) AS work_date,
  CASE WHEN p.prd_no IS NOT NULL THEN coalesce(p.prd_type, '') END AS prd_type_value,
  sum(a.bal) AS bal
FROM accounts a
LEFT JOIN products p ON p.run_date = a.run_date AND p.tenant = a.tenant AND p.work_date = a.work_date AND p.prd_no = a.prd_no
WHERE a.bal > 0
GROUP BY ALL

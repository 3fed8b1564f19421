-- Accounts held, opened and closed per tenant and snapshot date, against the previous snapshot.
WITH k AS (SELECT DISTINCT tenant, work_date, acc_no FROM acct_snap),
d AS (SELECT tenant, work_date, dense_rank() OVER (PARTITION BY tenant ORDER BY work_date) AS idx
      FROM (SELECT DISTINCT tenant, work_date FROM k)),
ki AS (SELECT k.tenant, k.acc_no, d.idx FROM k JOIN d ON k.tenant = d.tenant AND k.work_date = d.work_date),
cnt AS (SELECT tenant, idx, count(*) AS accounts FROM ki GROUP BY ALL),
opened AS (SELECT c.tenant, c.idx, count(*) AS n FROM ki c
           WHERE NOT EXISTS (SELECT 1 FROM ki p WHERE p.tenant = c.tenant AND p.acc_no = c.acc_no AND p.idx = c.idx - 1)
           GROUP BY ALL),
closed AS (SELECT p.tenant, p.idx + 1 AS idx, count(*) AS n FROM ki p
           WHERE NOT EXISTS (SELECT 1 FROM ki c WHERE c.tenant = p.tenant AND c.acc_no = p.acc_no AND c.idx = p.idx + 1)
           GROUP BY ALL)
SELECT d.tenant, CAST(strptime(d.work_date, '%Y%m%d') AS DATE) AS work_date, cnt.accounts,
       CASE WHEN d.idx = 1 THEN NULL ELSE coalesce(o.n, 0) END AS opened,
       CASE WHEN d.idx = 1 THEN NULL ELSE coalesce(cl.n, 0) END AS closed
FROM d JOIN cnt ON d.tenant = cnt.tenant AND d.idx = cnt.idx
LEFT JOIN opened o ON d.tenant = o.tenant AND d.idx = o.idx
LEFT JOIN closed cl ON d.tenant = cl.tenant AND d.idx = cl.idx

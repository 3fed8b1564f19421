-- Versions of customers' attributes: runs of snapshots in which none of them changes.
WITH cur AS (
  SELECT tenant, cust_no, CAST(strptime(work_date, '%Y%m%d') AS DATE) AS day, {'a': sex, 'b': org, 'c': birth, 'd': marriage} AS now
  FROM cust_snap QUALIFY row_number() OVER (PARTITION BY tenant, work_date, cust_no ORDER BY loaded_at DESC) = 1),
marked AS (
  SELECT *, row_number() OVER (PARTITION BY tenant, cust_no ORDER BY day) - row_number() OVER (PARTITION BY tenant, cust_no, now ORDER BY day) AS run
  FROM cur)
SELECT tenant, cust_no, min(day) AS valid_from, max(day) AS valid_to, now.a AS sex, now.b AS org, now.c AS birth, now.d AS marriage, count(*) AS snapshots
FROM marked GROUP BY tenant, cust_no, now, run

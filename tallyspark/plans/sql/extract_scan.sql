-- Tenant 0101's staged account extract of 20241215 as landed.
WITH x AS (SELECT * FROM acct_snap)
SELECT * FROM x WHERE tenant = '0101' AND work_date = '20241215'

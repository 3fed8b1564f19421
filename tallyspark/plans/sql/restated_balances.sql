-- Account-dates loaded more than once: first and last load with their balances.
WITH h AS (
  SELECT tenant, work_date, acc_no, min(loaded_at) AS first_loaded_at, max(loaded_at) AS last_loaded_at,
         arg_min_null(bal, loaded_at) AS old_bal, arg_max_null(bal, loaded_at) AS new_bal
  FROM acct_snap GROUP BY ALL)
SELECT tenant, CAST(strptime(work_date, '%Y%m%d') AS DATE) AS work_date, acc_no, first_loaded_at, last_loaded_at, old_bal, new_bal FROM h WHERE first_loaded_at < last_loaded_at

-- Product extract with declared types: integer flags only from sign-and-digit text.
SELECT prd_no, prd_type,
       CASE WHEN regexp_matches(dh_flag, '^[+-]?[0-9]+$') THEN TRY_CAST(dh_flag AS INTEGER) END AS dh_flag,
       CASE WHEN regexp_matches(duration, '^[+-]?[0-9]+$') THEN TRY_CAST(duration AS INTEGER) END AS duration,
       dttm AS data_dttm, tenant, work_date, loaded_at
FROM prd_snap

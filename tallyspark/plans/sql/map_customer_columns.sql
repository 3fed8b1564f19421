-- Customer extract columns by position; org feeds two fields, risk_level has no source.
SELECT cust_no, sex, org, org AS org_area, birth, marriage, dttm AS data_dttm,
       CAST(NULL AS VARCHAR) AS risk_level, tenant, work_date
FROM cust_snap

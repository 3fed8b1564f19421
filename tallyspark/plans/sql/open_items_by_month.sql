-- Unsettled shipment lines carried forward, per month from 202410 to 202412.
WITH f AS (
  SELECT path, header, split_part(path, '/', 1) AS ledger,
         string_split(path, '/')[-2] AS supplier, split_part(path, '/', 2) AS folder,
         string_split(path, '/')[-1] AS file_name
  FROM ledger_files),
rf AS (
  SELECT *, list_position(list_transform(header, lambda h: coalesce(regexp_matches(h, '订单号|订单编号'), false)), true) AS key_position
  FROM f
  WHERE regexp_extract(file_name, '\.([^.]*)$', 1) IN ('csv', 'xls', 'xlsx')
    AND strpos(split_part(file_name, '.', 1), '~') = 0
    AND NOT list_has_any(string_split(file_name, '.'), ['no-settle', 'no-send', 'with-sender'])),
kl AS (
  SELECT l.path AS source_file, l.line_no AS source_row, l.cells, rf.header, rf.ledger, rf.supplier, rf.folder, rf.file_name,
         rf.key_position, l.cells[rf.key_position] AS raw_key,
         nullif(regexp_replace(split_part(split_part(l.cells[rf.key_position], '.', 1), '-', 1), '^[\s\p{Z}]+|[\s\p{Z}]+$', '', 'g'), '') AS order_key
  FROM ledger_lines l JOIN rf ON l.path = rf.path),
ship AS (SELECT * FROM kl WHERE ledger = 'ship' AND key_position IS NOT NULL),
s AS (SELECT DISTINCT order_key, folder AS month FROM kl WHERE ledger = 'settle' AND key_position IS NOT NULL AND order_key IS NOT NULL),
sm AS (SELECT *, substring(regexp_replace(file_name, '[^0-9]', '', 'g'), 1, 6) AS month FROM ship),
p AS (SELECT unnest(['202410', '202411', '202412']) AS period)
SELECT p.period, sm.source_file, sm.source_row, sm.order_key FROM sm JOIN p ON sm.month <= p.period
WHERE sm.order_key IS NULL OR NOT EXISTS (SELECT 1 FROM s WHERE s.order_key = sm.order_key AND s.month >= sm.month AND s.month <= p.period)

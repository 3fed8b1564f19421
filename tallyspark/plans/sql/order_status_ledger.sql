-- One status row per order key across the three ledgers.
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
x AS (SELECT * FROM kl WHERE key_position IS NOT NULL AND order_key IS NOT NULL AND ledger IN ('ship', 'settle', 'claims')),
g AS (SELECT order_key, count(*) FILTER (WHERE ledger = 'ship') AS ship_lines, count(*) FILTER (WHERE ledger = 'settle') AS settle_lines,
             count(*) FILTER (WHERE ledger = 'claims') AS claim_lines,
             arg_min(supplier, (source_file, source_row)) FILTER (WHERE ledger = 'ship') AS supplier FROM x GROUP BY order_key)
SELECT order_key, ship_lines, settle_lines, claim_lines, supplier,
  CASE WHEN ship_lines > 0 AND settle_lines > 0 THEN 'settled' WHEN ship_lines > 0 THEN 'unsettled' WHEN settle_lines > 0 THEN 'unshipped' ELSE 'claim_only' END AS status FROM g

-- Payable claims per supplier.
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
claims AS (SELECT *, CASE WHEN regexp_matches(regexp_replace(cells[nullif(list_position(header, '退款金额'), 0)], '^[\s\p{Z}]+|[\s\p{Z}]+$', '', 'g'), '^[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?$') THEN TRY_CAST(regexp_replace(cells[nullif(list_position(header, '退款金额'), 0)], '^[\s\p{Z}]+|[\s\p{Z}]+$', '', 'g') AS DOUBLE) END AS refund, CASE WHEN regexp_matches(regexp_replace(cells[nullif(list_position(header, '赔款金额'), 0)], '^[\s\p{Z}]+|[\s\p{Z}]+$', '', 'g'), '^[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?$') THEN TRY_CAST(regexp_replace(cells[nullif(list_position(header, '赔款金额'), 0)], '^[\s\p{Z}]+|[\s\p{Z}]+$', '', 'g') AS DOUBLE) END AS compensation FROM kl WHERE ledger = 'claims'),
payable AS (SELECT * FROM claims WHERE refund > 0 OR compensation > 0),
first AS (SELECT order_key, arg_min(supplier, (source_file, source_row)) AS supplier FROM ship WHERE order_key IS NOT NULL GROUP BY order_key),
cws AS (SELECT p.*, f.supplier AS shipper FROM payable p LEFT JOIN first f ON p.order_key = f.order_key)
SELECT shipper AS supplier, count(*) AS claims, coalesce(sum(refund), 0) AS refund, coalesce(sum(compensation), 0) AS compensation FROM cws GROUP BY shipper

-- Days between an order's first shipment and its first settlement.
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
settle AS (SELECT * FROM kl WHERE ledger = 'settle' AND key_position IS NOT NULL),
first AS (SELECT order_key, arg_min(supplier, (source_file, source_row)) AS supplier FROM ship WHERE order_key IS NOT NULL GROUP BY order_key),
shipped AS (SELECT order_key, min(CAST(try_strptime(nullif(regexp_extract(regexp_replace(cells[nullif(list_position(header, '发货时间'), 0)], '^[\s\p{Z}]+', ''), '^[0-9]{4}-[0-9]{2}-[0-9]{2}'), ''), '%Y-%m-%d') AS DATE)) AS day FROM ship GROUP BY order_key),
settled AS (SELECT order_key, min(CAST(try_strptime(nullif(regexp_extract(regexp_replace(cells[nullif(list_position(header, '结算时间'), 0)], '^[\s\p{Z}]+', ''), '^[0-9]{4}-[0-9]{2}-[0-9]{2}'), ''), '%Y-%m-%d') AS DATE)) AS day FROM settle GROUP BY order_key),
delays AS (SELECT f.supplier, b.day - a.day AS days FROM shipped a JOIN settled b USING (order_key) JOIN first f USING (order_key) WHERE a.day IS NOT NULL AND b.day IS NOT NULL)
SELECT supplier, count(*) AS orders, avg(days) AS avg_days, median(days) AS median_days, max(days) AS max_days FROM delays GROUP BY supplier

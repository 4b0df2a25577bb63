-- Current lines of non-cancelled orders with product code, name and unit cost.
WITH
lines AS (SELECT DISTINCT seq, rec FROM order_line_records),
orders AS (SELECT DISTINCT seq, rec FROM order_records),
products AS (SELECT DISTINCT seq, rec FROM product_records),
order_state AS (
  SELECT json_extract(rec, '$.id')::BIGINT AS id,
         CASE WHEN json_type(rec, '$.state') = 'VARCHAR' THEN json_extract_string(rec, '$.state') END AS state
  FROM orders
  QUALIFY row_number() OVER (PARTITION BY json_extract(rec, '$.id')::BIGINT ORDER BY seq DESC) = 1
),
raw AS (
  SELECT seq, json_extract(rec, '$.id')::BIGINT AS src_id,
         json_extract(rec, '$.order_id') AS o, json_extract(rec, '$.product_id') AS p,
         json_extract(rec, '$.product_uom_qty') AS q, json_extract(rec, '$.price_unit') AS pu,
         json_extract(rec, '$.price_subtotal') AS ps, json_extract(rec, '$.write_date') AS wd
  FROM lines
),
flags AS (
  SELECT *,
    (o IS NULL OR o::VARCHAR IN ('null','false','0','""','[]','{}')) AS o_falsy,
    (p IS NULL OR p::VARCHAR IN ('null','false','0','""','[]','{}')) AS p_falsy
  FROM raw
),
kept AS (
  SELECT f.* FROM flags f
  LEFT JOIN order_state s
    ON s.id = CASE WHEN f.o_falsy THEN 0 ELSE json_extract(f.o, '$[0]')::BIGINT END
  WHERE s.state IS NULL OR s.state <> 'cancel'
),
winners AS (
  SELECT * FROM kept QUALIFY row_number() OVER (PARTITION BY src_id ORDER BY seq DESC) = 1
),
typed AS (
  SELECT src_id,
    CASE WHEN o_falsy THEN 0 ELSE json_extract(o, '$[0]')::BIGINT END AS order_id,
    CASE WHEN o_falsy THEN '' ELSE coalesce(json_extract_string(o, '$[1]'), '') END AS order_name,
    CASE WHEN p_falsy THEN 0 ELSE json_extract(p, '$[0]')::BIGINT END AS product_id,
    CASE WHEN p_falsy THEN '' ELSE coalesce(json_extract_string(p, '$[1]'), '') END AS label,
    CASE WHEN q IS NULL OR q::VARCHAR IN ('null','false','""') THEN 0.0
         ELSE trim(q::VARCHAR, '"')::DOUBLE END AS qty,
    CASE WHEN pu IS NULL OR pu::VARCHAR IN ('null','false','""') THEN 0.0
         ELSE trim(pu::VARCHAR, '"')::DOUBLE END AS price_unit,
    CASE WHEN ps IS NULL OR ps::VARCHAR IN ('null','false','""') THEN 0.0
         ELSE trim(ps::VARCHAR, '"')::DOUBLE END AS price_subtotal,
    CASE WHEN wd IS NULL OR wd::VARCHAR IN ('null','false','""') THEN ''
         ELSE json_extract_string(wd, '$') END AS src_write_date
  FROM winners
),
costs AS (
  SELECT json_extract(rec, '$.id')::BIGINT AS product_id,
    CASE WHEN json_extract(rec, '$.standard_price') IS NULL
           OR json_extract(rec, '$.standard_price')::VARCHAR IN ('null','false','0','""') THEN 0.0
         ELSE trim(json_extract(rec, '$.standard_price')::VARCHAR, '"')::DOUBLE END AS cost
  FROM products
  QUALIFY row_number() OVER (PARTITION BY json_extract(rec, '$.id')::BIGINT ORDER BY seq DESC) = 1
),
-- Python's str.strip() white space: tab to carriage return, 0x1C-0x1F, space, 0x85,
-- 0xA0, 0x1680, 0x2000-0x200A, 0x2028, 0x2029, 0x202F, 0x205F, 0x3000.
ws AS (
  SELECT chr(9) || chr(10) || chr(11) || chr(12) || chr(13) || chr(28) || chr(29) || chr(30)
      || chr(31) || chr(32) || chr(133) || chr(160) || chr(5760) || chr(8192) || chr(8193)
      || chr(8194) || chr(8195) || chr(8196) || chr(8197) || chr(8198) || chr(8199)
      || chr(8200) || chr(8201) || chr(8202) || chr(8232) || chr(8233) || chr(8239)
      || chr(8287) || chr(12288) AS chars
)
SELECT t.src_id, t.order_id, t.order_name, t.product_id,
  CASE WHEN starts_with(t.label, '[') AND strpos(t.label, ']') > 0
       THEN trim(substr(t.label, strpos(t.label, ']') + 1), (SELECT chars FROM ws))
       ELSE t.label END AS product_name,
  CASE WHEN starts_with(t.label, '[') AND strpos(t.label, ']') > 0
       THEN trim(substr(t.label, 2, strpos(t.label, ']') - 2), (SELECT chars FROM ws))
       ELSE '' END AS product_code,
  t.qty, t.price_unit, coalesce(c.cost, 0.0) AS cost, t.price_subtotal, t.src_write_date
FROM typed t
LEFT JOIN costs c ON c.product_id = t.product_id

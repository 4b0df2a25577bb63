-- One unit cost per product from its highest-seq record; falsy price is 0.0.
WITH r AS (SELECT DISTINCT seq, rec FROM product_records),
p AS (
  SELECT json_extract(rec, '$.id')::BIGINT AS product_id, seq,
         json_extract(rec, '$.standard_price') AS sp
  FROM r
)
SELECT product_id,
  CASE WHEN sp IS NULL OR sp::VARCHAR IN ('null','false','0','""','[]','{}')
         OR (json_type(sp) IN ('UBIGINT','BIGINT','DOUBLE') AND TRY_CAST(sp::VARCHAR AS DOUBLE) = 0) THEN 0.0
       WHEN json_type(sp) = 'VARCHAR' THEN TRY_CAST(json_extract_string(sp, '$') AS DOUBLE)
       ELSE TRY_CAST(sp::VARCHAR AS DOUBLE) END AS cost
FROM p
QUALIFY row_number() OVER (PARTITION BY product_id ORDER BY seq DESC) = 1

-- amount_tax of every order record as a number; junk text flagged.
WITH r AS (SELECT DISTINCT seq, json_extract(rec, '$.amount_tax') AS a FROM order_records),
k AS (
  SELECT seq, a,
    (a IS NULL OR a::VARCHAR IN ('null','false','""','[]','{}')
      OR (json_type(a) IN ('UBIGINT','BIGINT','DOUBLE') AND TRY_CAST(a::VARCHAR AS DOUBLE) = 0)) AS falsy
  FROM r
)
SELECT seq,
  CASE WHEN falsy THEN 0.0
       WHEN json_type(a) IN ('UBIGINT','BIGINT','DOUBLE') THEN TRY_CAST(a::VARCHAR AS DOUBLE)
       WHEN json_type(a) = 'VARCHAR' THEN TRY_CAST(json_extract_string(a, '$') AS DOUBLE)
  END AS amount_tax,
  NOT falsy AND (json_type(a) NOT IN ('UBIGINT','BIGINT','DOUBLE')
                 AND TRY_CAST(json_extract_string(a, '$') AS DOUBLE) IS NULL) AS error
FROM k

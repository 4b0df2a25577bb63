-- partner_id of every order record as (id, label); (0, '') when empty.
WITH r AS (SELECT DISTINCT seq, json_extract(rec, '$.partner_id') AS p FROM order_records)
SELECT seq,
  CASE WHEN p IS NULL OR p::VARCHAR IN ('null','false','0','""','[]','{}') THEN 0
       ELSE json_extract(p, '$[0]')::BIGINT END AS partner_id,
  CASE WHEN p IS NULL OR p::VARCHAR IN ('null','false','0','""','[]','{}') THEN ''
       ELSE coalesce(json_extract_string(p, '$[1]'), '') END AS partner_name
FROM r

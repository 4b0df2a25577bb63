-- First delivery id of every order record in list order, and the list length.
WITH r AS (SELECT DISTINCT seq, json_extract(rec, '$.picking_ids') AS p FROM order_records)
SELECT seq,
  CASE WHEN p IS NULL OR p::VARCHAR IN ('null','false','0','""','[]','{}') THEN 0
       ELSE json_extract(p, '$[0]')::BIGINT END AS picking_id,
  CASE WHEN json_type(p) = 'ARRAY' THEN json_array_length(p) ELSE 0 END::INTEGER AS n_related
FROM r

-- Per line id: the last-landed seq, its write date text and the number of versions.
WITH r AS (SELECT DISTINCT seq, rec FROM order_line_records),
v AS (
  SELECT json_extract(rec, '$.id')::BIGINT AS src_id, seq,
    CASE WHEN json_extract(rec, '$.write_date') IS NULL
           OR json_extract(rec, '$.write_date')::VARCHAR IN ('null','false','0','""','[]','{}') THEN ''
         ELSE json_extract_string(rec, '$.write_date') END AS write_date
  FROM r
)
SELECT src_id, max(seq) AS seq, arg_max(write_date, seq) AS write_date, count(*) AS versions
FROM v GROUP BY src_id

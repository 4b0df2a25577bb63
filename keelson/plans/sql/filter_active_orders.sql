-- Order records whose state is not exactly the string 'cancel'.
SELECT DISTINCT seq, json_extract(rec, '$.id')::BIGINT AS src_id
FROM order_records
WHERE json_type(rec, '$.state') IS DISTINCT FROM 'VARCHAR'
   OR json_extract_string(rec, '$.state') <> 'cancel'

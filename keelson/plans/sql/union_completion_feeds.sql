-- Inserted completion log rows of both feeds, tagged by trigger name.
SELECT seq,
  CASE feed WHEN 'S3A' THEN 'trg_S3a_AfterInsert' WHEN 'S3B' THEN 'trg_S3b_AfterInsert' END AS trigger_name,
  log_id, order_id
FROM station_logs
WHERE op = 'insert' AND feed IN ('S3A', 'S3B')

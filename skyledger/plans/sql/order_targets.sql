-- Load order and position of rows with a request_id.
SELECT request_id, added_on, received_at, source_file,
  row_number() OVER (ORDER BY added_on NULLS FIRST, request_id, received_at, source_file) AS position
FROM target_request WHERE request_id IS NOT NULL

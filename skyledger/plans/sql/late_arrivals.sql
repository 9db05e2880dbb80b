-- Rows received after a newer version of the same id.
SELECT * FROM (
  SELECT a.request_id, a.source_file, a.received_at, a.added_on,
    (SELECT max(b.added_on) FROM target_request b
     WHERE b.request_id = a.request_id AND b.added_on IS NOT NULL AND b.received_at < a.received_at) AS newer_added_on
  FROM target_request a WHERE a.request_id IS NOT NULL AND a.added_on IS NOT NULL)
WHERE newer_added_on > added_on

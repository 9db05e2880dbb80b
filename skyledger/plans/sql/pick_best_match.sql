-- Nearest cone candidate per target, ties to the lower catalogid.
SELECT request_id, catalogid, distance FROM (
  SELECT *, row_number() OVER (PARTITION BY request_id ORDER BY distance, catalogid) AS rn FROM cone_hits)
WHERE rn = 1

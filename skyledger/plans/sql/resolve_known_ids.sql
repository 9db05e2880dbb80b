-- Targets resolved by a supplied catalogid or a known sky id.
SELECT request_id, catalogid, 'catalogid' AS source FROM loaded WHERE catalogid IS NOT NULL
UNION ALL
SELECT t.request_id, s.catalogid31, 'sky_id' FROM loaded t JOIN stacked s USING (sky_id) WHERE t.catalogid IS NULL

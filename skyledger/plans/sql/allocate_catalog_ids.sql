-- New catalogue entries for targets no phase matched.
SELECT a.request_id, a.catalogid, t.ra, t.dec, 'request_target' AS lead, 31 AS version_id
FROM assigned a JOIN loaded t USING (request_id) WHERE a.added_by_phase = 6

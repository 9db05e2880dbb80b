-- Identity part of rows with a request_id.
SELECT request_id, program, fiber_type, catalogid, sky_id, gaia_dr3_source_id, twomass_pts_key,
  ra, dec, pmra, pmdec, epoch, parallax
FROM target_request WHERE request_id IS NOT NULL

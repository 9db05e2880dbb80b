-- One target per catalogue entry: highest priority, then lowest request_id.
SELECT request_id, catalogid, fiber_type, priority, delta_ra, delta_dec, can_offset, inertial, lambda_eff,
  u_mag, g_mag, r_mag, i_mag, z_mag, gaia_bp_mag, gaia_rp_mag, gaia_g_mag, h_mag, optical_prov
FROM (
  SELECT t.* REPLACE (a.catalogid AS catalogid),
    row_number() OVER (PARTITION BY a.catalogid ORDER BY t.priority DESC, t.request_id) AS rn
  FROM loaded t JOIN assigned a USING (request_id))
WHERE rn = 1

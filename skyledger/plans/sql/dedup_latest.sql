-- Latest raw submission per non-null request_id.
SELECT * EXCLUDE (rn) FROM (
  SELECT *, row_number() OVER (PARTITION BY request_id
    ORDER BY added_on DESC NULLS LAST, received_at DESC, source_file DESC,
      -- remaining ties: the greatest row, column by column (nulls smallest)
      program DESC NULLS LAST, fiber_type DESC NULLS LAST, catalogid DESC NULLS LAST, sky_id DESC NULLS LAST, gaia_dr3_source_id DESC NULLS LAST, twomass_pts_key DESC NULLS LAST, sky_brightness_mode DESC NULLS LAST, ra DESC NULLS LAST, dec DESC NULLS LAST, pmra DESC NULLS LAST, pmdec DESC NULLS LAST, epoch DESC NULLS LAST, parallax DESC NULLS LAST, lambda_eff DESC NULLS LAST, u_mag DESC NULLS LAST, g_mag DESC NULLS LAST, r_mag DESC NULLS LAST, i_mag DESC NULLS LAST, z_mag DESC NULLS LAST, optical_prov DESC NULLS LAST, gaia_bp_mag DESC NULLS LAST, gaia_rp_mag DESC NULLS LAST, gaia_g_mag DESC NULLS LAST, h_mag DESC NULLS LAST, delta_ra DESC NULLS LAST, delta_dec DESC NULLS LAST, can_offset DESC NULLS LAST, inertial DESC NULLS LAST, n_exposures DESC NULLS LAST, priority DESC NULLS LAST, active DESC NULLS LAST, observe_from_mjd DESC NULLS LAST, observe_until_mjd DESC NULLS LAST, observed DESC NULLS LAST) AS rn
  FROM target_request WHERE request_id IS NOT NULL) WHERE rn = 1

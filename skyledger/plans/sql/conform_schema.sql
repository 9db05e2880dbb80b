-- The 36 submission columns of every raw row.
SELECT request_id, program, fiber_type, catalogid, sky_id, gaia_dr3_source_id, twomass_pts_key, sky_brightness_mode, ra, dec, pmra, pmdec, epoch, parallax, lambda_eff, u_mag, g_mag, r_mag, i_mag, z_mag, optical_prov, gaia_bp_mag, gaia_rp_mag, gaia_g_mag, h_mag, delta_ra, delta_dec, can_offset, inertial, n_exposures, priority, active, observe_from_mjd, observe_until_mjd, observed, added_on FROM target_request

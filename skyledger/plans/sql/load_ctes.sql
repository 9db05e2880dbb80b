-- Cleaned submissions, the latest cleaned row per id, and the loaded targets (night 60340).
cleaned AS (
  SELECT * REPLACE (upper(fiber_type) AS fiber_type)
  FROM target_request
  WHERE ra IS NOT NULL AND dec IS NOT NULL AND sky_brightness_mode IS NOT NULL
    AND upper(fiber_type) IN ('APOGEE', 'BOSS')
),
latest AS (
  SELECT * EXCLUDE (rn) FROM (
    SELECT *, row_number() OVER (PARTITION BY request_id
      ORDER BY added_on DESC NULLS LAST, received_at DESC, source_file DESC,
      -- remaining ties: the greatest row, column by column (nulls smallest)
      program DESC NULLS LAST, fiber_type DESC NULLS LAST, catalogid DESC NULLS LAST, sky_id DESC NULLS LAST, gaia_dr3_source_id DESC NULLS LAST, twomass_pts_key DESC NULLS LAST, sky_brightness_mode DESC NULLS LAST, ra DESC NULLS LAST, dec DESC NULLS LAST, pmra DESC NULLS LAST, pmdec DESC NULLS LAST, epoch DESC NULLS LAST, parallax DESC NULLS LAST, lambda_eff DESC NULLS LAST, u_mag DESC NULLS LAST, g_mag DESC NULLS LAST, r_mag DESC NULLS LAST, i_mag DESC NULLS LAST, z_mag DESC NULLS LAST, optical_prov DESC NULLS LAST, gaia_bp_mag DESC NULLS LAST, gaia_rp_mag DESC NULLS LAST, gaia_g_mag DESC NULLS LAST, h_mag DESC NULLS LAST, delta_ra DESC NULLS LAST, delta_dec DESC NULLS LAST, can_offset DESC NULLS LAST, inertial DESC NULLS LAST, n_exposures DESC NULLS LAST, priority DESC NULLS LAST, active DESC NULLS LAST, observe_from_mjd DESC NULLS LAST, observe_until_mjd DESC NULLS LAST, observed DESC NULLS LAST) AS rn
    FROM cleaned WHERE request_id IS NOT NULL) WHERE rn = 1
),
loaded AS (
  SELECT request_id, program, fiber_type, catalogid, sky_id, gaia_dr3_source_id, twomass_pts_key,
    sky_brightness_mode, ra, dec, pmra, pmdec, epoch, parallax, lambda_eff,
    u_mag, g_mag, r_mag, i_mag, z_mag, 'request' AS optical_prov,
    gaia_bp_mag, gaia_rp_mag, gaia_g_mag, h_mag,
    coalesce(delta_ra, 0)::FLOAT AS delta_ra, coalesce(delta_dec, 0)::FLOAT AS delta_dec,
    can_offset, coalesce(inertial, false) AS inertial, n_exposures,
    coalesce(priority, 5)::SMALLINT AS priority, active,
    coalesce(observe_from_mjd, 60340)::INTEGER AS observe_from_mjd, observe_until_mjd,
    coalesce(observed, false) AS observed, added_on
  FROM latest
  WHERE ra >= 0 AND ra < 360 AND dec > -90 AND dec < 90
    AND n_exposures IS NOT NULL AND active IS NOT NULL AND can_offset IS NOT NULL
    AND NOT (u_mag IS NULL AND g_mag IS NULL AND r_mag IS NULL AND i_mag IS NULL AND z_mag IS NULL
             AND gaia_bp_mag IS NULL AND gaia_rp_mag IS NULL AND gaia_g_mag IS NULL AND h_mag IS NULL)
    AND sky_brightness_mode IN ('bright', 'dark', 'either')
)

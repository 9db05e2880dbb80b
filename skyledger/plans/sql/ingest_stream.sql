-- Ledger after ingesting every accepted row: latest metadata, earliest-received identity, load defaults.
, accepted AS (SELECT * REPLACE (upper(fiber_type) AS fiber_type) FROM reasoned WHERE len(reasons) = 0),
meta AS (
  SELECT * EXCLUDE (rn) FROM (SELECT *, row_number() OVER (PARTITION BY request_id
    ORDER BY added_on DESC NULLS LAST, received_at DESC, source_file DESC,
      -- remaining ties: the greatest row, column by column (nulls smallest)
      program DESC NULLS LAST, fiber_type DESC NULLS LAST, catalogid DESC NULLS LAST, sky_id DESC NULLS LAST, gaia_dr3_source_id DESC NULLS LAST, twomass_pts_key DESC NULLS LAST, sky_brightness_mode DESC NULLS LAST, ra DESC NULLS LAST, dec DESC NULLS LAST, pmra DESC NULLS LAST, pmdec DESC NULLS LAST, epoch DESC NULLS LAST, parallax DESC NULLS LAST, lambda_eff DESC NULLS LAST, u_mag DESC NULLS LAST, g_mag DESC NULLS LAST, r_mag DESC NULLS LAST, i_mag DESC NULLS LAST, z_mag DESC NULLS LAST, optical_prov DESC NULLS LAST, gaia_bp_mag DESC NULLS LAST, gaia_rp_mag DESC NULLS LAST, gaia_g_mag DESC NULLS LAST, h_mag DESC NULLS LAST, delta_ra DESC NULLS LAST, delta_dec DESC NULLS LAST, can_offset DESC NULLS LAST, inertial DESC NULLS LAST, n_exposures DESC NULLS LAST, priority DESC NULLS LAST, active DESC NULLS LAST, observe_from_mjd DESC NULLS LAST, observe_until_mjd DESC NULLS LAST, observed DESC NULLS LAST) AS rn FROM accepted) WHERE rn = 1
),
ident AS (
  SELECT * EXCLUDE (rn) FROM (SELECT *, row_number() OVER (PARTITION BY request_id
    ORDER BY received_at, source_file,
      -- remaining ties: the least row, column by column (nulls smallest)
      program ASC NULLS FIRST, fiber_type ASC NULLS FIRST, catalogid ASC NULLS FIRST, sky_id ASC NULLS FIRST, gaia_dr3_source_id ASC NULLS FIRST, twomass_pts_key ASC NULLS FIRST, sky_brightness_mode ASC NULLS FIRST, ra ASC NULLS FIRST, dec ASC NULLS FIRST, pmra ASC NULLS FIRST, pmdec ASC NULLS FIRST, epoch ASC NULLS FIRST, parallax ASC NULLS FIRST, lambda_eff ASC NULLS FIRST, u_mag ASC NULLS FIRST, g_mag ASC NULLS FIRST, r_mag ASC NULLS FIRST, i_mag ASC NULLS FIRST, z_mag ASC NULLS FIRST, optical_prov ASC NULLS FIRST, gaia_bp_mag ASC NULLS FIRST, gaia_rp_mag ASC NULLS FIRST, gaia_g_mag ASC NULLS FIRST, h_mag ASC NULLS FIRST, delta_ra ASC NULLS FIRST, delta_dec ASC NULLS FIRST, can_offset ASC NULLS FIRST, inertial ASC NULLS FIRST, n_exposures ASC NULLS FIRST, priority ASC NULLS FIRST, active ASC NULLS FIRST, observe_from_mjd ASC NULLS FIRST, observe_until_mjd ASC NULLS FIRST, observed ASC NULLS FIRST) AS rn FROM accepted) WHERE rn = 1
)
SELECT i.request_id, i.program, i.fiber_type, i.catalogid, i.sky_id, i.gaia_dr3_source_id, i.twomass_pts_key,
  m.sky_brightness_mode, i.ra, i.dec, i.pmra, i.pmdec, i.epoch, i.parallax, m.lambda_eff,
  m.u_mag, m.g_mag, m.r_mag, m.i_mag, m.z_mag, 'request' AS optical_prov,
  m.gaia_bp_mag, m.gaia_rp_mag, m.gaia_g_mag, m.h_mag,
  coalesce(m.delta_ra, 0)::FLOAT AS delta_ra, coalesce(m.delta_dec, 0)::FLOAT AS delta_dec,
  m.can_offset, coalesce(m.inertial, false) AS inertial, m.n_exposures,
  coalesce(m.priority, 5)::SMALLINT AS priority, m.active,
  coalesce(m.observe_from_mjd, 60340)::INTEGER AS observe_from_mjd, m.observe_until_mjd,
  coalesce(m.observed, false) AS observed, m.added_on
FROM ident i JOIN meta m USING (request_id)

-- Every state of a target's metadata: rows that count when received, compared with the one before.
, moments AS (
  SELECT * EXCLUDE (rn) FROM (SELECT *, row_number() OVER (PARTITION BY request_id, received_at
    ORDER BY added_on DESC NULLS LAST, source_file DESC,
      -- remaining ties: the greatest row, column by column (nulls smallest)
      program DESC NULLS LAST, fiber_type DESC NULLS LAST, catalogid DESC NULLS LAST, sky_id DESC NULLS LAST, gaia_dr3_source_id DESC NULLS LAST, twomass_pts_key DESC NULLS LAST, sky_brightness_mode DESC NULLS LAST, ra DESC NULLS LAST, dec DESC NULLS LAST, pmra DESC NULLS LAST, pmdec DESC NULLS LAST, epoch DESC NULLS LAST, parallax DESC NULLS LAST, lambda_eff DESC NULLS LAST, u_mag DESC NULLS LAST, g_mag DESC NULLS LAST, r_mag DESC NULLS LAST, i_mag DESC NULLS LAST, z_mag DESC NULLS LAST, optical_prov DESC NULLS LAST, gaia_bp_mag DESC NULLS LAST, gaia_rp_mag DESC NULLS LAST, gaia_g_mag DESC NULLS LAST, h_mag DESC NULLS LAST, delta_ra DESC NULLS LAST, delta_dec DESC NULLS LAST, can_offset DESC NULLS LAST, inertial DESC NULLS LAST, n_exposures DESC NULLS LAST, priority DESC NULLS LAST, active DESC NULLS LAST, observe_from_mjd DESC NULLS LAST, observe_until_mjd DESC NULLS LAST, observed DESC NULLS LAST) AS rn FROM reasoned WHERE len(reasons) = 0) WHERE rn = 1
),
in_effect AS (
  SELECT request_id, received_at,
    sky_brightness_mode,
    lambda_eff,
    u_mag,
    g_mag,
    r_mag,
    i_mag,
    z_mag,
    'request' AS optical_prov,
    gaia_bp_mag,
    gaia_rp_mag,
    gaia_g_mag,
    h_mag,
    coalesce(delta_ra, 0)::FLOAT AS delta_ra,
    coalesce(delta_dec, 0)::FLOAT AS delta_dec,
    can_offset,
    coalesce(inertial, false) AS inertial,
    n_exposures,
    coalesce(priority, 5)::SMALLINT AS priority,
    active,
    coalesce(observe_from_mjd, 60340)::INTEGER AS observe_from_mjd,
    observe_until_mjd,
    coalesce(observed, false) AS observed
  FROM moments m WHERE NOT EXISTS (SELECT 1 FROM moments e WHERE e.request_id = m.request_id
    AND e.received_at < m.received_at AND e.added_on > coalesce(m.added_on, DATE '0001-01-01'))
),
compared AS (
  SELECT *, row_number() OVER w AS place, list_filter([
    CASE WHEN sky_brightness_mode IS DISTINCT FROM lag(sky_brightness_mode) OVER w THEN 'sky_brightness_mode' END,
    CASE WHEN lambda_eff IS DISTINCT FROM lag(lambda_eff) OVER w THEN 'lambda_eff' END,
    CASE WHEN u_mag IS DISTINCT FROM lag(u_mag) OVER w THEN 'u_mag' END,
    CASE WHEN g_mag IS DISTINCT FROM lag(g_mag) OVER w THEN 'g_mag' END,
    CASE WHEN r_mag IS DISTINCT FROM lag(r_mag) OVER w THEN 'r_mag' END,
    CASE WHEN i_mag IS DISTINCT FROM lag(i_mag) OVER w THEN 'i_mag' END,
    CASE WHEN z_mag IS DISTINCT FROM lag(z_mag) OVER w THEN 'z_mag' END,
    CASE WHEN optical_prov IS DISTINCT FROM lag(optical_prov) OVER w THEN 'optical_prov' END,
    CASE WHEN gaia_bp_mag IS DISTINCT FROM lag(gaia_bp_mag) OVER w THEN 'gaia_bp_mag' END,
    CASE WHEN gaia_rp_mag IS DISTINCT FROM lag(gaia_rp_mag) OVER w THEN 'gaia_rp_mag' END,
    CASE WHEN gaia_g_mag IS DISTINCT FROM lag(gaia_g_mag) OVER w THEN 'gaia_g_mag' END,
    CASE WHEN h_mag IS DISTINCT FROM lag(h_mag) OVER w THEN 'h_mag' END,
    CASE WHEN delta_ra IS DISTINCT FROM lag(delta_ra) OVER w THEN 'delta_ra' END,
    CASE WHEN delta_dec IS DISTINCT FROM lag(delta_dec) OVER w THEN 'delta_dec' END,
    CASE WHEN can_offset IS DISTINCT FROM lag(can_offset) OVER w THEN 'can_offset' END,
    CASE WHEN inertial IS DISTINCT FROM lag(inertial) OVER w THEN 'inertial' END,
    CASE WHEN n_exposures IS DISTINCT FROM lag(n_exposures) OVER w THEN 'n_exposures' END,
    CASE WHEN priority IS DISTINCT FROM lag(priority) OVER w THEN 'priority' END,
    CASE WHEN active IS DISTINCT FROM lag(active) OVER w THEN 'active' END,
    CASE WHEN observe_from_mjd IS DISTINCT FROM lag(observe_from_mjd) OVER w THEN 'observe_from_mjd' END,
    CASE WHEN observe_until_mjd IS DISTINCT FROM lag(observe_until_mjd) OVER w THEN 'observe_until_mjd' END,
    CASE WHEN observed IS DISTINCT FROM lag(observed) OVER w THEN 'observed' END
  ], lambda x: x IS NOT NULL) AS differing
  FROM in_effect WINDOW w AS (PARTITION BY request_id ORDER BY received_at)
)
SELECT request_id, row_number() OVER v AS version, received_at AS valid_from, lead(received_at) OVER v AS valid_until,
  CASE WHEN place = 1 THEN [] ELSE differing END AS changed, sky_brightness_mode, lambda_eff, u_mag, g_mag, r_mag, i_mag, z_mag, optical_prov, gaia_bp_mag, gaia_rp_mag, gaia_g_mag, h_mag, delta_ra, delta_dec, can_offset, inertial, n_exposures, priority, active, observe_from_mjd, observe_until_mjd, observed
FROM compared WHERE place = 1 OR len(differing) > 0
WINDOW v AS (PARTITION BY request_id ORDER BY received_at)

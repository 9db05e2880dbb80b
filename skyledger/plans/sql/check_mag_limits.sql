-- Each loaded target against every design mode's limits for its instrument.
, usable AS (
  SELECT request_id, fiber_type, list_transform([g_mag, r_mag, i_mag, z_mag, gaia_bp_mag, gaia_g_mag, gaia_rp_mag, NULL, h_mag, NULL],
    lambda m: CASE WHEN m IS NULL OR isnan(m) OR m::FLOAT IN (-999::FLOAT, -9999::FLOAT, 999::FLOAT, 0::FLOAT, 99.9::FLOAT)
      THEN NULL ELSE m::DOUBLE END) AS mags
  FROM loaded
), limits AS (
  SELECT label AS mode, 'BOSS' AS instrument, boss_bright_limit_targets_min AS lo, boss_bright_limit_targets_max AS hi FROM design_mode
  UNION ALL
  SELECT label, 'APOGEE', apogee_bright_limit_targets_min, apogee_bright_limit_targets_max FROM design_mode
), checks AS (
  SELECT u.request_id, l.mode, unnest(range(1, 11)) AS i, u.mags, l.lo, l.hi
  FROM usable u JOIN limits l ON l.instrument = u.fiber_type
)
SELECT request_id, mode, bool_and(
  mags[i] IS NULL OR ((lo[i] = -999 OR mags[i] > lo[i]) AND (hi[i] = -999 OR mags[i] < hi[i]))) AS passed
FROM checks GROUP BY request_id, mode

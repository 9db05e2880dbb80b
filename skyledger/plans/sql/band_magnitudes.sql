-- Ten-band magnitude vector of each loaded target, placeholders missing.
, usable AS (
  SELECT request_id, list_transform([g_mag, r_mag, i_mag, z_mag, gaia_bp_mag, gaia_g_mag, gaia_rp_mag, NULL, h_mag, NULL],
    lambda m: CASE WHEN m IS NULL OR isnan(m) OR m::FLOAT IN (-999::FLOAT, -9999::FLOAT, 999::FLOAT, 0::FLOAT, 99.9::FLOAT)
      THEN NULL ELSE m::DOUBLE END) AS mags
  FROM loaded
)
SELECT request_id, mags,
  mags[1] IS NULL OR mags[2] IS NULL OR mags[3] IS NULL OR mags[4] IS NULL OR mags[5] IS NULL
    OR mags[6] IS NULL OR mags[7] IS NULL OR mags[9] IS NULL AS incomplete
FROM usable

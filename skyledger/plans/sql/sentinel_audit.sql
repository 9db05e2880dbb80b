-- Null, NaN, placeholder and usable counts per magnitude column.
SELECT 'u_mag' AS band,
  count(*) FILTER (WHERE u_mag IS NULL) AS n_null,
  count(*) FILTER (WHERE isnan(u_mag)) AS n_nan,
  count(*) FILTER (WHERE NOT isnan(u_mag) AND u_mag::FLOAT IN (-999::FLOAT, -9999::FLOAT, 999::FLOAT, 0::FLOAT, 99.9::FLOAT)) AS n_placeholder,
  count(*) FILTER (WHERE NOT isnan(u_mag) AND u_mag::FLOAT NOT IN (-999::FLOAT, -9999::FLOAT, 999::FLOAT, 0::FLOAT, 99.9::FLOAT)) AS n_valid
FROM target_request
UNION ALL
SELECT 'g_mag' AS band,
  count(*) FILTER (WHERE g_mag IS NULL) AS n_null,
  count(*) FILTER (WHERE isnan(g_mag)) AS n_nan,
  count(*) FILTER (WHERE NOT isnan(g_mag) AND g_mag::FLOAT IN (-999::FLOAT, -9999::FLOAT, 999::FLOAT, 0::FLOAT, 99.9::FLOAT)) AS n_placeholder,
  count(*) FILTER (WHERE NOT isnan(g_mag) AND g_mag::FLOAT NOT IN (-999::FLOAT, -9999::FLOAT, 999::FLOAT, 0::FLOAT, 99.9::FLOAT)) AS n_valid
FROM target_request
UNION ALL
SELECT 'r_mag' AS band,
  count(*) FILTER (WHERE r_mag IS NULL) AS n_null,
  count(*) FILTER (WHERE isnan(r_mag)) AS n_nan,
  count(*) FILTER (WHERE NOT isnan(r_mag) AND r_mag::FLOAT IN (-999::FLOAT, -9999::FLOAT, 999::FLOAT, 0::FLOAT, 99.9::FLOAT)) AS n_placeholder,
  count(*) FILTER (WHERE NOT isnan(r_mag) AND r_mag::FLOAT NOT IN (-999::FLOAT, -9999::FLOAT, 999::FLOAT, 0::FLOAT, 99.9::FLOAT)) AS n_valid
FROM target_request
UNION ALL
SELECT 'i_mag' AS band,
  count(*) FILTER (WHERE i_mag IS NULL) AS n_null,
  count(*) FILTER (WHERE isnan(i_mag)) AS n_nan,
  count(*) FILTER (WHERE NOT isnan(i_mag) AND i_mag::FLOAT IN (-999::FLOAT, -9999::FLOAT, 999::FLOAT, 0::FLOAT, 99.9::FLOAT)) AS n_placeholder,
  count(*) FILTER (WHERE NOT isnan(i_mag) AND i_mag::FLOAT NOT IN (-999::FLOAT, -9999::FLOAT, 999::FLOAT, 0::FLOAT, 99.9::FLOAT)) AS n_valid
FROM target_request
UNION ALL
SELECT 'z_mag' AS band,
  count(*) FILTER (WHERE z_mag IS NULL) AS n_null,
  count(*) FILTER (WHERE isnan(z_mag)) AS n_nan,
  count(*) FILTER (WHERE NOT isnan(z_mag) AND z_mag::FLOAT IN (-999::FLOAT, -9999::FLOAT, 999::FLOAT, 0::FLOAT, 99.9::FLOAT)) AS n_placeholder,
  count(*) FILTER (WHERE NOT isnan(z_mag) AND z_mag::FLOAT NOT IN (-999::FLOAT, -9999::FLOAT, 999::FLOAT, 0::FLOAT, 99.9::FLOAT)) AS n_valid
FROM target_request
UNION ALL
SELECT 'gaia_bp_mag' AS band,
  count(*) FILTER (WHERE gaia_bp_mag IS NULL) AS n_null,
  count(*) FILTER (WHERE isnan(gaia_bp_mag)) AS n_nan,
  count(*) FILTER (WHERE NOT isnan(gaia_bp_mag) AND gaia_bp_mag::FLOAT IN (-999::FLOAT, -9999::FLOAT, 999::FLOAT, 0::FLOAT, 99.9::FLOAT)) AS n_placeholder,
  count(*) FILTER (WHERE NOT isnan(gaia_bp_mag) AND gaia_bp_mag::FLOAT NOT IN (-999::FLOAT, -9999::FLOAT, 999::FLOAT, 0::FLOAT, 99.9::FLOAT)) AS n_valid
FROM target_request
UNION ALL
SELECT 'gaia_rp_mag' AS band,
  count(*) FILTER (WHERE gaia_rp_mag IS NULL) AS n_null,
  count(*) FILTER (WHERE isnan(gaia_rp_mag)) AS n_nan,
  count(*) FILTER (WHERE NOT isnan(gaia_rp_mag) AND gaia_rp_mag::FLOAT IN (-999::FLOAT, -9999::FLOAT, 999::FLOAT, 0::FLOAT, 99.9::FLOAT)) AS n_placeholder,
  count(*) FILTER (WHERE NOT isnan(gaia_rp_mag) AND gaia_rp_mag::FLOAT NOT IN (-999::FLOAT, -9999::FLOAT, 999::FLOAT, 0::FLOAT, 99.9::FLOAT)) AS n_valid
FROM target_request
UNION ALL
SELECT 'gaia_g_mag' AS band,
  count(*) FILTER (WHERE gaia_g_mag IS NULL) AS n_null,
  count(*) FILTER (WHERE isnan(gaia_g_mag)) AS n_nan,
  count(*) FILTER (WHERE NOT isnan(gaia_g_mag) AND gaia_g_mag::FLOAT IN (-999::FLOAT, -9999::FLOAT, 999::FLOAT, 0::FLOAT, 99.9::FLOAT)) AS n_placeholder,
  count(*) FILTER (WHERE NOT isnan(gaia_g_mag) AND gaia_g_mag::FLOAT NOT IN (-999::FLOAT, -9999::FLOAT, 999::FLOAT, 0::FLOAT, 99.9::FLOAT)) AS n_valid
FROM target_request
UNION ALL
SELECT 'h_mag' AS band,
  count(*) FILTER (WHERE h_mag IS NULL) AS n_null,
  count(*) FILTER (WHERE isnan(h_mag)) AS n_nan,
  count(*) FILTER (WHERE NOT isnan(h_mag) AND h_mag::FLOAT IN (-999::FLOAT, -9999::FLOAT, 999::FLOAT, 0::FLOAT, 99.9::FLOAT)) AS n_placeholder,
  count(*) FILTER (WHERE NOT isnan(h_mag) AND h_mag::FLOAT NOT IN (-999::FLOAT, -9999::FLOAT, 999::FLOAT, 0::FLOAT, 99.9::FLOAT)) AS n_valid
FROM target_request

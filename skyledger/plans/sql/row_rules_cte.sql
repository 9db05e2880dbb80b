-- Per raw row, the numbers of the per-row target rules (3 to 11) it fails.
row_rules AS (
  SELECT *, list_filter([
    CASE WHEN request_id IS NULL THEN 3 END,
    CASE WHEN sky_brightness_mode IS NULL THEN 4 END,
    CASE WHEN ra IS NULL OR dec IS NULL THEN 5 END,
    CASE WHEN ra IS NOT NULL AND dec IS NOT NULL AND (ra < 0 OR ra >= 360 OR dec <= -90 OR dec >= 90) THEN 6 END,
    CASE WHEN n_exposures IS NULL OR active IS NULL THEN 7 END,
    CASE WHEN u_mag IS NULL AND g_mag IS NULL AND r_mag IS NULL AND i_mag IS NULL AND z_mag IS NULL
      AND gaia_bp_mag IS NULL AND gaia_rp_mag IS NULL AND gaia_g_mag IS NULL AND h_mag IS NULL THEN 8 END,
    CASE WHEN fiber_type IS NULL OR fiber_type NOT IN ('APOGEE', 'BOSS') THEN 9 END,
    CASE WHEN can_offset IS NULL THEN 10 END,
    CASE WHEN sky_brightness_mode IS NULL OR sky_brightness_mode NOT IN ('bright', 'dark', 'either') THEN 11 END
  ], lambda x: x IS NOT NULL) AS rules
  FROM target_request
)

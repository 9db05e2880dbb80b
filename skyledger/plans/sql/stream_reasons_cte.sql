-- Every reason a raw row is quarantined.
reasoned AS (
  SELECT *, list_sort(list_filter([
    CASE WHEN request_id IS NULL THEN 'null_request_id' END,
    CASE WHEN ra IS NULL OR dec IS NULL THEN 'null_ra_dec' END,
    CASE WHEN sky_brightness_mode IS NULL THEN 'null_mode' END,
    CASE WHEN NOT coalesce(upper(fiber_type) IN ('APOGEE', 'BOSS'), false) THEN 'bad_fiber' END,
    CASE WHEN ra IS NOT NULL AND dec IS NOT NULL AND (ra < 0 OR ra >= 360 OR dec <= -90 OR dec >= 90) THEN 'ra_dec_range' END,
    CASE WHEN n_exposures IS NULL THEN 'null_n_exposures' END,
    CASE WHEN active IS NULL THEN 'null_active' END,
    CASE WHEN can_offset IS NULL THEN 'null_can_offset' END,
    CASE WHEN u_mag IS NULL AND g_mag IS NULL AND r_mag IS NULL AND i_mag IS NULL AND z_mag IS NULL
      AND gaia_bp_mag IS NULL AND gaia_rp_mag IS NULL AND gaia_g_mag IS NULL AND h_mag IS NULL THEN 'no_magnitudes' END,
    CASE WHEN sky_brightness_mode IS NOT NULL AND sky_brightness_mode NOT IN ('bright', 'dark', 'either') THEN 'bad_mode' END
  ], lambda x: x IS NOT NULL)) AS reasons
  FROM target_request
)

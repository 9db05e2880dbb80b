-- Raw rows with defaults for night 60340.
SELECT * REPLACE (
  coalesce(active, true) AS active, coalesce(inertial, false) AS inertial,
  coalesce(observed, false) AS observed, coalesce(optical_prov, '') AS optical_prov,
  coalesce(delta_ra, 0)::FLOAT AS delta_ra, coalesce(delta_dec, 0)::FLOAT AS delta_dec,
  coalesce(n_exposures, 1)::SMALLINT AS n_exposures, coalesce(priority, 5)::SMALLINT AS priority,
  coalesce(observe_from_mjd, 60340)::INTEGER AS observe_from_mjd)
FROM target_request

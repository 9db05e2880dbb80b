-- Active targets still needing exposures at APO.
, counted AS (
  SELECT t.request_id, t.n_exposures::INTEGER AS n_exposures,
    count(e.mjd) FILTER (WHERE e.mjd > t.observe_from_mjd)::INTEGER AS n_done
  FROM active_cat t LEFT JOIN epochs e USING (catalogid) GROUP BY t.request_id, t.n_exposures
)
SELECT request_id, n_exposures, n_done, n_exposures - n_done AS n_remaining FROM counted WHERE n_exposures - n_done > 0

-- Active targets with their cross-match catalogid and APO exposure epochs.
active_cat AS (
  SELECT t.* REPLACE (a.catalogid AS catalogid) FROM loaded t JOIN assigned a USING (request_id)
  WHERE t.active AND (t.observe_until_mjd IS NULL OR t.observe_until_mjd >= 60340)
),
epochs AS (
  SELECT a.catalogid, CASE WHEN c.epoch > 2400000 THEN c.epoch - 2400000.5 ELSE c.epoch END AS mjd
  FROM fiber_assignment a JOIN fiber_configuration c USING (configuration_id)
  WHERE c.observatory_pk = 0 AND c.epoch IS NOT NULL AND a.catalogid IS NOT NULL
)

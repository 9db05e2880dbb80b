-- Targets not resolved by known ids, matched through Gaia, then 2MASS links.
, pending AS (
  SELECT * FROM loaded t WHERE t.catalogid IS NULL
    AND NOT EXISTS (SELECT 1 FROM stacked s WHERE s.sky_id = t.sky_id)
), gaia AS (
  SELECT p.request_id, g.catalogid, 'gaia_dr3_source' AS path FROM pending p JOIN best_gaia g ON g.target_id = p.gaia_dr3_source_id
)
SELECT * FROM gaia
UNION ALL
SELECT p.request_id, m.catalogid, 'twomass_psc' FROM pending p JOIN best_twomass m ON m.target_id = p.twomass_pts_key
WHERE p.request_id NOT IN (SELECT request_id FROM gaia)

-- Dangling ids, version mismatches, repeats and conflicting best links of the survey links.
, checked AS (
  SELECT l.*, c.version_id AS cat_version,
    CASE WHEN l.survey = 'gaia_dr3_source' THEN EXISTS (SELECT 1 FROM gaia_source g WHERE g.source_id = l.target_id)
         WHEN l.survey = 'twomass_psc' THEN EXISTS (SELECT 1 FROM twomass_source m WHERE m.pts_key = l.target_id)
         ELSE false END AS found
  FROM catalog_link l LEFT JOIN sky_catalog c USING (catalogid)
)
SELECT 'missing_catalogid' AS kind, count(*) FILTER (WHERE cat_version IS NULL) AS n FROM checked
UNION ALL SELECT 'missing_source', count(*) FILTER (WHERE NOT found) FROM checked
UNION ALL SELECT 'version_mismatch', count(*) FILTER (WHERE cat_version IS NOT NULL AND cat_version <> version_id) FROM checked
UNION ALL SELECT 'repeated_row', (SELECT count(*) FROM catalog_link) - (SELECT count(*) FROM (SELECT DISTINCT * FROM catalog_link))
UNION ALL SELECT 'multiple_best', count(*) FROM (
  SELECT survey, target_id, version_id FROM catalog_link WHERE best
  GROUP BY survey, target_id, version_id HAVING count(DISTINCT catalogid) >= 2)

-- Id lookups, the brute-force cone match and the phase cascade of the cross-match.
stacked AS (
  SELECT sky_id, min(catalogid31) AS catalogid31 FROM sky_id_stacked
  WHERE catalogid31 IS NOT NULL GROUP BY sky_id
),
best_gaia AS (
  SELECT target_id, min(catalogid) AS catalogid FROM catalog_link
  WHERE survey = 'gaia_dr3_source' AND version_id = 31 AND best GROUP BY target_id
),
best_twomass AS (
  SELECT target_id, min(catalogid) AS catalogid FROM catalog_link
  WHERE survey = 'twomass_psc' AND version_id = 31 AND best GROUP BY target_id
),
cone AS (
  SELECT t.request_id, c.catalogid,
    2 * asin(sqrt(least(1, pow(sin(radians(c.dec - t.dec) / 2), 2)
      + cos(radians(t.dec)) * cos(radians(c.dec)) * pow(sin(radians(c.ra - t.ra) / 2), 2)))) * 180 / pi() * 3600 AS distance
  FROM loaded t JOIN sky_catalog c
    ON c.version_id = 31 AND c.dec BETWEEN t.dec - 1.0 / 3600 AND t.dec + 1.0 / 3600
),
cone_hits AS (SELECT * FROM cone WHERE distance <= 1.0),
phases AS (
  SELECT request_id, 1 AS phase, catalogid, NULL::DOUBLE AS distance FROM loaded WHERE catalogid IS NOT NULL
  UNION ALL
  SELECT t.request_id, 2, s.catalogid31, NULL FROM loaded t JOIN stacked s USING (sky_id) WHERE t.catalogid IS NULL
  UNION ALL
  SELECT t.request_id, 3, g.catalogid, NULL FROM loaded t JOIN best_gaia g ON g.target_id = t.gaia_dr3_source_id
  WHERE t.catalogid IS NULL
  UNION ALL
  SELECT t.request_id, 4, m.catalogid, NULL FROM loaded t JOIN best_twomass m ON m.target_id = t.twomass_pts_key
  WHERE t.catalogid IS NULL
  UNION ALL
  SELECT h.request_id, 5, h.catalogid, h.distance FROM cone_hits h JOIN loaded t USING (request_id)
  WHERE t.catalogid IS NULL
),
matched AS (
  SELECT request_id, catalogid, phase, distance FROM (
    SELECT *, row_number() OVER (PARTITION BY request_id
      ORDER BY phase, distance NULLS FIRST, catalogid) AS rn FROM phases) WHERE rn = 1
),
run10 AS (
  SELECT coalesce(max(catalogid), 10::BIGINT << 53) AS m FROM sky_catalog
  WHERE catalogid BETWEEN 10::BIGINT << 53 AND (11::BIGINT << 53) - 1
),
assigned AS (
  SELECT request_id, catalogid, phase::SMALLINT AS added_by_phase, distance FROM matched
  UNION ALL
  SELECT t.request_id, (SELECT m FROM run10) + row_number() OVER (ORDER BY t.request_id),
    6::SMALLINT, NULL::DOUBLE
  FROM loaded t WHERE t.request_id NOT IN (SELECT request_id FROM matched)
)

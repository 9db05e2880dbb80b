-- New persistent ids for triples whose catalogid31 has none, numbered in catalogid31 order.
, todo AS (
  SELECT * FROM triples WHERE catalogid31 NOT IN (SELECT catalogid31 FROM sky_id_stacked WHERE catalogid31 IS NOT NULL)
)
SELECT t.catalogid21, t.catalogid25, t.catalogid31, c.ra AS ra_sky_id, c.dec AS dec_sky_id,
  (SELECT max(sky_id) FROM sky_id_stacked) + row_number() OVER (ORDER BY t.catalogid31, t.catalogid25 NULLS FIRST, t.catalogid21 NULLS FIRST) AS sky_id,
  DATE '2024-01-20' AS last_updated
FROM todo t LEFT JOIN sky_catalog c ON c.catalogid = t.catalogid31 AND c.version_id = 31

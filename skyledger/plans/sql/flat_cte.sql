-- Flat persistent-id rows of the stacked table.
stacked_rows AS (SELECT DISTINCT * FROM sky_id_stacked),
flat_base AS (
  SELECT sky_id, catalogid21 AS catalogid, 21::SMALLINT AS version_id, ra_sky_id, dec_sky_id FROM stacked_rows WHERE catalogid21 IS NOT NULL
  UNION ALL SELECT sky_id, catalogid25, 25::SMALLINT, ra_sky_id, dec_sky_id FROM stacked_rows WHERE catalogid25 IS NOT NULL
  UNION ALL SELECT sky_id, catalogid31, 31::SMALLINT, ra_sky_id, dec_sky_id FROM stacked_rows WHERE catalogid31 IS NOT NULL
),
flat_pairs AS (SELECT DISTINCT catalogid, sky_id FROM flat_base),
flat AS (
  SELECT f.sky_id, f.catalogid, f.version_id, f.ra_sky_id, f.dec_sky_id,
    (SELECT count(*) FROM flat_pairs p WHERE p.catalogid = f.catalogid)::SMALLINT AS n_associated,
    c.ra AS ra_catalogid, c.dec AS dec_catalogid,
    (SELECT count(*) FROM flat_pairs p WHERE p.catalogid = f.catalogid AND p.sky_id <= f.sky_id)::INTEGER AS rank
  FROM flat_base f LEFT JOIN sky_catalog c USING (catalogid)
)

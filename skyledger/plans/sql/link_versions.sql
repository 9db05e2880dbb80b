-- Version triples of catalogue entries sharing a survey source, for matched entries.
, per_source AS (
  SELECT survey, target_id,
    min(catalogid) FILTER (WHERE version_id = 21) AS catalogid21,
    min(catalogid) FILTER (WHERE version_id = 25) AS catalogid25,
    min(catalogid) FILTER (WHERE version_id = 31) AS catalogid31
  FROM catalog_link WHERE best GROUP BY survey, target_id
), triples AS (
  SELECT DISTINCT catalogid21, catalogid25, catalogid31 FROM per_source
  WHERE catalogid31 IS NOT NULL
    AND catalogid31 IN (SELECT catalogid FROM assigned WHERE added_by_phase BETWEEN 1 AND 5)
)

SELECT * FROM triples

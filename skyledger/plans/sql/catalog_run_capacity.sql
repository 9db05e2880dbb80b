-- Per catalogue run: entries, id range used and ids left.
SELECT (catalogid >> 53)::INTEGER AS run, count(*) AS n_entries, min(catalogid) AS min_id,
  max(catalogid) AS max_id, (((catalogid >> 53) + 1) << 53) - 1 - max(catalogid) AS free
FROM sky_catalog GROUP BY catalogid >> 53

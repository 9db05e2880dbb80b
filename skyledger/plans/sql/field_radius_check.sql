-- Targets outside their site's field radius.
SELECT observatory, count(*) AS n_targets,
  count(*) FILTER (WHERE field_separation > CASE observatory WHEN 'APO' THEN 1.49 ELSE 0.95 END) AS n_outside,
  max(field_separation) AS max_separation
FROM nearest GROUP BY observatory

-- Exposures of each persistent id under any version's catalogue entry.
SELECT s.sky_id, count(*) FILTER (WHERE c.observatory_pk = 0) AS n_apo, count(*) FILTER (WHERE c.observatory_pk = 1) AS n_lco,
  min(CASE WHEN c.epoch > 2400000 THEN c.epoch - 2400000.5 ELSE c.epoch END) AS first_epoch,
  max(CASE WHEN c.epoch > 2400000 THEN c.epoch - 2400000.5 ELSE c.epoch END) AS last_epoch
FROM (SELECT DISTINCT sky_id, catalogid21, catalogid25, catalogid31 FROM sky_id_stacked) s
JOIN fiber_assignment a ON a.catalogid IN (s.catalogid21, s.catalogid25, s.catalogid31)
JOIN fiber_configuration c USING (configuration_id)
WHERE c.epoch IS NOT NULL
GROUP BY s.sky_id

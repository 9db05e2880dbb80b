-- Exposures at each target's own site after its observe_from_mjd, summed up by program.
, taken AS (
  SELECT a.catalogid, CASE c.observatory_pk WHEN 0 THEN 'APO' WHEN 1 THEN 'LCO' END AS observatory,
    CASE WHEN c.epoch > 2400000 THEN c.epoch - 2400000.5 ELSE c.epoch END AS mjd
  FROM fiber_assignment a JOIN fiber_configuration c USING (configuration_id) WHERE c.epoch IS NOT NULL
), counted AS (
  SELECT t.request_id, t.program, t.n_exposures::BIGINT AS wanted,
    t.active AND (t.observe_until_mjd IS NULL OR t.observe_until_mjd >= 60340) AS still_wanted,
    count(e.mjd) AS done, max(e.mjd) AS last_epoch
  FROM loaded t JOIN assigned m USING (request_id) JOIN nearest n USING (request_id)
  LEFT JOIN taken e ON m.added_by_phase < 6 AND e.catalogid = m.catalogid AND e.observatory = n.observatory
    AND e.mjd > t.observe_from_mjd
  GROUP BY ALL
)
SELECT program, count(*) AS n_targets, count(*) FILTER (WHERE done >= wanted) AS n_complete,
  count(*) FILTER (WHERE done < wanted AND still_wanted) AS n_open,
  count(*) FILTER (WHERE done < wanted AND NOT still_wanted) AS n_closed,
  sum(wanted)::BIGINT AS exposures_requested, sum(least(done, wanted))::BIGINT AS exposures_done, max(last_epoch) AS last_epoch
FROM counted GROUP BY program

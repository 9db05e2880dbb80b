-- Rows, ids, dropped, loaded and quarantined per program.
, raw_counts AS (
  SELECT program, count(*) AS n_rows, count(DISTINCT request_id) AS n_ids,
    count(*) FILTER (WHERE NOT (ra IS NOT NULL AND dec IS NOT NULL AND sky_brightness_mode IS NOT NULL
      AND coalesce(upper(fiber_type) IN ('APOGEE', 'BOSS'), false))) AS n_dropped
  FROM target_request GROUP BY program
), loaded_counts AS (
  SELECT program, count(*) AS n_loaded FROM loaded GROUP BY program
), latest_counts AS (
  SELECT program, count(*) AS n_latest FROM latest GROUP BY program
)
SELECT r.program, r.n_rows, r.n_ids, r.n_dropped, coalesce(l.n_loaded, 0) AS n_loaded,
  coalesce(a.n_latest, 0) - coalesce(l.n_loaded, 0) AS n_quarantined
FROM raw_counts r
LEFT JOIN loaded_counts l ON l.program IS NOT DISTINCT FROM r.program
LEFT JOIN latest_counts a ON a.program IS NOT DISTINCT FROM r.program

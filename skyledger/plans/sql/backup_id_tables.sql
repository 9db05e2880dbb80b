-- The stacked table's backup: every row once.
SELECT DISTINCT * FROM sky_id_stacked

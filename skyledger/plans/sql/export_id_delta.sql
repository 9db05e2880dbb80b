-- Stacked rows updated on 2023-11-16.
SELECT DISTINCT * FROM sky_id_stacked WHERE last_updated = DATE '2023-11-16'

-- One row per persistent id and catalogue version.
SELECT * FROM flat

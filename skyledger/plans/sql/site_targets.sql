-- Loaded targets whose nearest field is at APO.
SELECT * FROM nearest WHERE observatory = 'APO'

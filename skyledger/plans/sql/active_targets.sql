-- Loaded targets still wanted on night 60340.
SELECT * FROM loaded WHERE active AND (observe_until_mjd IS NULL OR observe_until_mjd >= 60340)

-- Loaded targets: cleaned, latest per id, rule-abiding, with load defaults.
SELECT * FROM loaded

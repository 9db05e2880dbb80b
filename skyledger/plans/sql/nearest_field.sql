-- Nearest field of each loaded target, over both sites.
SELECT * FROM nearest

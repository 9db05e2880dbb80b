-- Raw rows with a position, a mode and a known upper-cased fiber type.
SELECT * FROM cleaned

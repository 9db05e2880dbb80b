-- One row per mode, instrument and band with a limit.
, bands AS (SELECT * FROM (VALUES (1, 'g'), (2, 'r'), (3, 'i'), (4, 'z'), (5, 'bp'), (6, 'gaia_g'), (7, 'rp'),
    (8, 'j'), (9, 'h'), (10, 'k')) AS b(i, band)),
per AS (
  SELECT label AS mode, 'BOSS' AS instrument, b.band,
    nullif(boss_bright_limit_targets_min[b.i], -999) AS lo, nullif(boss_bright_limit_targets_max[b.i], -999) AS hi
  FROM design_mode, bands b
  UNION ALL
  SELECT label, 'APOGEE', b.band,
    nullif(apogee_bright_limit_targets_min[b.i], -999), nullif(apogee_bright_limit_targets_max[b.i], -999)
  FROM design_mode, bands b
)
SELECT * FROM per WHERE lo IS NOT NULL OR hi IS NOT NULL

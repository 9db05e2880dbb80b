-- Fields of plan ledger-b2 and each loaded target's nearest field (brute force over all fields).
plan_f AS (
  SELECT f.pk, f.field_id, f.racen, f.deccen, f.observatory_pk,
    CASE f.observatory_pk WHEN 0 THEN 'APO' WHEN 1 THEN 'LCO' END AS observatory
  FROM sky_field f JOIN plan_version v ON f.version_pk = v.pk
  WHERE v.plan = 'ledger-b2' AND v.robostrategy
),
field_pairs AS (
  SELECT t.request_id, f.field_id, f.racen, f.deccen, f.observatory, f.observatory_pk,
    degrees(2 * asin(sqrt(least(1, pow(sin(radians(f.deccen - t.dec) / 2), 2)
      + cos(radians(t.dec)) * cos(radians(f.deccen)) * pow(sin(radians(f.racen - t.ra) / 2), 2))))) AS sep
  FROM loaded t CROSS JOIN plan_f f
),
nearest AS (
  SELECT request_id, field_id, racen AS field_ra, deccen AS field_dec, observatory, sep AS field_separation FROM (
    SELECT *, row_number() OVER (PARTITION BY request_id ORDER BY sep, field_id, observatory_pk) AS rn FROM field_pairs)
  WHERE rn = 1
)

-- Phase-5 match distances in tenth-arcsecond bins.
, bins AS (SELECT unnest(range(0, 10)) AS bin)
SELECT round(b.bin * 0.1, 6) AS bin_lo, count(a.distance) AS n
FROM bins b LEFT JOIN assigned a
  ON a.added_by_phase = 5 AND least(floor(a.distance / 0.1), 9) = b.bin
GROUP BY b.bin

-- Every version-31 entry within one arcsecond of each loaded target (brute force).
SELECT request_id, catalogid, distance FROM cone_hits

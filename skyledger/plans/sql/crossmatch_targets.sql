-- Best entry of every loaded target by phase; new entries numbered in request_id order.
SELECT request_id, catalogid, added_by_phase, distance FROM assigned

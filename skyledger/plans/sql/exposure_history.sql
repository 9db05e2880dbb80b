-- Ascending APO exposure epochs of each active target's catalogue entry.
SELECT t.request_id, coalesce(list_sort(list(e.mjd) FILTER (WHERE e.mjd IS NOT NULL)), []::DOUBLE[]) AS epochs
FROM active_cat t LEFT JOIN epochs e USING (catalogid) GROUP BY t.request_id

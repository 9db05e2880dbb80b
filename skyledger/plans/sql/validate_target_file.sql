-- Verdict per dropped file.
, per_file AS (
  SELECT source_file, count(*) AS n_rows, list_distinct(flatten(list(rules))) AS rules FROM row_rules GROUP BY source_file
), repeats AS (
  SELECT source_file, max(n) AS maxn FROM (
    SELECT source_file, request_id, count(*) AS n FROM target_request GROUP BY source_file, request_id)
  GROUP BY source_file
), verdict AS (
  SELECT p.source_file, p.n_rows,
    list_sort(list_distinct(p.rules || CASE WHEN r.maxn > 1 THEN [2] ELSE [] END)) AS failed_rules
  FROM per_file p JOIN repeats r USING (source_file)
)
SELECT source_file, n_rows, failed_rules::INTEGER[] AS failed_rules,
  list_min(failed_rules)::INTEGER AS first_failed_rule, len(failed_rules) = 0 AS passed
FROM verdict

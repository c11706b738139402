-- The requests as cases to score: one row per request and field.
SELECT DISTINCT id, '' AS variant, field_name, value
FROM (SELECT request_id AS id, COLUMNS(*)::VARCHAR FROM census_requests)
UNPIVOT INCLUDE NULLS (value FOR field_name IN (COLUMNS(* EXCLUDE (id))))

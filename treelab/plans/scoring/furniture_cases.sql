-- The furniture as cases to score: one row per record and field.
SELECT id, '' AS variant, field_name, value
FROM (SELECT rec_number AS id, COLUMNS(*)::VARCHAR FROM furniture)
UNPIVOT INCLUDE NULLS (value FOR field_name IN (COLUMNS(* EXCLUDE (id))))

-- The credit accounts as cases to score: one row per account and field.
SELECT DISTINCT id, '' AS variant, field_name, value
FROM (SELECT account_id AS id, COLUMNS(*)::VARCHAR FROM credit_accounts)
UNPIVOT INCLUDE NULLS (value FOR field_name IN (COLUMNS(* EXCLUDE (id))))

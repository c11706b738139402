-- uses: record_cases, pair_grid
-- Every test record with both fields set to each pair of the grid.
SELECT id, variant, field_name,
       CASE field_name WHEN 'education' THEN education WHEN 'marital_status' THEN marital_status ELSE value END AS value
FROM (SELECT id, field_name, value, unnest((SELECT list(pair_grid) FROM pair_grid), recursive := true) FROM record_cases)

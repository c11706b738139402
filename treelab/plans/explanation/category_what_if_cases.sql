-- uses: record_cases, category_grid
-- Every test record with one field set to each value of the grid.
SELECT id, changed_field || '=' || category AS variant, field_name, if(field_name = changed_field, category, value) AS value
FROM (SELECT id, field_name, value,
             unnest((SELECT list(DISTINCT struct_pack(changed_field, category)) FROM category_grid), recursive := true)
      FROM record_cases)

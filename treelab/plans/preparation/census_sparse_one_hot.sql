-- uses: census_category_index
WITH kept AS (
    SELECT * FROM census_category_index JOIN (SELECT DISTINCT field_name, field_no FROM parsed_values) USING (field_name)
    WHERE field_name != 'label'
    QUALIFY category_index < max(category_index) OVER (PARTITION BY field_name)
), slots AS (
    SELECT field_name, category, (row_number() OVER (ORDER BY field_no, category_index) - 1)::INT AS slot FROM kept
)
SELECT record_id, (SELECT count(*) FROM slots)::INT AS n_slots,
       coalesce(list(slot ORDER BY slot) FILTER (slot IS NOT NULL), []) AS hot_slots,
       (count(*) - count(category_index))::INT AS n_unknown
FROM parsed_values
LEFT JOIN census_category_index USING (field_name, category)
LEFT JOIN slots USING (field_name, category)
WHERE origin = 'test' AND NOT is_numeric AND field_name != 'label'
GROUP BY record_id

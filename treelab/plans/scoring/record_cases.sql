-- uses: parsed_values
-- The test records as cases to score: one row per record and field.
SELECT record_id AS id, '' AS variant, field_name, coalesce(category, number::VARCHAR) AS value
FROM parsed_values
WHERE origin = 'test'

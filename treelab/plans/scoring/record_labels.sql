-- uses: parsed_values
-- The cleaned label of each test record.
SELECT record_id AS id, category AS label FROM parsed_values WHERE origin = 'test' AND field_name = 'label'

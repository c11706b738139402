-- uses: cleaned_records
-- Every non-empty census line with its place, its cleaned values and what is wrong with it.
WITH numbered AS (
    SELECT *, row_number() OVER (PARTITION BY file_name ORDER BY line_id) AS line_no,
           len(string_split(line_text, ','))::INT AS n_values
    FROM census_lines
), first_gaps AS (
    SELECT record_id AS line_id, field_name, is_numeric AND replace(raw, ' ', '') != '' AS is_bad_number
    FROM parsed_values
    WHERE origin = 'line' AND category IS NULL AND number IS NULL
    QUALIFY row_number() OVER (PARTITION BY record_id ORDER BY field_no) = 1
)
SELECT line_id, file_name, file_role, line_no, n_values, cleaned.* EXCLUDE (origin, record_id),
       CASE WHEN n_values < 15 THEN 'too_few_values' WHEN n_values > 15 THEN 'too_many_values'
            WHEN is_bad_number THEN 'bad_number' WHEN NOT is_bad_number THEN 'missing_value' END AS reason,
       CASE WHEN n_values = 15 THEN field_name END AS field_name
FROM numbered
JOIN cleaned_records cleaned ON origin = 'line' AND record_id = line_id
LEFT JOIN first_gaps USING (line_id)
WHERE line_text != ''

-- uses: parsed_values
SELECT origin, field_name, count(*) AS n_rows,
       count(*) FILTER (category IS NULL AND number IS NULL) AS n_null,
       count(*) FILTER (is_numeric AND number IS NULL AND replace(raw, ' ', '') != '') AS n_bad_number,
       count(DISTINCT category) + count(DISTINCT number) AS n_distinct,
       min(number) AS min_value, max(number) AS max_value, avg(number) AS mean_value
FROM parsed_values
WHERE origin IN ('train', 'test')
GROUP BY origin, field_name

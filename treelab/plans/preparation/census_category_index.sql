-- uses: parsed_values
SELECT field_name, category,
       (row_number() OVER (PARTITION BY field_name ORDER BY count(*) DESC, category) - 1)::INT AS category_index,
       count(*) AS n_records
FROM parsed_values
WHERE origin = 'train' AND category IS NOT NULL
GROUP BY field_name, category

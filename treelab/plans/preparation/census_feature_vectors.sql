-- uses: parsed_values
WITH complete AS (
    SELECT * FROM parsed_values
    WHERE origin IN ('train', 'test') AND field_name NOT IN ('education_num', 'relationship', 'fnlwgt')
    QUALIFY bool_and(category IS NOT NULL OR number IS NOT NULL) OVER (PARTITION BY origin, record_id)
), indexes AS (
    SELECT field_name, category,
           row_number() OVER (PARTITION BY field_name ORDER BY count(*) DESC, category) - 1 AS category_index
    FROM complete
    WHERE origin = 'train' AND NOT is_numeric
    GROUP BY field_name, category
)
SELECT origin, record_id, (max(category_index) FILTER (field_name = 'label'))::INT AS indexed_label,
       list(coalesce(number, category_index) ORDER BY is_numeric, field_no)
           FILTER (field_name != 'label') AS features
FROM complete LEFT JOIN indexes USING (field_name, category)
GROUP BY origin, record_id
HAVING count(category_index) FILTER (field_name != 'label') = 7

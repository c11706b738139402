-- uses: census_category_index, listed_categories
WITH stored AS (
    SELECT field_name, category, category_index AS stored_index
    FROM listed_categories WHERE model_name = 'income_tree'
), seen AS (
    SELECT field_name, category, n_records AS n
    FROM census_category_index WHERE field_name IN (SELECT field_name FROM stored)
)
SELECT field_name, category,
       coalesce(stored_index, max(stored_index) OVER (PARTITION BY field_name) + row_number()
           OVER (PARTITION BY field_name, stored_index IS NULL ORDER BY n DESC, category))::INT AS category_index,
       coalesce(n, 0) AS n_records, stored_index IS NULL AS is_new
FROM stored FULL JOIN seen USING (field_name, category)

-- uses: category_grid
-- Every education value with every marital status.
SELECT first.category AS education, second.category AS marital_status,
       to_json([first.category, second.category])::VARCHAR AS variant
FROM category_grid first JOIN category_grid second USING (model_name)
WHERE first.changed_field = 'education' AND second.changed_field = 'marital_status'

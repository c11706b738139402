-- uses: parsed_values, listed_categories
-- The education and marital status values of the training records that each model lists.
SELECT DISTINCT model_name, field_name AS changed_field, category
FROM parsed_values JOIN listed_categories USING (field_name, category) JOIN models USING (model_name)
WHERE origin = 'train' AND field_name IN ('education', 'marital_status')

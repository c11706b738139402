-- uses: category_what_if_cases as cases, case_scores, cleaned_records
-- models: income_tree
SELECT record_id, category AS education, category IS NOT DISTINCT FROM cleaned_records.education AS is_actual,
       predicted_label, score1
FROM case_scores
JOIN category_grid ON changed_field = 'education' AND variant = changed_field || '=' || category
JOIN cleaned_records ON origin = 'test' AND record_id = id
WHERE status = 'scored'

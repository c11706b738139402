-- uses: category_what_if_cases as cases, case_scores, record_labels
-- models: income_tree, income_forest
SELECT model_name, changed_field AS field_name, category, count(score1) AS n_records, avg(score1) AS mean_score1,
       count(*) FILTER (predicted_label = label) AS n_correct,
       avg(score1) FILTER (predicted_label = label) AS mean_score1_correct
FROM (SELECT *, changed_field || '=' || category AS variant FROM category_grid)
LEFT JOIN case_scores USING (model_name, variant)
LEFT JOIN record_labels USING (id)
GROUP BY ALL

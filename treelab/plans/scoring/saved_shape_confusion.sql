-- uses: furniture_cases as cases, case_scores
-- models: shape_tree
SELECT shape, predicted_label AS predicted_shape, count(*) AS n_records, avg(confidence) AS mean_confidence
FROM furniture JOIN case_scores ON id = rec_number
GROUP BY ALL

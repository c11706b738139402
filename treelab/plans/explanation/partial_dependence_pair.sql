-- uses: pair_what_if_cases as cases, case_scores
-- models: income_tree
SELECT education, marital_status, count(score1) AS n_records, avg(score1) AS mean_score1,
       count(*) FILTER (predicted_class = 1) AS n_predicted1
FROM pair_grid LEFT JOIN case_scores USING (variant)
GROUP BY ALL

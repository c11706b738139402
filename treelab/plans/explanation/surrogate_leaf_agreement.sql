-- uses: record_cases as cases, case_scores
-- models: income_surrogate, income_forest
WITH paired AS (
    SELECT surrogate.leaf_no, forest.predicted_class, forest.score1
    FROM case_scores surrogate JOIN case_scores forest USING (id, status)
    WHERE surrogate.model_name = 'income_surrogate' AND forest.model_name = 'income_forest' AND status = 'scored'
)
SELECT node_no AS leaf_no, prediction AS surrogate_prediction, count(score1) AS n_records,
       count(*) FILTER (predicted_class = prediction) AS n_agree, n_agree / nullif(n_records, 0) AS agreement,
       avg(score1) AS mean_forest_score1
FROM tree_nodes LEFT JOIN paired ON paired.leaf_no = node_no
WHERE model_name = 'income_surrogate' AND left_no < 0
GROUP BY node_no, prediction

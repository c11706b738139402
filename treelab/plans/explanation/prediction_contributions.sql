-- uses: request_cases as cases, case_walks, node_paths
-- models: income_tree
WITH steps AS (
    SELECT model_name, id, feature_no, lead(rate) OVER path - rate AS credit,
           first(rate) OVER path AS base_rate, arg_max(rate, node_depth) OVER (PARTITION BY id) AS score1
    FROM case_walks JOIN node_paths USING (model_name, tree_no, node_no)
    WINDOW path AS (PARTITION BY id ORDER BY node_depth)
)
SELECT id AS request_id, field_name, count(*)::INT AS n_tests, sum(credit) AS contribution, base_rate, score1
FROM steps JOIN model_features USING (model_name, feature_no)
GROUP BY ALL

-- uses: record_cases as cases, case_walks, record_labels, node_paths
-- models: income_forest
WITH partial_forests AS (
    SELECT model_name, id, label, tree_no + 1 AS n_trees,
           (sum(2 * rate - 1) OVER (PARTITION BY id ORDER BY tree_no) > 1e-9)::INT AS predicted_class,
           (sum(2 * rate - 1) OVER (PARTITION BY id) > 1e-9)::INT AS final_class
    FROM case_walks JOIN record_labels USING (id) JOIN node_paths USING (model_name, tree_no, node_no)
    WHERE left_no < 0 AND label IS NOT NULL
)
SELECT n_trees, count(*) AS n_records, count(*) FILTER (label != class_names[predicted_class + 1]) AS n_wrong,
       count(*) FILTER (predicted_class != final_class) AS n_changed, n_wrong / n_records AS test_error
FROM partial_forests JOIN model_catalog USING (model_name)
GROUP BY n_trees

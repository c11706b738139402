-- uses: case_vectors
-- Every node that a scorable case passes, in every tree.
WITH RECURSIVE walk AS (
    SELECT model_name, id, variant, vector, tree_no, node_no
    FROM case_vectors JOIN tree_nodes USING (model_name)
    WHERE status = 'scored' AND node_no = 0
    UNION ALL
    SELECT model_name, id, variant, vector, tree_no,
           CASE WHEN n_categories < 0 AND vector[feature_no + 1] <= split_values[1]
                  OR n_categories > 0 AND list_contains(split_values, vector[feature_no + 1])
                THEN left_no ELSE right_no END
    FROM walk JOIN tree_nodes USING (model_name, tree_no, node_no)
    WHERE left_no >= 0
)
SELECT * EXCLUDE (vector) FROM walk

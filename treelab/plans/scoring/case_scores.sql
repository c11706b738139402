-- uses: case_walks
-- What each model says of each case; null if it cannot score it.
WITH per_tree AS (
    SELECT model_name, id, variant, node_no, prediction, list_sum(class_counts) AS leaf_weight,
           unnest(class_counts) AS weight, unnest(range(len(class_counts))) AS class_index
    FROM case_walks JOIN tree_nodes USING (model_name, tree_no, node_no)
    WHERE left_no < 0
), per_class AS (
    SELECT model_name, id, variant, class_index, min(node_no) AS leaf_no,
           count(*) FILTER (prediction = 1) AS n_votes1,
           CASE WHEN count(*) = 1 THEN sum(weight) ELSE sum(weight / leaf_weight) END AS raw_score
    FROM per_tree
    GROUP BY model_name, id, variant, class_index
), per_case AS (
    SELECT model_name, id, variant, leaf_no, n_votes1, list(raw_score ORDER BY class_index) AS raw
    FROM per_class
    GROUP BY ALL
), decided AS (
    SELECT *, list_position([score >= list_max(raw) - 1e-9 FOR score IN raw], true) - 1 AS predicted_class
    FROM per_case
)
SELECT model_name, id, variant, status, leaf_no, n_votes1::INT AS n_votes1, predicted_class,
       class_names[predicted_class + 1] AS predicted_label, raw[predicted_class + 1] / list_sum(raw) AS confidence,
       raw[1] AS raw_prediction0, raw[2] AS raw_prediction1,
       raw[1] / list_sum(raw) AS score0, raw[2] / list_sum(raw) AS score1
FROM case_vectors LEFT JOIN decided USING (model_name, id, variant) JOIN model_catalog USING (model_name)

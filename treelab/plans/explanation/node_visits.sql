-- uses: record_cases as cases, case_walks, record_labels, node_paths
-- Every node of the `models` with the labelled test records that pass it and those it gets wrong.
WITH visits AS (
    SELECT model_name, tree_no, node_no, count(*) AS n, count(*) FILTER (label != class_name) AS wrong
    FROM case_walks JOIN record_labels USING (id) JOIN node_paths USING (model_name, tree_no, node_no)
    WHERE label IS NOT NULL
    GROUP BY ALL
)
SELECT node_paths.*, coalesce(n, 0) AS n_records, coalesce(wrong, 0) AS n_wrong
FROM node_paths JOIN models USING (model_name) LEFT JOIN visits USING (model_name, tree_no, node_no)

-- uses: node_paths
WITH steps AS (
    SELECT model_name, tree_no, node_no AS leaf_no, class_name, unnest(ancestors) AS node_no,
           unnest(string_split(turns, '')) = 'L' AS goes_left
    FROM node_paths
    WHERE left_no < 0 AND node_depth > 0
), merged AS (
    SELECT model_name, tree_no, leaf_no, field_name, categories, class_name,
           max(split_values[1]) FILTER (n_categories < 0 AND NOT goes_left) AS greater_than,
           min(split_values[1]) FILTER (n_categories < 0 AND goes_left) AS at_most,
           list({'left_indexes': split_values, 'goes_left': goes_left}) AS tests
    FROM steps JOIN tree_nodes USING (model_name, tree_no, node_no) JOIN model_features USING (model_name, feature_no)
    GROUP BY ALL
)
SELECT model_name, tree_no, leaf_no, field_name, greater_than, at_most,
       CASE WHEN len(categories) > 0 THEN [name FOR name, place IN categories
           IF list_bool_and([list_contains(test.left_indexes, place - 1) = test.goes_left FOR test IN tests])]
       END AS categories,
       class_name AS predicted_label
FROM merged

-- uses: node_paths
SELECT model_name, tree_no, node_no, ancestors[-1] AS parent_no, node_depth,
       CASE WHEN left_no < 0 THEN 'leaf' ELSE 'internal' END AS node_type, class_name AS predicted_label,
       impurity, CASE WHEN left_no >= 0 THEN gain END AS gain, field_name,
       CASE WHEN n_categories > 0 THEN 'categorical' WHEN left_no >= 0 THEN 'continuous' END AS split_type,
       CASE WHEN n_categories < 0 THEN split_values[1] END AS threshold,
       CASE WHEN n_categories > 0
            THEN [name FOR name, place IN categories IF list_contains(split_values, place - 1)] END AS left_categories,
       CASE WHEN n_categories > 0
            THEN [name FOR name, place IN categories IF NOT list_contains(split_values, place - 1)] END AS right_categories
FROM node_paths LEFT JOIN model_features USING (model_name, feature_no)

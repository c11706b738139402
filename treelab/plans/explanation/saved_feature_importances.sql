WITH splits AS (
    SELECT model_name, feature_no, node_no, gain * list_sum(class_counts)
           / nullif(sum(gain * list_sum(class_counts)) OVER (PARTITION BY model_name, tree_no), 0) AS share
    FROM tree_nodes
    WHERE left_no >= 0
), totals AS (
    SELECT model_name, feature_no, field_name, count(node_no) AS n_splits, coalesce(sum(share), 0) AS share
    FROM model_features LEFT JOIN splits USING (model_name, feature_no)
    GROUP BY ALL
)
SELECT * EXCLUDE (share), coalesce(share / nullif(sum(share) OVER (PARTITION BY model_name), 0), 0) AS importance,
       (row_number() OVER (PARTITION BY model_name ORDER BY share DESC, feature_no))::INT AS importance_rank
FROM totals

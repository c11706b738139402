-- uses: node_visits
-- models: income_deep_tree
SELECT max_depth, count(*)::INT AS n_leaves, sum(n_records)::BIGINT AS n_records, sum(n_wrong)::BIGINT AS n_wrong,
       sum(n_wrong) / nullif(sum(n_records), 0) AS test_error
FROM (SELECT DISTINCT node_depth AS max_depth FROM node_visits)
JOIN node_visits ON node_depth = max_depth OR node_depth < max_depth AND left_no < 0
GROUP BY max_depth

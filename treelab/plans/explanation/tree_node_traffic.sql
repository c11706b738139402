-- uses: node_visits
-- models: income_forest
SELECT node.tree_no, node.node_no, node.n_records, node.n_wrong,
       list_sum(node.class_counts) / list_sum(root.class_counts) AS training_share
FROM node_visits node JOIN node_visits root ON root.tree_no = node.tree_no AND root.node_no = 0

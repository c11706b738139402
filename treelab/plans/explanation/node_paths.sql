-- Every saved node with its ancestors, its turns from the root ('L' or 'R') and its class name.
WITH RECURSIVE descent AS (
    SELECT *, []::INT[] AS ancestors, '' AS turns FROM tree_nodes WHERE node_no = 0
    UNION ALL
    SELECT child.*, list_append(parent.ancestors, parent.node_no),
           parent.turns || CASE WHEN child.node_no = parent.left_no THEN 'L' ELSE 'R' END
    FROM (SELECT *, unnest([left_no, right_no]) AS child_no FROM descent) parent
    JOIN tree_nodes child ON child.model_name = parent.model_name AND child.tree_no = parent.tree_no
        AND child.node_no = parent.child_no
)
SELECT descent.*, len(ancestors)::INT AS node_depth, class_names[prediction + 1] AS class_name,
       class_counts[2] / list_sum(class_counts) AS rate
FROM descent LEFT JOIN model_catalog USING (model_name)

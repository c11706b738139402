-- uses: node_paths
WITH lines AS (
    SELECT *, unnest(CASE WHEN left_no < 0 THEN ['Predict'] ELSE ['If', 'Else'] END) AS keyword
    FROM node_paths LEFT JOIN model_features USING (model_name, feature_no)
)
SELECT model_name, tree_no,
       (row_number() OVER (PARTITION BY model_name, tree_no
                           ORDER BY turns || CASE keyword WHEN 'Else' THEN 'R' ELSE 'L' END))::INT AS line_no,
       node_depth, keyword, field_name,
       CASE keyword WHEN 'If' THEN if(n_categories < 0, '<=', 'in')
                    WHEN 'Else' THEN if(n_categories < 0, '>', 'not in') END AS comparison,
       CASE WHEN left_no < 0 THEN [prediction::DOUBLE] ELSE split_values END AS operands,
       repeat(' ', node_depth) || CASE
           WHEN left_no < 0 THEN 'Predict: ' || prediction::DOUBLE
           WHEN n_categories < 0 THEN printf('%s (%s %s %s)', keyword, field_name, comparison, split_values[1]::VARCHAR)
           ELSE printf('%s (%s %s {%s})', keyword, field_name, comparison, array_to_string(split_values, ','))
       END AS line_text
FROM lines

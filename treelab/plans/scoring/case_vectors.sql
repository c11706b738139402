-- uses: listed_categories
-- Each of the `cases` as every saved model's feature vector, and whether that model can score it.
SELECT feature.model_name, id, variant,
       list(CASE WHEN len(categories) = 0 THEN try_cast(value AS DOUBLE) ELSE category_index END
            ORDER BY feature.feature_no) AS vector,
       CASE WHEN count(value) < count(*) THEN 'missing_value'
            WHEN bool_or(len(categories) > 0 AND category_index IS NULL) THEN 'unseen_category'
            ELSE 'scored' END AS status
FROM cases
JOIN model_features feature USING (field_name)
LEFT JOIN listed_categories listed ON listed.model_name = feature.model_name
    AND listed.feature_no = feature.feature_no AND listed.category = cases.value
WHERE feature.model_name IN (SELECT model_name FROM models)
GROUP BY feature.model_name, id, variant

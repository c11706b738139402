-- One row per saved model, categorical feature and category.
SELECT model_name, feature_no, field_name, unnest(categories) AS category,
       unnest(range(len(categories))) AS category_index
FROM model_features

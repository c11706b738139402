-- One row per model and class.
SELECT model_name, unnest(range(len(class_names))) AS class_index, unnest(class_names) AS class_name
FROM model_catalog

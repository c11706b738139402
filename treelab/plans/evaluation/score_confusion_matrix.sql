-- uses: log_entries, class_names
WITH classes AS (
    SELECT *
    FROM (SELECT DISTINCT model_name, unnest([indexed_label, prediction]) AS class_index FROM log_entries WHERE is_judged)
    LEFT JOIN class_names USING (model_name, class_index)
)
SELECT actual.model_name, actual.class_index AS indexed_label, predicted.class_index AS prediction,
       actual.class_name AS label, predicted.class_name AS predicted_label, count(entry.record_id) AS n_entries
FROM classes actual
JOIN classes predicted ON predicted.model_name = actual.model_name
LEFT JOIN log_entries entry ON entry.model_name = actual.model_name
    AND entry.indexed_label = actual.class_index AND entry.prediction = predicted.class_index
GROUP BY 1, 2, 3, 4, 5

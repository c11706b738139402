-- uses: log_entries
WITH classes AS (
    SELECT DISTINCT model_name, unnest([indexed_label, prediction]) AS class_index FROM log_entries WHERE is_judged
)
SELECT model_name, class_index, count(*) FILTER (indexed_label = class_index) AS n_actual,
       count(*) FILTER (prediction = class_index) AS n_predicted,
       count(*) FILTER (indexed_label = class_index AND prediction = class_index) AS n_correct,
       n_correct / nullif(n_predicted, 0) AS precision_rate, n_correct / nullif(n_actual, 0) AS recall_rate,
       2 * n_correct / (n_actual + n_predicted) AS f1
FROM classes JOIN log_entries USING (model_name)
WHERE is_judged
GROUP BY model_name, class_index

-- uses: log_entries
SELECT model_name, count(*) AS n_entries, count(*) FILTER (is_judged) AS n_judged,
       count(*) FILTER (indexed_label = prediction) AS n_correct,
       n_correct / nullif(n_judged, 0) AS accuracy, 1 - accuracy AS test_error
FROM log_entries
GROUP BY model_name
